"""Resolving user identities: ids linked by a shared e-mail or CPF, transitively.

Connected components over the bipartite graph of user ids and normalised
identifiers, by min-label propagation with pointer jumping:

1. every identifier takes the smallest label among its users;
2. every user takes the smallest label among its identifiers;
3. every user jumps to its label's own label.

Each round is two grouped aggregations and two equi-joins; a hot identifier
shared by a third of all users is one aggregated row, and its join side is
split by adaptive skew handling. The label table is checkpointed to the
shared folder each round so lineage stays short. The loop ends when no label
changes, so the result is exact however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import clean_cpf
from vitrine.session import cut_lineage

# Normalised e-mail for identity: the whole value must be an address, but for one final newline.
IDENTITY_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"


def identity_email(c: str) -> Column:
    """The address in lower case, or NULL if the value is none."""
    return F.when(F.col(c).rlike(IDENTITY_EMAIL), F.rtrim(F.lower(c), F.lit("\n")))


def identity_links(users: DataFrame) -> DataFrame:
    """Distinct (user_id, identifier) pairs from normalised e-mails and CPFs."""
    email = F.concat(F.lit("e:"), identity_email("email"))
    cpf = F.concat(F.lit("c:"), clean_cpf("cpf"))
    return (
        users.select("user_id", F.array(email, cpf).alias("ids"))
        .select("user_id", F.explode("ids").alias("ident"))
        .filter(F.col("ident").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )


def connected_labels(links: DataFrame) -> DataFrame:
    """(user_id, label): the smallest user_id reachable through shared identifiers."""
    links = cut_lineage(links)  # read twice a round, so computed once
    labels = cut_lineage(links.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:
        per_ident = links.join(labels, "user_id").groupBy("ident").agg(F.min("label").alias("il"))
        proposed = links.join(per_ident, "ident").groupBy("user_id").agg(F.min("il").alias("nl"))
        stepped = labels.join(proposed, "user_id", "left").select(
            "user_id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = stepped.select(F.col("user_id").alias("label"), F.col("label").alias("pl"))
        jumped = stepped.join(parent, "label", "left").select(
            "user_id", F.least("label", F.coalesce("pl", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "user_id")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """(user_id, cluster_id, cluster_size) for every distinct user id.

    cluster_id is the smallest user id in the group; users sharing nothing
    form a group of one.
    """
    labels = connected_labels(identity_links(users))
    ids = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    clustered = ids.join(labels, "user_id", "left").select(
        "user_id", F.coalesce("label", "user_id").alias("cluster_id")
    )
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")
