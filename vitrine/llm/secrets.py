"""Finding secrets in texts and telling live ones from widely copied examples.

Patterns give candidates with their places. How many distinct repositories and
owners hold the same value then separates examples, which many people copy,
from credentials that only one owner has. Everything is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import keyed
from vitrine.session import new_run_dir

#: Pattern of each kind, the group that holds the secret value, and the least length of that value.
BASE_KINDS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MORE_KINDS = {
    "login": (r"://[^\s/:@]+:[^\s/:@]+@", 0, 8),
    "pem": (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 20),
    "signed": (r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 30),
}
PIECES = "array<struct<rank:int,place:int,gap:int,length:int,value:bigint,kept:boolean>>"


def pieces(rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind, leftmost first and without overlaps.

    Each has its own length and that of the text between it and the match
    before, in characters; added up along the text, they give its place.
    """
    text, regex = F.col("text"), F.lit(pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("length"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def described(match: Column, place: Column) -> Column:
        value = match["value"]
        return F.struct(F.lit(rank), place, match["gap"], match["length"], F.xxhash64(value), F.length(value) >= least)

    # The text after the last match has a gap only.
    found = F.filter(F.transform(matches, described).cast(PIECES), lambda piece: piece["length"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(PIECES))


def find_secrets(docs: DataFrame, repository: str, owner: str, copied_by: int = 3) -> DataFrame:
    """Secrets in every row's whole text, with how widely their values are held.

    ``repository`` and ``owner`` name columns. A value that at least
    ``copied_by`` owners have counts as a copied example, any other as live.
    Returns doc_id, spans (start, kind, stop and the value's hash, by start,
    then in the order of the kinds), n_live and n_copied. A null text counts as
    empty; null repositories and owners are not counted; rows are searched each
    for itself; other columns are ignored; an empty table gives no rows.
    """
    kinds = BASE_KINDS | MORE_KINDS
    named = keyed(docs, "doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    folder = new_run_dir(docs.sparkSession, "secrets")
    found = F.concat(*(pieces(rank, *rule) for rank, rule in enumerate(kinds.values())))
    searched = named.withColumn("text", F.coalesce("text", F.lit(""))).select("doc_id", "repository", "owner", found.alias("pieces"))
    searched.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    searched = docs.sparkSession.read.parquet(folder)

    values = searched.select("repository", "owner", F.explode("pieces").alias("piece")).filter("piece.kept")
    frequency = values.groupBy("piece.value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    copied = (F.col("owners") >= copied_by) & (F.col("repositories") >= copied_by)

    before = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    matches = searched.select("row", F.inline("pieces")).withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(before)).filter("kept")
    kind = F.array(*map(F.lit, kinds))[F.col("rank")]
    span = F.struct((F.col("stop") - F.col("length")).alias("start"), "rank", kind.alias("kind"), "stop", "value")
    per_row = (
        matches.join(frequency.select("value", copied.alias("copied")), "value")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"), F.count_if(~F.col("copied")).alias("n_live"), F.count_if("copied").alias("n_copied"))
    )
    nothing = per_row.schema["spans"].dataType
    return searched.join(per_row, "row", "left").select(
        "doc_id",
        F.coalesce("spans", F.array().cast(nothing)).alias("spans"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_copied")),
    )
