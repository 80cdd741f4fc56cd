"""Replacing personal data by surrogates that look alike.

Each distinct e-mail address, network address, card or phone number, and each
given name and surname of titled names gets one replacement, drawn from a keyed
hash. It keeps the type,
the format, the script and, for names, the gender, so texts still read
naturally. The same entity has the same surrogate in all texts, different
entities have different ones, and none is an entity that really occurs.
Everything is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
CARD = r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
#: A plus sign, then 8 to 15 digits in groups.
INTERNATIONAL = r"(?<![\w+])\+\d(?:[ ./()-]{0,2}\d){7,14}(?!\d)"
#: National layouts: French pairs, area codes with a leading zero, Spanish groups, ten digits without separators.
#: None begins inside a longer number such as 1 050 000 000.
NATIONAL = (
    r"(?<![\w+])(?<!\d[ .,/-])(?:0[1-9](?:[ .-]?\d{2}){4}"
    r"|\(?0[1-9]\d{1,3}\)?[ /-]{1,3}(?:\d{3,4}[ -]\d{3,5}|\d{6,8})"
    r"|[6-9]\d{2}(?:[ -](?!000)\d{3}[ -]\d{3}|(?:[ -]\d{2}){3})"
    r"|[2-9]\d{2}[2-9]\d{6})(?![\w]|[.,-]\d)"
)
FEMALE = r"(?:Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|Госпожа)"
MALE = r"(?:Mr|Monsieur|Herr|Sr|Señor|Господин)"
NAME = rf"\b(?:{FEMALE}|{MALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
PERSONAL = "|".join((EMAIL, ADDRESS, CARD, PHONE, INTERNATIONAL, NATIONAL, NAME))

#: Sixteen syllables for each script, from which names are made.
SYLLABLES = {
    "latin": "ba de fi go ha ke li mo na pe ri so ta ve wi zo",
    "cyrillic": "ба де фи го ха ке ли мо на пе ри со та ве ви зо",
}
#: How given names end, by script and gender.
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н")}


def entity_type(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^\p{L}"), F.when(value.rlike(f"^{FEMALE}"), "female").otherwise("male"))
        .when(value.rlike(f"^{ADDRESS}$"), "address")
        .when(value.rlike(f"^{CARD}$"), "card")
        .otherwise("phone")
    )


def parts(value: Column, kind: Column) -> Column:
    """The entities that a mention names: given name and surname of a person, else one.

    Each has a kind and its normal form, which two mentions of one entity have
    in common: letter case, spacing, separators and titles don't count.
    """
    words = F.split(F.lower(value), " ")
    surname = F.struct(F.lit("surname").alias("kind"), F.element_at(words, -1).alias("normal"))
    given = F.struct(kind.alias("kind"), words[1].alias("normal"))
    digits = F.struct(kind.alias("kind"), F.regexp_replace(value, r"\D", "").alias("normal"))
    return (
        F.when(kind.isin("card", "phone"), F.array(digits))
        .when(~kind.isin("female", "male"), F.array(F.struct(kind.alias("kind"), F.lower(value).alias("normal"))))
        .when(F.size(words) > 2, F.array(given, surname))
        .otherwise(F.array(surname))
    )


def _word(digest: Column, length: Column, script: Column) -> Column:
    """A word of ``length`` syllables that hexadecimal digits of the digest choose."""
    tables = {k: F.array(*map(F.lit, v.split())) for k, v in SYLLABLES.items()}
    table = F.when(script == "cyrillic", tables["cyrillic"]).otherwise(tables["latin"])
    chosen = F.transform(F.sequence(F.lit(1), length), lambda i: F.get(table, F.conv(F.substring(digest, i, F.lit(1)), 16, 10).cast("int")))
    return F.array_join(chosen, "")


def surrogate(kind: Column, normal: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity, in normal form.

    Words grow by a syllable with each attempt, so there are enough for any
    number of entities.
    """
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), kind, normal, attempt.cast("string")), 256)
    digits = F.translate(F.reverse(digest), "abcdef", "172839")
    octet = [(F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]
    script = F.when(normal.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    longer = F.least(attempt, F.lit(40))
    gender = F.when(kind == "female", 0).otherwise(1)
    ending = reduce(lambda c, s: F.when(script == s, F.array(*map(F.lit, ENDINGS[s]))[gender]).otherwise(c), ENDINGS, F.lit(""))
    return (
        F.when(kind == "email", F.concat(_word(digest, longer + 3, F.lit("latin")), F.lit("."), F.substring(digits, 1, 8), F.lit("@example.org")))
        .when(kind == "address", F.concat_ws(".", *octet))
        .when(kind.isin("card", "phone"), F.concat(F.substring(normal, 1, 1), F.substring(digits, F.lit(2), F.length(normal) - 1)))
        .when(kind == "surname", _word(digest, longer + 5, script))
        .otherwise(F.concat(_word(digest, longer + 3, script), ending))
    )


def in_format(value: Column, kind: Column, new: Column) -> Column:
    """A surrogate written the way the mention was: separators, capitals and title stay."""
    # Each run of digits takes as many digits of the surrogate as it has.
    marks = F.split(value, "")
    fill = F.aggregate(
        marks,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, c: F.when(c.rlike(r"\d"), F.struct((s["at"] + 1).alias("at"), F.concat(s["out"], F.substring(new, s["at"] + 1, F.lit(1))).alias("out"))).otherwise(
            F.struct(s["at"].alias("at"), F.concat(s["out"], c).alias("out"))
        ),
        lambda s: s["out"],
    )
    named = F.concat(F.regexp_extract(value, r"^\S+ ", 0), F.initcap(new))
    shouted = F.upper(value) == value
    return F.when(kind.isin("card", "phone"), fill).when(kind.isin("female", "male"), named).when(shouted & (kind == "email"), F.upper(new)).otherwise(new)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, normal, surrogate) for distinct (kind, normal): no two alike, and none that is an entity itself.

    Of entities that draw the same surrogate, all but one draw again until no
    two are alike.
    """
    spark, folder, attempt = entities.sparkSession, new_run_dir(entities.sparkSession, "surrogates"), 0
    column = surrogate(F.col("kind"), F.col("normal"), F.col("attempt"), key)
    drawn = entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", column)
    while True:
        drawn.write.parquet(f"{folder}/{attempt}")
        drawn = spark.read.parquet(f"{folder}/{attempt}")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "normal")).alias("first"), F.count("*").alias("n"))
        again = first.filter("n > 1").join(drawn, "surrogate").filter(F.struct("kind", "normal") != F.col("first")).select("kind", "normal")
        real = drawn.join(drawn.select(F.col("normal").alias("surrogate")), "surrogate", "left_semi").select("kind", "normal")
        again = again.union(real).distinct().withColumn("again", F.lit(True))
        if again.isEmpty():
            return drawn.select("kind", "normal", "surrogate")
        attempt += 1
        retried = drawn.drop("surrogate").join(again, ["kind", "normal"], "left")
        drawn = retried.select("kind", "normal", F.when(F.col("again"), F.lit(attempt)).otherwise(F.col("attempt")).alias("attempt")).withColumn("surrogate", column)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` replaced.

    The same ``key`` gives the same surrogates again. Null and empty texts and
    texts without personal data stay as they are, whatever the other columns
    hold; rows are independent, and repeated ones stay repeated. A surname has the
    same surrogate with and without a given name and with any title. An empty
    table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "surrogates")
    has_any = F.coalesce(F.col("text").rlike(PERSONAL), F.lit(False))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    found = docs.filter(has_any).select(whole.alias("doc"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("found"))
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)

    mentions = found.select("row", F.posexplode("found").alias("place", "value")).withColumn("kind", entity_type(F.col("value")))
    named = mentions.select("row", "place", "value", F.col("kind").alias("type"), F.posexplode(parts(F.col("value"), F.col("kind"))).alias("part", "entity"))
    named = named.select("row", "place", "value", "type", "part", "entity.*")
    mapping = assign_surrogates(named.select("kind", "normal").distinct(), key)
    whole_new = F.array_join(F.array_sort(F.collect_list(F.struct("part", "surrogate")))["surrogate"], " ")
    renamed = named.join(mapping, ["kind", "normal"]).repartition("row").groupBy("row", "place", "value", "type").agg(whole_new.alias("surrogate"))
    written = in_format(F.col("value"), F.col("type"), F.col("surrogate"))
    by_row = renamed.select("row", F.struct("place", written.alias("new")).alias("new")).groupBy("row").agg(F.array_sort(F.collect_list("new")).alias("new"))  # as many as the text has mentions
    between = F.split(F.col("doc.text"), PERSONAL, -1)
    ends = F.concat(F.col("new.new"), F.array(F.lit("")))
    text = F.array_join(F.flatten(F.zip_with(between, ends, lambda a, b: F.array(a, b))), "")
    columns = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return docs.filter(~has_any).unionByName(found.join(by_row, "row").select(*columns))
