"""Finding benchmark passages in training texts by spaced seeds.

A spaced seed hashes some words of a window and ignores the others at fixed
places, so a passage still matches where single words were exchanged. Hashes
of texts and benchmark are joined; each hit confirms the words that it
compared. Alignments that differ by a few words count together, so that added
and missing words don't split a passage. It counts as found if enough of its
words are confirmed, or a long run of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import ALPHANUMERIC, bit_filter, free_name, keyed, map_batches, row_key, split_texts, window_hashes, word_hashes
from vitrine.session import new_run_dir

#: Places of the words that each seed compares, from the start of its window.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 8))
#: Words by which an alignment may differ from the next one of the same passage.
SHIFT = 5
#: So many confirmed words of an item are a quotation, however long the item is, if they lie within ``RUN_SPAN`` of its words.
RUN, RUN_SPAN = 20, 25
HASHES = "doc_id long, row long, position long, seed int, hash long"


def _seed_hashes(batch: pa.RecordBatch, passes: Callable[[np.ndarray], np.ndarray] | None = None) -> dict:
    """A row for each window of each text under each seed, or for those whose hash ``passes``."""
    words = split_texts(batch.column("text"), ALPHANUMERIC)
    hashes, owner = word_hashes(pc.utf8_lower(words.vocabulary)), words.owners()
    found = []
    for seed, places in enumerate(SEEDS):
        at, keys = window_hashes(words, hashes, places)
        if passes is not None:
            known = passes(keys)
            at, keys = at[known], keys[known]
        found.append((at, np.full(len(at), seed, np.int32), keys.view(np.int64)))
    at, seeds, keys = (np.concatenate(x) for x in zip(*found, strict=True))
    text = pa.array(owner[at])
    return {
        "doc_id": batch.column("doc_id").take(text),
        "row": batch.column("row").take(text),
        "position": at - words.starts[owner[at]],
        "seed": seeds,
        "hash": keys,
    }


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The rows, with all columns, whose texts hold no benchmark item; see ``find_passages``."""
    name = free_name(docs, "row_key")
    found = _aligned(docs, benchmark, least).select(F.col("row").alias(name)).distinct()
    return docs.withColumn(name, row_key()).join(found, name, "left_anti").drop(name)


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Benchmark items of which texts hold at least the share ``least`` of the words, aligned, or a run of ``RUN`` words.

    ``benchmark`` has item_id and text. Returns a row for each document and
    item found in it: doc_id, item_id, n_matched and n_words (of the item),
    first_word (where the item begins in the text, counted in words of ASCII
    letters, digits and characters beyond ASCII). Items with under five words
    can't be found. Null and empty texts hold and match nothing; rows with
    equal ids report an item once; a null doc_id stays null.
    """
    best = F.max_by(F.struct("n_matched", "n_words", "first_word"), F.struct("n_matched", -F.col("first_word")))
    return _aligned(docs, benchmark, least).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _aligned(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """Every place of a text where enough words of an item are confirmed."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "decontamination")
    items = keyed(benchmark, "item_id").withColumn("row", F.lit(0).cast("long"))
    map_batches(items, _seed_hashes, HASHES).write.parquet(f"{folder}/benchmark")
    grams = spark.read.parquet(f"{folder}/benchmark").select(F.col("doc_id").alias("item_id"), "seed", "hash", F.col("position").alias("place"))
    passes = bit_filter(grams, "hash")  # spares most windows the join

    def candidates(batch: pa.RecordBatch) -> dict:
        return _seed_hashes(batch, passes)

    # A hash of a text that is no benchmark hash, or a chance match, ends here or at the threshold below.
    rows = keyed(docs).withColumn("row", row_key())
    hits = map_batches(rows, candidates, HASHES).join(grams, ["seed", "hash"])
    compared = F.array(*(F.array(*map(F.lit, places)) for places in SEEDS))
    text_and_item = ("doc_id", "row", "item_id")
    words = (
        hits.select(*text_and_item, (F.col("position") - F.col("place")).alias("first_word"), "place", "seed")
        .withColumn("offset", F.explode(compared[F.col("seed")]))
        .select(*text_and_item, "first_word", (F.col("place") + F.col("offset")).alias("place"))
        .distinct()
    )
    order = Window.partitionBy(*text_and_item).orderBy("first_word", "place")
    apart = F.coalesce(F.col("first_word") - F.lag("first_word").over(order) > SHIFT, F.lit(False))
    passages = words.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
    confirmed = passages.groupBy(*text_and_item, "passage").agg(
        F.array_sort(F.collect_set("place")).alias("places"),  # at most as many as the item has words
        F.mode("first_word", True).alias("first_word"),
    )
    confirmed = confirmed.withColumn("n_matched", F.size("places").cast("long"))
    ends = F.slice("places", RUN, F.greatest(F.size("places"), F.lit(1)))
    run = F.exists(F.zip_with(ends, "places", lambda end, start: end - start < RUN_SPAN), lambda near: F.coalesce(near, F.lit(False)))
    size = map_batches(items, _sizes, "item_id long, n_words long").groupBy("item_id").agg(F.max("n_words").alias("n_words"))
    return confirmed.join(size, "item_id").filter((F.col("n_matched") >= least * F.col("n_words")) | run)


def _sizes(batch: pa.RecordBatch) -> dict:
    return {"item_id": batch.column("doc_id"), "n_words": np.diff(split_texts(batch.column("text"), ALPHANUMERIC).starts)}
