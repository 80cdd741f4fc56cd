"""Packing documents into training sequences of fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are dealt to partitions and packed best fit first, longest first. Dual
feasible functions give a lower bound on each partition's sequence count: a
partition that meets its bound is certified and done. Those with a gap
exchange their documents and are packed anew for as long as that saves
sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import encode
from vitrine.llm.words import keyed, map_batches
from vitrine.session import new_run_dir

#: Documents packed together in one partition; more partitions take more documents.
PER_PARTITION = 50_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every row, cut at each ``capacity`` ids."""

    def cut(batch: pa.RecordBatch) -> dict:
        ids, starts = encode(batch.column("text"), tokenizer, end)
        counts = -(-np.diff(starts) // capacity)
        owner = np.repeat(np.arange(len(counts)), counts)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[owner] + piece * capacity
        stop = np.minimum(begin + capacity, starts[owner + 1])
        data = memoryview(ids.astype("<u4", copy=False)).cast("B")
        return {
            "doc_id": batch.column("doc_id").take(pa.array(owner)),
            "piece": piece,
            "start": piece * capacity,
            "length": stop - begin,
            "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), stop.tolist(), strict=True)],
        }

    return map_batches(docs, cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each item, longest first, each into the fullest bin that still takes it."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, opened = 0, 0  # bit s of spaces: some open bin has s ids left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, opened = capacity, opened, opened + 1
        bins[i], places[i] = chosen, capacity - space
        if space > length:
            with_space[space - length].append(chosen)
            spaces |= 1 << (space - length)
    return bins, places


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    For each threshold k up to half the capacity, the dual feasible function
    counts items over ``capacity - k`` as full, those under k as nothing and
    the rest as they are; the largest rounded-up total holds for all.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    k = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - k + 1]
    between = total[capacity - k + 1] - total[k]
    return int(np.max(full + -(-between // capacity)))


def pack(items: DataFrame, capacity: int, per_partition: int = PER_PARTITION) -> DataFrame:
    """Pack rows of (item long, length) into bins: (item, bin, offset), bins numbered without order.

    ``item`` is unique and lengths are 1 to ``capacity``. No items give no rows.
    """
    spark = items.sparkSession
    folder = new_run_dir(spark, "packing")

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, places = best_fit(lengths, capacity)
        used = int(bins.max()) + 1
        # An item's number is unique, and so is that of the item which opened a bin.
        first = np.zeros(used, np.int64)
        first[bins[places == 0]] = group["item"].to_numpy()[places == 0]
        gap = used - least_bins(lengths, capacity)
        return pd.DataFrame({"item": group["item"], "length": lengths, "bin": first[bins], "offset": places, "gap": gap})

    def dealt(rows: DataFrame, number: int, turn: int) -> DataFrame:
        parts = max(1, -(-number // per_partition))
        part = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(parts))
        packing = rows.select("item", "length", part.alias("part")).groupBy("part")
        out = packing.applyInPandas(packed, "item long, length long, bin long, offset long, gap long")
        out.write.parquet(f"{folder}/{turn}")
        return spark.read.parquet(f"{folder}/{turn}")

    best, certified, turn = dealt(items, items.count(), 0), [], 0
    while True:
        certified.append(best.filter("gap = 0"))
        open_rows = best.filter("gap > 0")
        number, bins = open_rows.agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).first()
        if number <= per_partition:  # nothing, or one partition that has nobody to exchange with
            break
        turn += 1
        again = dealt(open_rows, number, turn)
        if again.filter("offset = 0").count() >= bins:
            break
        best = again
    result = open_rows
    for part in certified:
        result = result.unionByName(part)
    return result.select("item", "bin", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` token ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is the end id alone; repeated
    rows are packed each for itself; a null doc_id stays null. An empty table
    gives no rows. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    pieces(keyed(docs), tokenizer, capacity, end).withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    cut = docs.sparkSession.read.parquet(folder)  # saved, so the numbers given to its rows hold
    full = F.col("length") == capacity
    places = pack(cut.filter(~full).select("item", "length"), capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = cut.filter(full).select(*columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = cut.filter(~full).join(places, "item").select(*columns, F.col("bin").alias("sequence_id"), "offset")
    return whole.unionByName(rests)
