"""Splitting texts into words, a batch at a time.

Python stages of this package work on Arrow batches. A batch's words are
dictionary-encoded once, so rules and lookups run over its distinct words and
only small integer codes stand for the running text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Byte tables for ``split_texts``: words are runs without ASCII white space.
AS_TYPED = bytes(range(256))
LOWERED = AS_TYPED.translate(bytes.maketrans(_UPPER, _UPPER.lower()))
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWERED)

#: Size of ``bit_filter``: a prime, so numbers with regular low bits spread over it as well.
FILTER_BITS = 4_194_301


class Words(NamedTuple):
    """The words of some texts: text i has ``codes[starts[i]:starts[i + 1]]``, positions in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each distinct word."""
        total = np.concatenate([[0], np.cumsum(values[self.codes])])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def plain_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One string array without nulls; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return texts.cast(pa.string()).fill_null("")


def split_texts(texts: pa.Array, table: bytes = AS_TYPED) -> Words:
    """Words between ASCII white space, after mapping every byte through ``table``.

    Tables leave bytes beyond ASCII alone, so the text stays valid UTF-8.
    """
    texts = plain_texts(texts)
    _, offsets, data = texts.buffers()
    if data is not None and table != AS_TYPED:
        data = pa.py_buffer(data.to_pybytes().translate(table))
        texts = pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, data], 0, texts.offset)
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes, ends = encoded.indices.to_numpy(zero_copy_only=False), parts.offsets.to_numpy()
    empty = pc.index(encoded.dictionary, "").as_py()  # white space at either end of a text leaves an empty part
    words = codes != empty
    kept = np.concatenate([[0], np.cumsum(words)])
    return Words(codes[words], kept[ends - ends[0]], encoded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(vocabulary.to_pylist(), object), categorize=False)


def window_hashes(words: Words, hashes: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start that lie in one text, and a hash of their words at ``places``.

    A window reaches from its start to the last of ``places``.
    """
    running = hashes[words.codes]
    number = max(0, len(running) - places[-1])
    key = np.zeros(number, np.uint64)
    for place in places:
        key = (key ^ running[place : place + number]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    owner = words.owners()
    starts = np.flatnonzero(owner[:number] == owner[len(owner) - number :])
    return starts, key[starts]


def bit_filter(df: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test for 64-bit numbers that all values of a column pass and most others don't.

    It has a fixed size and can be sent to every task. More values only let
    more others pass, so it may spare an exact join most rows but not replace it.
    """
    slot = F.expr(f"cast(pmod(`{column}`, {FILTER_BITS}) as int)")
    bits = np.zeros(FILTER_BITS, bool)
    bits[df.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True  # at most FILTER_BITS rows
    shared = df.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def passes(values: np.ndarray) -> np.ndarray:
        at = values.view(np.int64) % FILTER_BITS
        return (shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)

    return passes


def gather(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[c]:starts[c + 1]]`` for each code c; also where each part begins."""
    lengths = np.diff(starts)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts[codes] - ends[:-1], lengths)
    at += np.arange(ends[-1])
    return values[at], ends


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``most`` bytes, so that memory doesn't follow text length."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, change: Callable[[pa.RecordBatch], dict], schema: str, most: int = 8 << 20) -> DataFrame:
    """Apply ``change`` to batches of rows with a ``text`` column; it returns the new columns by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=most):
            columns = change(batch)
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in target],
                schema=target,
            )

    return df.mapInArrow(run, schema)


def keyed(docs: DataFrame, id_column: str = "doc_id", *more: Column | str) -> DataFrame:
    """Only the id (as ``doc_id``), the text and the columns named, whatever else the table holds."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string"), *more)


def row_key(name: str = "row") -> Column:
    """A number for a row's doc_id and text, the same wherever it is computed; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table already has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, however many come in."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "sums"]
    )


def added_arrays(rows: DataFrame, groups: int = 32) -> dict[int, np.ndarray]:
    """The sum of all arrays of 64-bit integers (part, sums) by part. There must be few parts of a fixed size.

    Rows are first added up in ``groups`` groups of tasks, so no task gets all of them.
    """
    schema = "part int, sums binary"
    few = rows.withColumn("group", F.spark_partition_id() % groups).repartition("part", "group").select("part", "sums").mapInArrow(_added, schema)
    return {part: np.frombuffer(sums, np.int64) for part, sums in few.repartition("part").mapInArrow(_added, schema).collect()}
