"""Writing token ids as compressed binary blocks that can be read at any place.

Documents are written in ascending order of their id. Each block holds its own
grammar in the manner of Re-Pair: pairs of ids that occur often are replaced by
new symbols, again and again, and each rule is stored with the number of ids it
expands to. A reader finds the symbol that covers a position from those
lengths and expands only what it needs.

A block is one row of a Parquet table, so Spark commits it whole or not at all
wherever the cluster's storage is. Its binary columns are little-endian
unsigned 32-bit integers:

* ``rules``: two symbols for each rule, rule r being symbol ``first_rule + r``;
* ``rule_lengths``: the number of ids that each rule expands to;
* ``symbols``: the documents of the block, one after the other;
* ``doc_symbols``: how many symbols each document has.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tokens import with_end, word_ids
from vitrine.llm.words import gather, keyed, map_batches

BLOCK = "doc_ids array<long>, n_tokens long, first_rule long, rules binary, rule_lengths binary, symbols binary, doc_symbols binary"
#: A pair is replaced if it occurs this often in a block.
FREQUENT = 16
#: Passes over the symbols end when one leaves more than this share of them.
SAVING = 0.95
_SLOTS = 1 << 18


class Grammar:
    """Rules for pairs of symbols, found by replacing frequent pairs wherever they stand."""

    def __init__(self, first_rule: int):
        self.first_rule, self.rules = first_rule, np.empty((0, 2), np.uint32)

    def replace(self, symbols: np.ndarray, begins: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Replace in place each pair that occurs often by a new symbol, left to right without overlaps.

        ``begins`` marks symbols that no pair may join to the one before;
        ``weights`` says how often each symbol's place occurs. Returns which
        symbols are left.
        """
        slots = (symbols[:-1] * np.uint32(2654435761) + symbols[1:] * np.uint32(2246822519)) >> np.uint32(14)
        slots[begins[1:]] = _SLOTS
        frequent = np.bincount(slots, None if weights is None else weights[:-1], _SLOTS + 1) >= FREQUENT
        frequent[_SLOTS] = False
        sample = np.zeros(_SLOTS + 1, np.int32)
        sample[slots] = np.arange(len(slots), dtype=np.int32)
        at = np.flatnonzero(frequent[slots])
        like = sample[slots[at]]  # of pairs that share a slot, one is taken now and others later
        at = at[(symbols[at] == symbols[like]) & (symbols[at + 1] == symbols[like + 1])]
        places = np.arange(len(at))
        breaks = np.diff(at, prepend=-2) > 1
        at = at[(places - np.maximum.accumulate(np.where(breaks, places, 0))) % 2 == 0]  # every other one of a run
        taken = np.zeros(_SLOTS + 1, bool)
        taken[slots[at]] = True
        number = np.cumsum(taken, dtype=np.uint32) + np.uint32(self.first_rule + len(self.rules) - 1)
        pairs = sample[taken]
        self.rules = np.concatenate([self.rules, np.stack([symbols[pairs], symbols[pairs + 1]], 1)])
        symbols[at] = number[slots[at]]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        return left


def expansions(first_rule: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that every rule stands for, strung together, and where each rule's begin."""
    ids, starts = np.arange(first_rule, first_rule + len(rules)), np.arange(len(rules) + 1)
    while len(at := np.flatnonzero(ids >= first_rule)):
        sizes = np.ones(len(ids), np.int64)
        sizes[at] = 2
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.repeat(ids, sizes)
        out[ends[at]], out[ends[at] + 1] = rules[ids[at] - first_rule].T
        ids, starts = out, ends[starts]
    return ids, starts


def _block(texts: pa.Array, tokenizer: str, end: int, first_rule: int) -> tuple:
    """Rules, their lengths, symbols, symbols per text, and the number of ids."""
    words = with_end(texts)
    ids, starts = word_ids(words.vocabulary.to_pylist(), tokenizer)
    ids, starts = np.append(ids, np.uint32(end)), np.append(starts, len(ids) + 1)
    grammar = Grammar(first_rule)
    # Within words: each distinct word once, weighted by how often it occurs.
    often = np.bincount(words.codes, minlength=len(starts) - 1)
    owner = np.repeat(np.arange(len(often), dtype=np.int32), np.diff(starts))
    n_tokens = int(often @ np.diff(starts))
    before = 2 * len(ids)
    while len(ids) < SAVING * before:
        before = len(ids)
        left = grammar.replace(ids, np.diff(owner, prepend=-1) != 0, often[owner])
        ids, owner = ids[left], owner[left]
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(often)))])
    # Across words, in the running text; no symbol reaches over two documents.
    symbols, ends = gather(ids, starts, words.codes)
    begins = np.zeros(len(symbols) + 1, bool)
    begins[ends[words.starts]] = True
    begins = begins[:-1]
    before = 2 * len(symbols)
    while len(symbols) < SAVING * before:
        before = len(symbols)
        left = grammar.replace(symbols, begins)
        symbols, begins = symbols[left], begins[left]
    at = np.append(np.flatnonzero(begins), len(symbols))
    return grammar.rules, np.diff(expansions(first_rule, grammar.rules)[1]), symbols, np.diff(at), n_tokens


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2, first_rule: int = 1 << 17) -> None:
    """Write the token ids of every row's text, each followed by ``end``, in ascending order of doc_id.

    A null text counts as empty and has the end id alone. Null doc_ids come
    first; rows with equal ids follow each other. ``first_rule`` is over all ids
    of the tokenizer. Other columns are ignored.
    """

    def encoded(batch: pa.RecordBatch) -> dict:
        *parts, n_tokens = _block(batch.column("text"), tokenizer, end, first_rule)
        rules, lengths, symbols, counts = (x.astype("<u4").tobytes() for x in parts)
        one = {"rules": rules, "rule_lengths": lengths, "symbols": symbols, "doc_symbols": counts, "first_rule": first_rule}
        one["n_tokens"] = n_tokens
        return {k: [v] for k, v in one.items()} | {"doc_ids": [batch.column("doc_id").to_pylist()]}

    ordered = keyed(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = map_batches(ordered, encoded, BLOCK)
    numbered = blocks.withColumn("block", F.monotonically_increasing_id())  # partitions are in order, and so are these
    numbered.write.option("compression", "zstd").parquet(path)


def decode(block: dict, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of documents ``first`` to before ``last`` of a block, and where each one's begin."""
    rules, symbols, counts = (np.frombuffer(block[k], "<u4").astype(np.int64) for k in ("rules", "symbols", "doc_symbols"))
    bounds = np.concatenate([[0], np.cumsum(counts)])[first : None if last is None else last + 1]
    base = block["first_rule"]
    ids, starts = expansions(base, rules.reshape(-1, 2))
    # Plain ids stand for themselves, so they follow the rules' expansions.
    plain = np.unique(symbols[symbols < base])
    starts = np.concatenate([starts, starts[-1] + 1 + np.arange(len(plain))])
    codes = symbols[bounds[0] : bounds[-1]]
    codes = np.where(codes >= base, codes - base, len(rules) // 2 + np.searchsorted(plain, codes))
    out, ends = gather(np.concatenate([ids, plain]).astype("<u4"), starts, codes)
    return out, ends[bounds - bounds[0]]


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to before ``stop`` of a block, expanding only the symbols that cover them."""
    symbols, lengths = (np.frombuffer(block[k], "<u4").astype(np.int64) for k in ("symbols", "rule_lengths"))
    base, sizes = block["first_rule"], np.ones(len(symbols), np.int64)
    sizes[symbols >= base] = lengths[symbols[symbols >= base] - base]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop - 1, "right") + 1
    part = symbols[first:last].astype("<u4").tobytes()
    counts = np.array([last - first], "<u4").tobytes()
    ids, _ = decode(block | {"symbols": part, "doc_symbols": counts})
    skipped = start - (ends[first - 1] if first else 0)
    return ids[skipped : skipped + stop - start]


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def decoded(batches):
        for batch in batches:
            for block in batch.to_pylist():
                ids, starts = decode(block)
                data = memoryview(ids).cast("B")
                ends = starts.tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block["block"]] * len(block["doc_ids"]), pa.int64()),
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "inside": pa.array(starts[:-1], pa.int64()),
                        "n_tokens": pa.array(np.diff(starts), pa.int64()),
                        "ids_crc32": pa.array(
                            [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64()
                        ),
                    }
                )

    docs = spark.read.parquet(path).mapInArrow(decoded, "block long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # Lengths add up in two steps, per written partition and then over partitions, so no task sees all documents.
    part = F.shiftright("block", 33)
    blocks = spark.read.parquet(path).select("block", F.col("n_tokens").alias("n"), part.alias("part"))
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("earlier"))
    inner = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0))
    offsets = blocks.withColumn("inner", inner).join(earlier, "part").select("block", (F.col("inner") + F.col("earlier")).alias("at"))
    return docs.join(offsets, "block").select("doc_id", (F.col("at") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
