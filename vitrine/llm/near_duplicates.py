"""Grouping near-duplicate texts with an LSH forest.

Each distinct set of word shingles gets a MinHash signature. The forest sorts
the signatures in several orders, each starting with other values. Neighbours
in an order share the longest prefixes, so they are the candidates: crowded
regions compare at greater depth than sparse ones without any set depth.
Sketches of the sets refute most candidates where they meet, without losing a
similar pair. The others are confirmed on the full sets, and confirmed links
make the groups.

Copies of one set count once until the end. A first round links direct
neighbours in a few orders, which joins most of each group at the cost of one
or two pairs a text. The second round compares wider neighbourhoods in all
orders, but only texts that are still in different groups.

Where many texts share long passages, a neighbourhood ends before the texts
that begin alike do. Such crowded texts are joined on their rarest shingles:
similar sets must share one of these, and a shared passage isn't among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import LOWERED, bit_filter, free_name, keyed, map_batches, row_key, slices, split_texts, window_hashes, word_hashes
from vitrine.operators.identity import connected_labels
from vitrine.session import new_run_dir

VALUES, ORDERS = 64, 16
#: Each round's number of orders, and of neighbours on either side that are compared in each.
ROUNDS = ((4, 2), (ORDERS, 12))
#: Values that a pair must share at the start of an order.
LEAST_PREFIX = 2
#: A text is crowded if more texts than were compared share so many values with it at the start of an order.
CROWDED_PREFIX = 3
#: Slots of the table that tells rare shingles from common ones; it has this size for any corpus.
SLOTS = 1 << 21
#: Texts that may meet on one shingle in one task; those with a more common one are dealt to several.
MEETING = 10_000
#: Pairs compared at once where texts meet on a shingle.
AT_ONCE = 1 << 18
#: Bits of the sketch that a text takes along in each order, and of the one that a crowded text takes to each shingle.
ORDER_BITS, SKETCH_BITS = 512, 2048
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words; of a shorter text, one of all its words."""
    words = split_texts(texts, LOWERED)
    hashes, lengths = word_hashes(words.vocabulary), np.diff(words.starts)
    at, keys = window_hashes(words, hashes, tuple(range(size)))
    bounds = np.searchsorted(at, words.starts)
    out = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for length in range(1, size):
        short = np.flatnonzero(lengths == length)
        if len(short):
            at, keys = window_hashes(words, hashes, tuple(range(length)))
            for text, key in zip(short, keys[np.searchsorted(at, words.starts[short])], strict=True):
                out[text] = np.array([key ^ np.uint64(length)])
    return out


def sketches(sets: list[np.ndarray], size: int = SKETCH_BITS) -> np.ndarray:
    """Per set, ``size`` bits that each of its members flips one of; two sets differ in at least as many members as bits."""
    flips = np.zeros((len(sets), size), bool)
    for row, keys in zip(flips, sets, strict=True):
        row[:] = np.bincount((keys * np.uint64(0x9FB21C651E98DF25) >> np.uint64(40)).astype(int) % size, minlength=size) & 1
    return np.packbits(flips, axis=1)


def may_be_similar(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, bits: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of rows (x, y) have sketches that don't rule out the ``similarity`` of their sets."""
    percent, out = round(100 * similarity), np.zeros(len(x), bool)
    for at in range(0, len(x), 1 << 16):
        a, b = x[at : at + (1 << 16)], y[at : at + (1 << 16)]
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
        out[at : at + len(a)] = (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets that aren't empty, as 16-bit numbers."""
    mixed = (np.concatenate(sets) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((mixed ^ m) * f, starts) for m, f in zip(_MASKS, _FACTORS, strict=True)], 1)
    return (least * np.uint32(2654435761) >> np.uint32(16)).astype(">u2")


def _scan(size: int):
    def scan(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), size)
        filled = [i for i, s in enumerate(sets) if len(s)]
        signatures = [None] * len(sets)
        bits = sketches(sets, ORDER_BITS)
        if filled:
            for i, row in zip(filled, _signatures([sets[i] for i in filled]), strict=True):
                signatures[i] = row.tobytes()
        mixed = np.uint64(0xA0761D6478BD642F)
        return {
            "row": batch.column("row"),
            "doc_id": batch.column("doc_id"),
            "key": batch.column("key"),
            "n_shingles": [len(s) for s in sets],
            # Two sums over the set name it with 128 bits.
            "one": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
            "two": pa.array(np.array([((s ^ (s >> np.uint64(31))) * mixed).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
            "signature": pa.array(signatures, pa.binary()),
            "sketch": pa.array([row.tobytes() for row in bits], pa.binary()),
        }

    return scan


def _neighbours(near: int, similarity: float):
    """Candidates among rows sorted by order; a pair must agree on about ``similarity`` of all values.

    A crowded text is paired with itself, and so are those at either end of a
    task's rows, whose neighbours may be in another task.
    """
    least = similarity * VALUES - 4 * (similarity * (1 - similarity) * VALUES) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            ids, groups, sizes = (batch.column(c).to_numpy() for c in ("class", "label", "n_shingles"))
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(len(ids), -1)
            bits = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            new = len(before[0]) if before else 0
            if before:
                ids, groups, sizes, keys, bits = (np.concatenate(x) for x in zip(before, (ids, groups, sizes, keys, bits), strict=True))
            tree, values = keys[:, 0], np.ascontiguousarray(keys[:, 1:]).view(np.uint16)
            place = np.ascontiguousarray(keys[:, :8]).view(">i8")[:, 0].astype(np.int64)
            same = (tree[1:] == tree[:-1]) & (values[1:, :LEAST_PREFIX] == values[:-1, :LEAST_PREFIX]).all(1)
            together, pairs = same, []
            for gap in range(1, near + 1):
                if gap > 1:
                    together = together[:-1] & same[gap - 1 :]
                at = np.flatnonzero(together & (groups[gap:] != groups[:-gap])) if len(ids) > gap else np.array([], int)
                at = at[at + gap >= new]
                # Sets of too different sizes can't be similar enough.
                small, large = np.minimum(sizes[at], sizes[at + gap]), np.maximum(sizes[at], sizes[at + gap])
                at = at[small >= (similarity - 1e-9) * large]
                at = at[(values[at] == values[at + gap]).sum(1) >= least]
                at = at[may_be_similar(at, at + gap, sizes, bits, similarity)]
                first, second = np.where(ids[at] < ids[at + gap], (at, at + gap), (at + gap, at))
                pairs.append((ids[first], ids[second], groups[first], groups[second], place[at]))
            begins = keys[:, : 1 + 2 * CROWDED_PREFIX]
            far = np.flatnonzero((begins[near + 1 :] == begins[: -near - 1]).all(1))
            at = np.concatenate([far, far + near + 1, [] if before else np.flatnonzero((begins == begins[:1]).all(1))]).astype(int)
            pairs.append((ids[at], ids[at], groups[at], groups[at], place[at]))
            columns = [pa.array(np.concatenate(x)) for x in zip(*pairs, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "a_label", "b_label", "place"])
            before = tuple(x[-near - 1 :] for x in (ids, groups, sizes, keys, bits))
        if before:
            ids, groups, _, keys, _ = before
            begins = keys[:, : 1 + 2 * CROWDED_PREFIX]
            at = np.flatnonzero((begins == begins[-1:]).all(1))
            place = np.ascontiguousarray(keys[:, :8]).view(">i8")[:, 0].astype(np.int64)
            columns = [pa.array(x[at]) for x in (ids, ids, groups, groups, place)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "a_label", "b_label", "place"])

    return compare


def _candidates(signed: DataFrame, orders: int, near: int, similarity: float) -> DataFrame:
    """Pairs of neighbours (a, b) from different groups, and a place in an order where they meet."""
    width = 2 * VALUES // ORDERS
    turned = [
        F.concat(F.lit(bytes([i])), F.substring("signature", i * width + 1, 2 * VALUES), F.substring("signature", 1, i * width))
        for i in range(orders)
    ]
    forest = signed.select("class", "label", "n_shingles", "sketch", F.explode(F.array(*turned)).alias("key"))
    forest = forest.repartitionByRange("key").sortWithinPartitions("key")
    found = forest.mapInArrow(_neighbours(near, similarity), "a long, b long, a_label long, b_label long, place long")
    return found.groupBy("a", "b", "a_label", "b_label").agg(F.min("place").alias("place"))


def _rare_shingles(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The rarest shingles of each text (class, label, text), as many as a similar set can't all lack.

    Of two similar sets the smaller has a shared shingle among its ``few``
    rarest, and the larger has it among those returned. Each of the latter
    goes to one part of a common shingle's texts, the former to all parts. A
    sketch of the whole set goes along, so that most pairs are refuted where they meet.
    """
    percent = round(100 * similarity)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            total += np.bincount((np.concatenate(shingle_sets(batch.column("text"), size)) % np.uint64(SLOTS)).astype(int), minlength=SLOTS)
        at = np.flatnonzero(total)
        for part in np.split(at, range(1 << 18, len(at), 1 << 18)):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(total[part])], ["slot", "n"])

    counted = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # at most SLOTS rows
    filled = np.zeros(SLOTS, np.int64)
    filled[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    table = texts.sparkSession.sparkContext.broadcast(filled)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            found, sets = [], shingle_sets(batch.column("text"), size)
            for text, (name, label, keys) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("class", "label")), sets, strict=True)):
                n = len(keys)
                common = table.value[(keys % np.uint64(SLOTS)).astype(int)]
                order = np.lexsort((keys, common))[: n - -(-percent * n // 100) + 1]
                few = n - -(-2 * percent * n // (100 + percent)) + 1
                parts = 1 + common[order] // MEETING
                copies = np.where(np.arange(len(order)) < few, parts, 1)
                at = np.repeat(np.arange(len(order)), copies)
                own = name % parts[at]
                part = np.where(at < few, np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies), own)
                key = keys[order][at] ^ part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                found.append((key.view(np.int64), np.full(len(at), name), np.full(len(at), label), np.full(len(at), n), at < few, part == own, np.full(len(at), text)))
            columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
            columns[-1] = pa.array([bits.tobytes() for bits in sketches(sets)], pa.binary()).take(columns[-1])
            yield pa.RecordBatch.from_arrays(columns, ["key", "class", "label", "n", "few", "own", "sketch"])

    return texts.mapInArrow(choose, "key long, class long, label long, n long, few boolean, own boolean, sketch binary")


def _meeting(similarity: float):
    """Candidates from different groups among rows sorted by shingle, without pairs whose sketches differ too much."""
    percent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = held
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]]
                new.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1))
                rows = [np.concatenate(x) for x in zip(held, new, strict=True)] if held else new
            if not rows or not len(rows[0]):
                continue
            # The last shingle's rows may go on in the next batch.
            end = len(rows[0]) if batch is None else int(np.searchsorted(rows[0], rows[0][-1]))
            held = [x[end:] for x in rows]
            key, ids, groups, sizes, few, own, bits = (x[:end] for x in rows)
            if not end:
                continue
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            lengths = np.diff(starts, append=end)
            mixed = np.minimum.reduceat(groups, starts) != np.maximum.reduceat(groups, starts)
            run = np.repeat(np.arange(len(starts)), lengths)
            small = np.flatnonzero(few & mixed[run])
            made = np.cumsum(lengths[run[small]])
            for part in np.split(small, np.unique(np.searchsorted(made, range(AT_ONCE, int(made[-1]) if len(made) else 0, AT_ONCE)))):
                times = lengths[run[part]]
                x = np.repeat(part, times)
                y = np.arange(len(x)) + np.repeat(starts[run[part]] - np.cumsum(times) + times, times)
                larger = (sizes[y] > sizes[x]) | ((sizes[y] == sizes[x]) & (ids[y] > ids[x]))
                good = own[y] & larger & (groups[x] != groups[y]) & (percent * sizes[y] <= 100 * sizes[x])
                x, y = x[good], y[good]
                good = may_be_similar(x, y, sizes, bits, similarity)
                x, y = x[good], y[good]
                a, b = np.where(ids[x] < ids[y], (x, y), (y, x))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[a], ids[b], groups[a], groups[b], key[a])], ["a", "b", "a_label", "b_label", "place"])

    return compare


def _crowded_candidates(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """All pairs of texts (class, label, text) from different groups that may be similar enough."""
    shingles = _rare_shingles(texts, size, similarity).repartition("key").sortWithinPartitions("key")
    found = shingles.mapInArrow(_meeting(similarity), "a long, b long, a_label long, b_label long, place long")
    return found.groupBy("a", "b", "a_label", "b_label").agg(F.min("place").alias("place"))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links between the groups of those pairs whose full sets are similar enough."""
    percent = round(100 * similarity)
    wanted = bit_filter(pairs.select(F.explode(F.array("a", "b")).alias("class")), "class")

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(batch.column("class").to_numpy())))

    # Texts compress well and their sets don't, so texts move and sets are made again.
    few = texts.mapInArrow(needed, "class long, text string").dropDuplicates(["class"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "y"):
            _, once, which = np.unique(batch.column("a").to_numpy(), return_index=True, return_inverse=True)
            first, keep = shingle_sets(batch.column("x").take(pa.array(once)), size), []
            for x, y in zip(which, shingle_sets(batch.column("y"), size), strict=True):
                both = len(np.intersect1d(first[x], y, assume_unique=True))
                keep.append(100 * both >= percent * (len(first[x]) + len(y) - both))
            yield batch.select(["a_label", "b_label", "place"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(few.select(F.col("class").alias("a"), F.col("text").alias("x")), "a")
    joined = joined.join(few.select(F.col("class").alias("b"), F.col("text").alias("y")), "b")
    return joined.select("a", "a_label", "b_label", "place", "x", "y").mapInArrow(compare, "a_label long, b_label long, place long")


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link whatever a batch's links connect straight to its smallest member, so that chains become short."""
    for batch in batches:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        for a, b in zip(batch.column("a_label").to_pylist(), batch.column("b_label").to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        members = [x for x in above if top(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array([top(x) for x in members], pa.int64()), pa.array(members, pa.int64())], ["a", "b"])


def _groups(links: DataFrame) -> DataFrame:
    """(old, new) for labels with a link: the smallest label that links reach."""
    near = links.repartitionByRange("place").sortWithinPartitions("place").select("a_label", "b_label")
    short = near.mapInArrow(_shorten, "a long, b long")
    ends = short.select(F.explode(F.array("a", "b")).alias("user_id"), F.struct("a").alias("ident")).distinct()
    return connected_labels(ends).select(F.col("user_id").alias("old"), F.col("label").alias("new"))


def drop_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns; see ``group_duplicates``."""
    name = free_name(docs, "row_key")
    kept = group_duplicates(docs, size, similarity).filter("kept").select(F.col("key").alias(name))
    return docs.withColumn(name, row_key()).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def group_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the rows whose sets of ``size``-word shingles have at least the Jaccard ``similarity``, transitively.

    Words are runs without ASCII white space, A-Z in lower case. Returns
    doc_id, n_shingles, component_id (the smallest doc_id of the group), kept,
    true for one row of each group, and key, the row's ``row_key``. A text without words, or null, has
    an empty set and is a group of its own. Of repeated rows one is kept. A
    null doc_id counts as larger than any other. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    rows = keyed(docs).withColumn("key", row_key()).withColumn("row", F.monotonically_increasing_id())
    schema = "row long, doc_id long, key long, n_shingles long, one long, two long, signature binary, sketch binary"
    map_batches(rows, _scan(size), schema).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    filled = sets.filter("n_shingles > 0")
    texts = keyed(docs).select(row_key("class"), "text")
    # One text stands for all with the same set; at first it is a group of its own.
    of_class = (F.min_by(c, "key").alias(c) for c in ("n_shingles", "signature", "sketch"))
    classes = saved(filled.groupBy("one", "two").agg(F.min("key").alias("class"), *of_class), "classes")
    labels = classes.select("class", F.col("class").alias("label"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The labels after joining the groups of similar pairs."""
        links = saved(_confirmed(pairs, texts, size, similarity), f"links-{name}")
        joined = labels.join(_groups(links), F.col("label") == F.col("old"), "left")
        return saved(joined.select("class", F.coalesce("new", "label").alias("label")), f"labels-{name}")

    for number, (orders, near) in enumerate(ROUNDS):
        pairs = saved(_candidates(classes.join(labels, "class"), orders, near, similarity), f"pairs-{number}")
        labels = linked(pairs.filter("a != b"), str(number))
    crowded = labels.join(pairs.filter("a = b").select(F.col("a").alias("class")).distinct(), "class")
    crowded = saved(texts.join(crowded, "class").dropDuplicates(["class"]).select("class", "label", "text"), "crowded")
    labels = linked(saved(_crowded_candidates(crowded, size, similarity), "pairs-crowded"), "crowded")

    own = filled.select("row", "doc_id", "key", "n_shingles", "one", "two").join(classes.select("one", "two", "class").join(labels, "class"), ["one", "two"])
    named = own.select("row", "doc_id", "key", "n_shingles", "label")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = named.groupBy("label").agg(F.min("doc_id").alias("component_id"), F.min_by("row", order).alias("first"))
    grouped = named.join(firsts, "label").select("doc_id", "n_shingles", "component_id", (F.col("row") == F.col("first")).alias("kept"), "key")
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), "key")
    return grouped.unionByName(alone)
