"""Which beginnings conversations share, and how much text storing them once would save.

Conversations are paths in a trie whose nodes are the distinct sequences of
their first turns. Sorted by path, they are dealt to shards, and each shard
writes its part of the trie as balanced parentheses in depth-first order. The
least excess of each block of parentheses finds where a node's subtree closes;
ranks of leaves and running sums between both ends then give the counts of all
nodes at once.

A node can only lie in several shards if it is on the first or the last path of
each. These spines are few, and one pass over them in order merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir

#: Turns of sorted conversations that one shard holds; a longer conversation has one to itself.
SHARD_TURNS = 1 << 18
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SHARD_NODE = f"place long, name binary, parent_name binary, parent_conv_id long, text_length long, {_NODE}"


class Parentheses:
    """A tree as balanced parentheses, given the depths of its nodes in depth-first order."""

    BLOCK = 64

    def __init__(self, depths: np.ndarray) -> None:
        self.opens = 2 * np.arange(len(depths)) - depths
        signs = np.full(2 * len(depths), -1, np.int32)
        signs[self.opens] = 1
        self.excess = np.cumsum(signs, dtype=np.int32)
        self.blocks = 1 << (-(-len(signs) // self.BLOCK) - 1).bit_length()
        padded = np.full(self.blocks * self.BLOCK, np.iinfo(np.int32).max, np.int32)
        padded[: len(signs)] = self.excess
        self.rows = padded.reshape(-1, self.BLOCK)
        # A heap: entry i has the smaller of entries 2i and 2i + 1, the last half has the blocks' minima.
        self.least = np.concatenate([np.zeros(self.blocks, np.int32), self.rows.min(1)])
        for i in reversed(range(self.blocks.bit_length() - 1)):
            self.least[1 << i : 2 << i] = self.least[2 << i : 4 << i].reshape(-1, 2).min(1)

    def closes(self) -> np.ndarray:
        """Where each node's parenthesis closes: the next place with less excess than before it opened."""
        want = self.excess[self.opens] - 1
        at = self.opens + 1
        left = np.arange(len(at))
        far = []
        while len(left):
            beyond = at[left] % self.BLOCK == 0
            far.append(left[beyond])
            left = left[~beyond]
            left = left[self.excess[at[left]] != want[left]]
            at[left] += 1
        far = np.concatenate(far)
        entry, goal = at[far] // self.BLOCK + self.blocks, want[far]
        while (high := np.flatnonzero(self.least[entry] > goal)).size:
            entry[high] = np.where(entry[high] & 1, (entry[high] + 1) >> 1, entry[high] + 1)
        while (inner := np.flatnonzero(entry < self.blocks)).size:
            entry[inner] = 2 * entry[inner] + (self.least[2 * entry[inner]] > goal[inner])
        block = entry - self.blocks
        at[far] = block * self.BLOCK + (self.rows[block] == goal[:, None]).argmax(1)
        return at


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _shared_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it."""
    shared, depth = np.zeros(len(sizes), np.int64), 0
    both = np.minimum(sizes, np.concatenate([[0], sizes[:-1]]))
    more = np.flatnonzero(both)
    while len(more):
        more = more[(turns[starts[more] + depth] == turns[starts[more - 1] + depth]).all(1)]
        depth += 1
        shared[more] = depth
        more = more[both[more] > depth]
    return shared


def _shard_nodes(paths: pa.Table, place: int) -> pa.RecordBatch:
    """All nodes of one shard's paths, which are distinct and sorted.

    A node on a spine has a name, and its counts leave out whatever lies on a spine.
    """
    keys = paths["path"].to_pylist()
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    sizes = np.array([len(k) // 16 for k in keys])
    lengths = np.concatenate([[0], paths["lengths"].combine_chunks().flatten().to_numpy()]).astype(np.int64)
    starts = _sums(sizes)[:-1]
    shared = _shared_turns(turns, starts, sizes)
    new = sizes - shared
    ends = np.cumsum(new)  # the node at which each path ends
    number = int(ends[-1]) + 1
    nodes = np.arange(number)
    first = np.concatenate([[0], np.repeat(np.arange(len(sizes)), new)])  # each node's first path
    depth = np.concatenate([[0], nodes[:-1] - np.repeat(ends - new, new) + np.repeat(shared, new) + 1])
    at = starts[first] + depth - 1  # each node's last turn
    at[0] = -1

    tree = Parentheses(depth)
    after = nodes + (tree.closes() - tree.opens + 1) // 2
    stop = np.append(first, len(sizes))[after]
    by_depth = np.sort(depth * number + nodes)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * number + nodes) - 1] % number

    members = _sums(paths["n"].to_numpy())
    n_convs = members[stop] - members[first]
    ids = np.append(paths["conv_id"].to_numpy(), np.iinfo(np.int64).max)
    conv_id = np.minimum.reduceat(ids, np.stack([first, stop], 1).ravel())[::2]
    spine = (nodes <= sizes[0]) | (after == number)
    leaves = _sums((after == nodes + 1) & ~spine)
    saved = _sums(np.where(spine, 0, (n_convs - 1) * lengths[at + 1]))

    names = {0: b"\0" * 16}
    for node in np.flatnonzero(spine)[1:].tolist():
        names[node] = hashlib.blake2b(names[int(parent[node])] + turns[at[node]].tobytes(), digest_size=16).digest()
    under = spine[parent]
    under[0] = False
    sha = np.full(number, _NO_ENDS, object)
    sha[ends] = paths["ends_sha256"].to_pylist()
    columns = {
        "place": pa.array(place + nodes, mask=~spine),
        "name": pa.array([names.get(n) for n in range(number)], pa.binary()),
        "parent_name": pa.array([names[p] if u else None for p, u in zip(parent.tolist(), under.tolist(), strict=True)], pa.binary()),
        "parent_conv_id": pa.array(conv_id[parent], mask=spine[parent]),
        "text_length": pa.array(lengths[at + 1]),
        "depth": pa.array(depth),
        "conv_id": pa.array(conv_id),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(np.bincount(parent[~spine], minlength=number)),
        "n_leaves": pa.array(leaves[after] - leaves[:-1]),
        "saved_tokens": pa.array(saved[after] - saved[:-1]),
        "ends_sha256": pa.array(sha, pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _encode(most: int):
    """The nodes of sorted paths, in shards of about ``most`` turns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            begin = 0
            ends = np.cumsum(pc.binary_length(batch.column("path")).to_numpy() // 16 + 1)
            while begin < batch.num_rows:
                before = ends[begin - 1] if begin else 0
                stop = max(begin + 1, int(np.searchsorted(ends, before + most - size, "right")))
                held.append(batch.slice(begin, stop - begin))
                size += int(ends[stop - 1] - before)
                begin = stop
                if size >= most or begin < batch.num_rows:
                    yield _shard_nodes(pa.Table.from_batches(held), place)
                    place, held, size = place + size + 1, [], 0
        if held:
            yield _shard_nodes(pa.Table.from_batches(held), place)

    return encode


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the shards' spines, which come in depth-first order; holds one path at a time."""
    path: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = path.pop()
        node["own_leaves"] += not node["n_children"]
        node["own_saved"] += (node["n_convs"] - 1) * node["text_length"]
        if path:
            path[-1]["own_leaves"] += node["own_leaves"]
            path[-1]["own_saved"] += node["own_saved"]
        node["n_leaves"] += node["own_leaves"]
        node["saved_tokens"] += node["own_saved"]
        done.append(node)

    def out() -> pa.RecordBatch:
        fields = [f.split()[0] for f in _SHARD_NODE.split(", ")]
        columns = [pa.array([n[f] for n in done], pa.binary() if "name" in f else pa.string() if "sha" in f else pa.int64()) for f in fields]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, fields)

    for batch in batches:
        for node in batch.to_pylist():
            depth = node["depth"]
            if len(path) > depth and path[depth]["name"] == node["name"]:
                known = path[depth]
                known["conv_id"] = min(known["conv_id"], node["conv_id"])
                for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    known[count] += node[count]
                if node["ends_sha256"] != _NO_ENDS:
                    known["ends_sha256"] = node["ends_sha256"]
                continue
            while len(path) > depth:
                close()
            if path:
                path[-1]["n_children"] += 1
            path.append(node | {"own_leaves": 0, "own_saved": 0})
        yield out()
    while path:
        close()
    yield out()


def _path_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, from rows sorted by path and id that list some of its conversations."""
    held, sha = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and held["path"] == row["path"]:
                held["n"] += row["n"]
                sha.update(b"," + row["ids"].encode())
                continue
            if held:
                done.append(held | {"ends_sha256": sha.hexdigest()})
            held, sha = row, hashlib.sha256(row["ids"].encode())
        yield _path_rows(done)
    if held:
        yield _path_rows([held | {"ends_sha256": sha.hexdigest()}])


def _path_rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"path": pa.binary(), "lengths": pa.list_(pa.int32()), "n": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in types.items()], list(types))


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table with a row for each turn (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, and of role and text where
    it is the same. A null role or text becomes empty. Rows without a conv_id
    are left out, and other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", role, text).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of conversations (conv_id, turns: an array of role and text).

    A node of depth d stands for one sequence of d first turns; the root, of
    depth 0, for none. Its conversations are those that begin so. Returns for
    each node its smallest conv_id, the depth, the parent's conv_id (null for
    the root), the numbers of conversations, children and leaves below, the
    characters that storing each turn of its subtree once would save, and a
    SHA-256 of the ids of the conversations that end there, in ascending order
    and joined by commas. A conversation without turns ends at the root. Ids
    are expected to be distinct; without conversations there is no node. A
    conversation's turns must fit into one row.
    """
    spark, folder = conversations.sparkSession, new_run_dir(conversations.sparkSession, "prefix-trie")

    def hashed(turn: Column) -> Column:
        return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))

    paths = conversations.select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", hashed), "")).alias("path"),
        F.transform("turns", lambda t: F.length(t["text"])).alias("lengths"),
    )
    # Conversations with one path are listed in parts, so that no list grows with their number.
    listed = paths.groupBy("path", F.shiftright("conv_id", 16).alias("part")).agg(
        F.any_value("lengths").alias("lengths"), F.count("*").alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    texts = F.array_join(F.transform("ids", lambda i: i.cast("string")), ",")
    listed = listed.select("path", "part", "lengths", "n", F.col("ids")[0].alias("conv_id"), texts.alias("ids"))
    schema = "path binary, lengths array<int>, n long, conv_id long, ends_sha256 string"
    ended = listed.repartition("path").sortWithinPartitions("path", "part").mapInArrow(_path_ends, schema)
    ended.write.parquet(f"{folder}/paths")
    ended = spark.read.parquet(f"{folder}/paths").repartitionByRange("path").sortWithinPartitions("path")
    ended.mapInArrow(_encode(shard_turns), _SHARD_NODE).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")

    spines = shards.filter("name is not null").repartition(1).sortWithinPartitions("place")
    spines.mapInArrow(_merge_spines, _SHARD_NODE).write.parquet(f"{folder}/spines")
    spines = spark.read.parquet(f"{folder}/spines")
    inner = shards.filter("name is null")
    columns = ["conv_id", "depth", "parent_conv_id", *(f.split()[0] for f in _NODE.split(", ")[2:])]
    above = spines.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("above"))
    under = inner.filter("parent_name is not null").unionByName(spines).join(above, "parent_name", "left")
    return inner.filter("parent_name is null").select(columns).unionByName(under.withColumn("parent_conv_id", F.col("above")).select(columns))
