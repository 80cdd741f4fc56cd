"""Predicting which frequent word comes next from the words before it.

The most frequent words have a number each; all others share 0. A text is so a
row of numbers, and each is predicted bit by bit: counts after hashed contexts
of the last one, two and three numbers give a probability each, and weights
chosen by how often the longer contexts are known mix them in the logistic
domain. Contexts are counted over all training texts in tables of a fixed size.
The weights are learned online on all of them as well: each task learns from its
own texts, and the tasks' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import LOWERED, Words, added_arrays, keyed, slices, split_texts

BITS = 8
NUMBERED = (1 << BITS) - 1
#: Slots for contexts of the last number, of the last two and of the last three.
SLOTS = (1 << 16, 1 << 17, 1 << 17)
_FIRST = np.cumsum([0, *SLOTS])
GATES, INPUTS = 36, len(SLOTS) + 1
UNTAUGHT = np.full((GATES, INPUTS), 1 / len(SLOTS))


class Contexts:
    """The bits of some texts' numbers, with the slots of their contexts. Every text ends with a 0."""

    def __init__(self, words: Words, numbered: pa.Array):
        number = pc.index_in(words.vocabulary, numbered).fill_null(-1).to_numpy().astype(np.uint32) + np.uint32(1)
        ends = words.starts[1:] + np.arange(len(words.starts) - 1)
        inside = np.ones(len(words.codes) + len(ends), bool)
        inside[ends] = False
        self.number = np.zeros(len(inside), np.uint32)
        self.number[inside] = number[words.codes]
        self.starts = np.concatenate([[0], ends + 1])
        before = []
        for back in (1, 2, 3):
            shifted = np.zeros_like(self.number)
            shifted[back:] = self.number[:-back]
            for place in range(back):  # nothing stands before a text
                first = self.starts[:-1] + place
                shifted[first[first < self.starts[1:]]] = 0
            before.append(shifted)
        two = (before[0] << 8 | before[1]) + np.uint32(1 << 24)
        self._hashes = (two * np.uint32(0x9E3779B1), (two ^ before[2] * np.uint32(0x01000193)) * np.uint32(0x85EBCA6B))
        self._last = before[0]
        # Numbers that follow the same three have the same slots, so each such run is looked at once.
        runs = self.number << np.uint32(24) | before[0] << np.uint32(16) | before[1] << np.uint32(8) | before[2]
        _, self.distinct, self.run, self.times = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)

    def each_bit(self, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each bit of the numbers at ``part``, its value and its slots, one row for each length of context."""
        number = self.number[part]
        for place in range(BITS):
            node = (number | np.uint32(1 << BITS)) >> np.uint32(BITS - place)
            slots = [self._last[part] << np.uint32(8) | node]
            for first, size, key in zip(_FIRST[1:], SLOTS[1:], self._hashes, strict=False):
                mixed = (key[part] ^ node * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
                slots.append((mixed >> np.uint32(32 - size.bit_length() + 1)) + np.uint32(first))
            yield (number >> np.uint32(BITS - 1 - place) & np.uint32(1)).astype(bool), np.stack(slots)


class Predictions:
    """What each slot predicts and how well it is known, worked out once for all bits that look it up."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray):
        self._stretched = np.log((ones + 0.05) / (zeros + 0.05)).astype(np.float32)
        self._known = np.minimum(np.log2(zeros + ones + 1).astype(np.int64), 5).astype(np.int8)

    def inputs(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predictions in the logistic domain and the gates, for one row of slots for each length of context."""
        out = np.empty((slots.shape[1], INPUTS), np.float32)
        for i, row in enumerate(slots):
            out[:, i] = self._stretched[row]
        out[:, -1] = 0.3
        return out, self._known[slots[1]].astype(np.int64) * 6 + self._known[slots[2]]


class WordOrder(NamedTuple):
    numbered: pa.Array
    counts: np.ndarray  # zeros and ones of every slot
    weights: np.ndarray

    def costs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the log10 probability of its numbers, and how many of them are 0, the end included."""
        contexts = Contexts(words, self.numbered)
        cost, predictions = np.zeros(len(contexts.distinct)), Predictions(*self.counts)
        for at in range(0, len(cost), 1 << 17):
            part = slice(at, at + (1 << 17))
            for bit, slots in contexts.each_bit(contexts.distinct[part]):
                inputs, gates = predictions.inputs(slots)
                signed = np.einsum("ij,ij->i", inputs, self.weights[gates]) * np.where(bit, -1, 1)
                cost[part] -= np.logaddexp(0, np.clip(signed, -16, 16))
        sums = np.concatenate([[0], np.cumsum(cost[contexts.run] / np.log(10))])
        others = np.concatenate([[0], np.cumsum(contexts.number == 0)])
        return np.diff(sums[contexts.starts]), np.diff(others[contexts.starts])


class Learner:
    """Weights for each gate, moved along the coding cost's gradient. Each bit is left out of its own counts."""

    def __init__(self, counts: np.ndarray):
        self.weights, self.learned = UNTAUGHT.copy(), 0
        zeros, ones = counts
        without_zero, without_one = Predictions(np.maximum(zeros - 1, 0), ones), Predictions(zeros, np.maximum(ones - 1, 0))
        self._left_out = without_zero, without_one
        self._squares = np.full(self.weights.shape, 1e-6)

    def learn(self, contexts: Contexts) -> None:
        """Learn from all numbers, in mixed order."""
        mixed = np.random.default_rng(0).permutation(len(contexts.distinct))
        for start in range(0, len(mixed), 2_000):
            part = mixed[start : start + 2_000]
            weight = contexts.times[part]
            for bit, slots in contexts.each_bit(contexts.distinct[part]):
                inputs, gates = self._left_out[0].inputs(slots)
                inputs[bit], gates[bit] = self._left_out[1].inputs(slots[:, bit])
                error = bit - 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", inputs, self.weights[gates]), -16, 16)))
                error *= weight
                slope = np.stack([np.bincount(gates, error * inputs[:, k], GATES) for k in range(INPUTS)], 1)
                slope /= np.maximum(np.bincount(gates, weight, GATES), 1)[:, None]
                self._squares += slope**2
                self.weights += 0.02 * slope / np.sqrt(self._squares)
        self.learned += len(contexts.number)


def train(docs: DataFrame, learn: Column, numbered: list[str]) -> WordOrder:
    """Learn from all rows where ``learn`` holds; ``numbered`` are the frequent words."""
    known = pa.array(numbered[:NUMBERED], pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _FIRST[-1]), np.int64)
        for batch in slices(batches):
            contexts = Contexts(split_texts(batch.column("text"), LOWERED), known)
            for at in range(0, len(contexts.distinct), 1 << 17):
                part = slice(at, at + (1 << 17))
                for bit, slots in contexts.each_bit(contexts.distinct[part]):
                    for value in (False, True):
                        times = np.tile(contexts.times[part][bit == value], len(SLOTS))
                        total[int(value)] += np.bincount(slots[:, bit == value].ravel(), times, _FIRST[-1]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array([t.tobytes() for t in total])], ["part", "sums"])

    learned = keyed(docs.filter(learn))
    sums = added_arrays(learned.select("text").mapInArrow(count, "part int, sums binary"))
    counts = np.stack([sums.get(i, np.zeros(_FIRST[-1])) for i in (0, 1)]).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(shared.value)
        for batch in slices(batches):
            learner.learn(Contexts(split_texts(batch.column("text"), LOWERED), known))
        values = np.append(learner.weights * learner.learned, learner.learned)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["cell", "value"])

    cells = learned.select("text").mapInArrow(fit, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = cells.orderBy("cell").toPandas()["value"].to_numpy()  # a row for each weight
    weights = values[:-1].reshape(GATES, INPUTS) / values[-1] if len(values) and values[-1] else UNTAUGHT
    return WordOrder(known, counts, weights.astype(np.float32))
