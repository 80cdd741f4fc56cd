"""Scoring the quality of texts with a small neural network over word vectors.

Word vectors come from random indexing: every word has a fixed sparse pattern
of a few +1 and -1, and its vector is the sum of the patterns of all words that
stand near it anywhere in the collection. Words share a fixed number of slots
by their hash, so vectors of any collection have one size. A text is described
by the mean and the spread of its words' vectors and by how alike the vectors of
successive words are. A network with one hidden layer turns that into a
probability, with a temperature fitted on examples that it didn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import added_arrays, gather, keyed, map_batches, slices, split_texts, word_hashes
from vitrine.session import new_run_dir

SLOTS, WIDTH = 8192, 32
FEATURES = 2 * WIDTH + 1
#: Words on either side whose patterns a word's vector takes in.
NEAR = 2
#: Slots that are added up together; each task sends one row for each such part.
PART = 1024
_RANDOM = np.random.default_rng(11)
_PLACES = _RANDOM.integers(0, WIDTH, (SLOTS, 2))
_SIGNS = _RANDOM.choice([-1.0, 1.0], (SLOTS, 2))


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all texts' words, and where each text's begin. Marks at a word's end are a word of their own."""
    words = split_texts(texts)
    parted = split_texts(pc.replace_substring_regex(words.vocabulary, r"([\pL\pN])([^\pL\pN]+)$", r"\1 \2"))
    slots = (word_hashes(parted.vocabulary) % np.uint64(SLOTS)).astype(np.int64)
    out, begins = gather(slots[parted.codes], parted.starts, words.codes)
    return out, begins[words.starts]


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS * WIDTH, np.int64)
    for batch in slices(batches):
        slots, starts = word_slots(batch.column("text"))
        owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        for gap in range(1, NEAR + 1):
            inside = owner[gap:] == owner[:-gap]
            left, right = slots[:-gap][inside], slots[gap:][inside]
            for word, other in ((left, right), (right, left)):
                for i in range(2):
                    cells = word * WIDTH + _PLACES[other, i]
                    total += np.bincount(cells, _SIGNS[other, i], SLOTS * WIDTH).astype(np.int64)
    parts = [part.tobytes() for part in total.reshape(-1, PART * WIDTH)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for each slot, from all texts; zeros for a slot without words. Its size is fixed."""
    sums = added_arrays(docs.select("text").mapInArrow(_neighbour_sums, "part int, sums binary"))
    total = np.concatenate([sums.get(part, np.zeros(PART * WIDTH)) for part in range(SLOTS // PART)])
    vectors = total.reshape(SLOTS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def text_features(texts: pa.Array, vectors: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """Per text, its word vectors' mean and standard deviation, and the mean product of successive ones.

    A text without words has zeros.
    """
    slots, starts = word_slots(texts)
    out = np.zeros((len(texts), FEATURES))
    alike = np.zeros(len(slots) + 1)
    for at in range(0, len(slots) - 1, block):
        part = vectors[slots[at : at + block + 1]]
        alike[at + 2 : at + len(part) + 1] = np.einsum("ij,ij->i", part[1:], part[:-1])
    alike = np.cumsum(alike)
    for text in np.flatnonzero(np.diff(starts)):
        seen, times = np.unique(slots[starts[text] : starts[text + 1]], return_counts=True)
        share, of_word = times / times.sum(), vectors[seen]
        mean = share @ of_word
        out[text, :WIDTH] = mean
        out[text, WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(share @ (of_word * of_word) - mean * mean, 0))
        out[text, -1] = (alike[starts[text + 1]] - alike[starts[text] + 1]) / times.sum()
    return out


class Network(NamedTuple):
    """One hidden layer; inputs are centred and scaled first, and the output is divided by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh(((features - self.centre) / self.scale) @ self.hidden[:-1] + self.hidden[-1])
        return inner @ self.output[:-1] + self.output[-1]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(features) / self.temperature)


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(features: np.ndarray, good: np.ndarray, weights: np.ndarray, units: int = 24, steps: int = 400) -> Network:
    """Learn from four in five examples and fit the temperature on the others."""
    random = np.random.default_rng(5)
    place = random.permutation(len(good))
    check, learn = np.split(place, [len(good) // 5])
    centre, scale = features[learn].mean(0), features[learn].std(0) + 1e-3
    x, y, w = (features[learn] - centre) / scale, good[learn], weights[learn] / weights[learn].sum()
    values = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1] + 1, units)), np.zeros(units + 1)]
    values[1][:-1] = random.normal(0, 1 / np.sqrt(units), units)
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        inner = np.tanh(x @ values[0][:-1] + values[0][-1])
        error = w * (_logistic(inner @ values[1][:-1] + values[1][-1]) - y)
        back = error[:, None] * values[1][:-1] * (1 - inner * inner)
        slopes = [np.vstack([x.T @ back, back.sum(0)]), np.append(inner.T @ error, error.sum())]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * values[i]
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope * slope - second[i])
            values[i] -= 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    network = Network(centre, scale, *values, 1.0)
    if len(check):
        logits, sign = network.logits(features[check]), np.where(good[check], 1, -1)
        choices = np.geomspace(1, 8, 40)  # never sharper than learned
        loss = [(weights[check] * np.logaddexp(0, -sign * logits / t)).sum() for t in choices]
        network = network._replace(temperature=float(choices[int(np.argmin(loss))]))
    return network


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel | None:
    """Fit on the texts of the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    Word vectors take in all texts. The network learns from at most
    ``per_label`` documents of either kind, those with the smallest hashes,
    each weighted to stand for its kind's share. None if no text has a label.
    """
    marked = labels.filter(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    marked = marked.filter("doc_id is not null")
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}  # two rows at most
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    few = F.lit(False)
    for quality, number in counts.items():
        few = few | ((F.col("quality") == quality) & (chance <= 2 * per_label / number))
    order = Window.partitionBy("quality").orderBy(chance, "doc_id")
    chosen = marked.filter(few).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label)
    # At most 2 * per_label ids are sent to the texts, so no text moves that isn't learned from.
    texts = keyed(docs).join(F.broadcast(chosen.select("doc_id", "quality").distinct()), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def describe(batch: pa.RecordBatch) -> dict:
        features = text_features(batch.column("text"), shared.value)
        return {"quality": batch.column("quality"), "features": pa.array(list(features), pa.list_(pa.float64()))}

    folder = new_run_dir(docs.sparkSession, "text-quality")
    map_batches(texts, describe, "quality int, features array<double>").write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder).orderBy("features", "quality").toArrow()  # 2 * per_label rows at most
    if not rows.num_rows:
        return None
    good = rows["quality"].to_numpy() == 1
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    weights = np.where(good, counts.get(1, 0) / max(good.sum(), 1), counts.get(0, 0) / max((~good).sum(), 1))
    return QualityModel(vectors, fit_network(features, good, weights))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) for every row: how likely its text is good, from 0 to 1.

    A null text counts as empty; all texts without words share one score.
    Without a model every score is 0.5. Repeated rows are scored each for
    itself, and other columns are ignored.
    """
    if model is None:
        return keyed(docs).select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict:
        features = text_features(batch.column("text"), shared.value.vectors)
        return {"doc_id": batch.column("doc_id"), "score": shared.value.network.probability(features)}

    return map_batches(keyed(docs), score, "doc_id long, score double")
