"""Identifying the language of a text in two steps.

A text's family of languages is decided first, then the language within it,
each time by a vote of linear support vector machines that separate two
classes. Close languages so get classifiers that only look at what tells them
apart. Features are counts of three-byte sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import ALPHANUMERIC, keyed, map_batches, plain_texts, slices
from vitrine.session import new_run_dir

#: ISO 639-1 codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
FEATURES = 4096
#: Texts whose features are held at once.
AT_ONCE = 1024
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
# Digits don't tell languages apart, so they count as space here.
_LETTERS = bytes(32 if 48 <= b <= 57 else b for b in ALPHANUMERIC)


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text, a unit vector of the square roots of its hashed three-byte sequences' counts."""
    texts = plain_texts(texts)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    content = data[int(ends[0]) : int(ends[-1])].to_pybytes() if data is not None else b""
    letters = np.frombuffer(content.translate(_LETTERS), np.uint8).astype(np.uint32)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (start, stop) in enumerate(zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)):
        part = letters[start:stop]
        key = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        blank = (part[1:-1] == 32) & ((part[:-2] == 32) | (part[2:] == 32))
        out[i] = np.bincount(key[~blank], minlength=FEATURES)
    np.sqrt(out, out=out)
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


class Choice(NamedTuple):
    """Classifiers between each two of some classes: weights by feature, with the constant as last row."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes (ties: the larger margins) and how sure the choice is, from 0 to 1."""
        if len(self.classes) == 1:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = features @ self.weights[:-1] + self.weights[-1]
        votes = np.zeros((len(features), len(self.classes)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            sure = 1 / (1 + np.exp(-4 * margins[:, k]))
            votes[:, a] += (margins[:, k] > 0) + sure / len(self.classes)
            votes[:, b] += (margins[:, k] <= 0) + (1 - sure) / len(self.classes)
        best = votes.argmax(1)
        least = np.ones(len(features))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            sure = 1 / (1 + np.exp(-4 * np.abs(margins[:, k])))
            least = np.where((best == a) | (best == b), np.minimum(least, sure), least)
        return best, least


class LanguageModel(NamedTuple):
    family: Choice
    languages: list[Choice]


def train(docs: DataFrame, learn: Column | None = None, per_language: int = 500) -> LanguageModel | None:
    """Fit on texts with a ``lang``, from rows where ``learn`` holds.

    Each language is learned from at most ``per_language`` texts, those with
    the smallest hashes, so the work of fitting is bounded. None if there is
    no text to learn from.
    """
    learned = F.col("lang").isNotNull() & (F.length("text") > 0)
    named = docs.filter(learned if learn is None else learned & learn).select("doc_id", "text", "lang")
    # A share of each language a little over the number wanted, so few texts are moved however many there are.
    counts = named.groupBy("lang").count().collect()  # a row for each language
    chance = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    few = F.lit(False)
    for row in counts:
        few = few | ((F.col("lang") == row["lang"]) & (chance <= 2 * per_language / row["count"]))
    first = Window.partitionBy("lang").orderBy(chance, "doc_id")
    sample = named.filter(few).withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language)

    def vectors(batch: pa.RecordBatch) -> dict:
        # Most features of a text are 0, so only the others are kept, each with its number.
        numbers, values, texts = [], [], batch.column("text")
        for start in range(0, len(texts), AT_ONCE):
            for row in text_features(texts.slice(start, AT_ONCE)):
                numbers.append(np.flatnonzero(row).astype("<u2"))
                values.append(row[numbers[-1]].astype("<f4"))
        return {
            "lang": batch.column("lang"),
            "numbers": pa.array([x.tobytes() for x in numbers], pa.binary()),
            "features": pa.array([x.tobytes() for x in values], pa.binary()),
        }

    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language")
    map_batches(sample, vectors, "lang string, numbers binary, features binary").write.parquet(folder)
    examples = spark.read.parquet(folder)
    known = sorted(r.lang for r in examples.select("lang").distinct().collect())  # a row for each language
    if not known:
        return None
    families: dict[str, list[str]] = {}
    for lang in known:
        families.setdefault(_FAMILY.get(lang, lang), []).append(lang)

    # Each two classes are separated by a task of its own, from the examples of their languages.
    choices = [families, *({x: [x] for x in langs} for langs in families.values())]
    pairs = [(i, a, b) for i, groups in enumerate(choices) for a, b in combinations(groups, 2)]
    sides = [(lang, p, first) for p, (i, *ends) in enumerate(pairs) for end, first in zip(ends, (True, False), strict=True) for lang in choices[i][end]]
    table = spark.createDataFrame(sides, "lang string, pair int, first boolean")
    fitted = examples.join(F.broadcast(table), "lang").groupBy("pair").applyInArrow(_separate, "pair int, weights array<double>")
    weights = {r.pair: r.weights for r in fitted.collect()}  # a row for each two classes
    found = [[np.zeros((FEATURES + 1, 0)), *(np.array(weights[p])[:, None] for p, pair in enumerate(pairs) if pair[0] == i)] for i in range(len(choices))]
    family, *languages = (Choice(list(groups), np.hstack(columns)) for groups, columns in zip(choices, found, strict=True))
    return LanguageModel(family, languages)


def _separate(rows: pa.Table) -> pa.Table:
    """Fit one linear support vector machine to the rows of a pair of classes."""
    x = np.zeros((len(rows), FEATURES + 1), np.float32)
    for row, numbers, values in zip(x, rows["numbers"], rows["features"], strict=True):
        row[np.frombuffer(numbers.as_buffer(), "<u2")] = np.frombuffer(values.as_buffer(), "<f4")
    x[:, -1] = 1
    weights = fit_margin(x, np.where(rows["first"].to_numpy(), 1, -1))
    return pa.table({"pair": rows["pair"][:1], "weights": pa.array([weights], pa.list_(pa.float64()))})


def fit_margin(x: np.ndarray, side: np.ndarray, decay: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the constant last, with the least squared hinge loss of unit vectors, each followed by 1, on sides 1 and -1.

    Accelerated gradient descent; both sides count alike, however many examples they have.
    """
    share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(1 - side * (x @ ahead), 0)
        slope = decay * ahead - 2 * ((share * side * short).astype(np.float32) @ x)
        new = ahead - slope / (4 + decay)
        weights, ahead = new, new + (step / (step + 3)) * (new - weights)
    return weights.astype(float)


def _lettered(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(plain_texts(texts), r"\pL")


def _languages(texts: pa.Array, model: LanguageModel | None) -> tuple[pa.Array, np.ndarray]:
    """Each text's language and how sure it is."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if model is not None:
        lettered = _lettered(texts).to_numpy(zero_copy_only=False)
        for start in range(0, len(texts), AT_ONCE):
            features = text_features(texts.slice(start, AT_ONCE))
            family, sure = model.family.decide(features)
            for i, choice in enumerate(model.languages):
                rows = np.flatnonzero((family == i) & lettered[start : start + AT_ONCE])
                if len(rows):
                    best, inner = choice.decide(features[rows])
                    names[start + rows], scores[start + rows] = np.array(choice.classes, object)[best], sure[rows] * inner
    return pa.array(names, pa.string()), scores


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model. Other columns are ignored.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        names, scores = _languages(batch.column("text"), model)
        return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}

    return map_batches(keyed(docs), predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, certain: float = 0.95) -> DataFrame:
    """The rows whose text has a recognisable language, with that language as ``lang``.

    The prediction fills a null ``lang`` and corrects another where its score
    is at least ``certain``. Rows with a null text or one without letters go;
    if there is no model, all others stay as they are.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("lang")
            names, scores = _languages(batch.column("text"), model)
            named = pc.if_else(pc.equal(names, UNKNOWN), None, names)
            known = pc.coalesce(pc.if_else(pa.array(scores >= certain), named, None), batch.column(at), named)
            yield batch.set_column(at, batch.schema.field(at), known).filter(_lettered(batch.column("text")))

    return docs.mapInArrow(keep, docs.schema)
