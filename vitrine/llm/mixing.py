"""Scoring texts with a context-mixing model of words' bits.

A word is spelled bit by bit. For each bit several predictors give a
probability: counts after hashed contexts of the last one to four bytes, and
counts of all known words that begin the same way. A gate chosen by how often
that beginning is known picks the weights that mix them in the logistic
domain; the weights are learned online. A last map then corrects the mixed
probability by what really followed such predictions. Over a text, words are
also weighed by how much likelier they are in each language of the training
texts; these gates adapt from word to word.

The most frequent words aren't spelled: a second mixing model predicts along the
text, from the words before, which of them comes next, or that another word does
(see ``word_order``).

Spark counts the words first. Training and scoring of spellings run over
distinct words, so their work follows the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm import word_order
from vitrine.llm.words import LOWERED, keyed, map_batches, split_texts
from vitrine.session import new_run_dir

#: Slots of the table of hashed contexts; it has this size for any corpus, so it can be sent to every task.
TABLE_BITS = 21
#: Numbers of preceding bytes that a hashed context holds.
CONTEXTS = (1, 2, 3, 4)
#: Beginnings of words are counted within groups that share so many bytes.
GROUPED = 4
#: Words, and their bytes, that are spelled together; groups with more are split where their words part.
TOGETHER, TOGETHER_BYTES = 20_000, 1 << 19
#: Bytes of words whose bits are looked up at once; each takes several hundred bytes of memory meanwhile.
AT_ONCE = 1 << 15
#: Most frequent words, whose scores every task holds; others are joined.
FREQUENT = 1 << 17
#: A gate for each of the first places in a word, then one for each range of a beginning's count.
INPUTS, GATES, STEPS = len(CONTEXTS) + 2, GROUPED + 24, 73
LEAST = 1e-8  # no bit is ever quite certain


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -18, 18)))


class Bits:
    """The bits of some words in sorted order, each with its contexts' slots and its beginning's counts.

    If these are a part of the words that begin alike, ``shared`` has the zeros
    and ones of all of those for each bit from byte ``GROUPED`` on that the part shares.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, shared: np.ndarray | None = None):
        lengths = np.array([len(w) + 1 for w in words])
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(text)) - self.starts[word]
        self.bit = np.unpackbits(text.astype(np.uint8)[:, None], axis=1).view(bool)
        self._text, self._contexts, context = text, [], np.zeros(len(text), np.uint32)
        for order in range(1, max(CONTEXTS) + 1):
            before = np.where(place >= order, np.roll(text, order), 0)  # nothing before the word counts
            context = (context + before + np.uint32(1)) * np.uint32(0x2C9277B5)
            if order in CONTEXTS:
                self._contexts.append(context ^ np.uint32(order))
        self.count, self.place = counts[word], place
        self._word, self._counts, self._shared = word, counts, () if shared is None else shared

    def slots(self, at: np.ndarray | slice) -> np.ndarray:
        """The slots of all contexts of the bits of the bytes ``at``."""
        node = (self._text[at, None] | 256) >> np.arange(8, 0, -1, dtype=np.uint32)  # the bits so far, after a leading one
        node *= np.uint32(0x9E3779B1)
        out = np.empty((*node.shape, len(CONTEXTS)), np.uint32)
        for k, context in enumerate(self._contexts):
            out[..., k] = (context[at, None] ^ node) * np.uint32(0x85EBCA6B) >> np.uint32(32 - TABLE_BITS)
        return out

    def parts(self) -> Iterator[slice]:
        """All bytes, few enough at a time."""
        return (slice(at, at + AT_ONCE) for at in range(0, len(self.bit), AT_ONCE))

    @cached_property
    def _beginnings(self) -> tuple[np.ndarray, np.ndarray]:
        """How often known words continue each beginning with 0 and with 1.

        Words are sorted, so those with the same bits so far stand together.
        From where no other word begins the same way, a word counts alone.
        """
        word, counts = self._word, self._counts
        zeros, all_ones = np.zeros(self.bit.shape, np.float32), np.zeros(self.bit.shape, np.float32)
        alive, group = np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64)
        alone, i = self.starts[1:] - self.starts[:-1], 0
        while len(alive):
            alive_now = self.starts[alive] + i < self.starts[alive + 1]
            alive, group = alive[alive_now], group[alive_now]
            if not len(alive):
                break
            at = self.starts[alive] + i
            for b in range(8):
                group = np.cumsum(np.diff(group, prepend=group[0]) != 0)
                bit = self.bit[at, b]
                ones, every = np.bincount(group, counts[alive] * bit), np.bincount(group, counts[alive])
                if i >= GROUPED:
                    all_ones[at, b], zeros[at, b] = ones[group], (every - ones)[group]
                group = 2 * group + bit
            i += 1
            apart = np.concatenate([[True], group[1:] != group[:-1], [True]])
            single = apart[1:] & apart[:-1]
            alone[alive[single]] = i
            alive, group = alive[~single], group[~single]
        alone = np.maximum(alone, GROUPED)
        for part in self.parts():
            rest = part.start + np.flatnonzero(self.place[part] >= alone[word[part]])
            all_ones[rest] = counts[word[rest], None] * self.bit[rest]
            zeros[rest] = counts[word[rest], None] * ~self.bit[rest]
        for i, (shared_zeros, shared_ones) in enumerate(self._shared, GROUPED):
            zeros[self.starts[:-1] + i], all_ones[self.starts[:-1] + i] = shared_zeros, shared_ones
        return zeros, all_ones

    @property
    def zeros(self) -> np.ndarray:
        return self._beginnings[0]

    @property
    def ones(self) -> np.ndarray:
        return self._beginnings[1]

    def inputs(self, table: np.ndarray, left_out: bool, at: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Predictions of all predictors in the logistic domain, and each bit's gate, for the bytes ``at``.

        ``left_out``: without the word's own last occurrence, as if it were new.
        """
        zeros, ones, bit, place = self.zeros[at], self.ones[at], self.bit[at], self.place[at, None]
        if left_out:
            zeros, ones = np.maximum(zeros - ~bit, 0), np.maximum(ones - bit, 0)
        known = zeros + ones
        out = np.empty((*bit.shape, INPUTS), np.float32)
        out[..., : len(CONTEXTS)] = table[self.slots(at)]
        out[..., -2] = np.log((ones + 0.02) / (zeros + 0.02))
        out[..., -1] = 0.3
        by_count = GROUPED + np.minimum(np.ceil(np.log2(known + 1) * 1.5), GATES - GROUPED - 1).astype(np.int64)
        return out, np.where(place < GROUPED, place, by_count)


class Chunk(NamedTuple):
    words: list[bytes]
    counts: np.ndarray
    shared: np.ndarray | None = None


def _parted(words: list[bytes], counts: np.ndarray) -> Iterator[Chunk]:
    """Split words that begin alike where they part, until few enough are left together."""
    waiting = [Chunk(words, counts, np.zeros((0, 2, 8)))]
    while waiting:
        words, counts, shared = waiting.pop()
        if len(words) == 1 or (len(words) <= TOGETHER and sum(map(len, words)) <= TOGETHER_BYTES):
            yield Chunk(words, counts, shared)
            continue
        # All words go on alike for some bytes, then differ in one; a space ends a word.
        alike = np.frombuffer(commonprefix(words)[GROUPED + len(shared) :], np.uint8)
        depth = GROUPED + len(shared) + len(alike)
        following = np.array([w[depth] if len(w) > depth else 32 for w in words])
        by_byte = np.bincount(following, counts, 256)
        ones = np.unpackbits(alike[:, None], axis=1) * counts.sum()
        shared = np.concatenate([shared, np.stack([counts.sum() - ones, ones], 1)])
        starts = np.flatnonzero(np.diff(following, prepend=-1, append=-1))
        for start, stop in reversed(list(pairwise(starts))):
            bits = [by_byte.reshape(1 << place, 2, -1).sum(-1)[following[start] >> 8 - place] for place in range(8)]
            waiting.append(Chunk(words[start:stop], counts[start:stop], np.concatenate([shared, np.transpose(bits)[None]])))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Words in sorted order with their counts. Words that begin alike stay together, unless these alone are too many."""
    words, counts, begun, size = [], [], 0, 0  # the last words that begin alike start at ``begun``

    def filled() -> Iterator[Chunk]:
        n = np.array(counts, np.float64)
        if len(words) <= TOGETHER and size <= TOGETHER_BYTES:
            yield Chunk(words, n)
            return
        if begun:
            yield Chunk(words[:begun], n[:begun])
        yield from _parted(words[begun:], n[begun:])

    for batch in batches:
        for word, count in zip(batch.column("word").cast(pa.binary()).to_pylist(), batch.column("n").to_pylist(), strict=True):
            if words and word[:GROUPED] != words[-1][:GROUPED]:
                if len(words) >= TOGETHER or size >= TOGETHER_BYTES:
                    yield from filled()
                    words, counts, size = [], [], 0
                begun = len(words)
            words.append(word)
            counts.append(count)
            size += len(word)
    if words:
        yield from filled()


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What followed each hashed context, added up over a task's words."""
    total = np.zeros(2 << TABLE_BITS)
    for chunk in _chunks(batches):
        bits = Bits(*chunk)
        for part in bits.parts():
            cell = bits.slots(part) * np.uint32(2) + bits.bit[part, :, None]
            np.add.at(total, cell.ravel(), np.repeat(bits.count[part], cell[0].size))
    zeros, ones = total[::2], total[1::2]
    at = np.flatnonzero(zeros + ones)
    for start in range(0, len(at), 1 << 18):
        part = at[start : start + (1 << 18)]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(zeros[part]), pa.array(ones[part])], ["slot", "zeros", "ones"])


class Mixer:
    """Gated weights and the map that refines their result."""

    def __init__(self, weights: np.ndarray | None = None, seen: np.ndarray | None = None):
        if weights is None:  # begin with the longest context alone, short ones where it is unknown
            weights = np.zeros((GATES, INPUTS))
            weights[:GROUPED, -3] = weights[GROUPED + 1 :, -2] = 1
            weights[GROUPED, :-2] = 1 / len(CONTEXTS)
        self.weights = weights
        self.seen = np.zeros((GATES, STEPS, 3)) if seen is None else seen
        self._squares = np.full((GATES, INPUTS), 1e-6)

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The mixed prediction in the logistic domain, one input at a time so that it takes little memory."""
        total = np.zeros(gates.shape)
        for k, weights in enumerate(self.weights.T.copy()):
            total += inputs[..., k] * weights[gates]
        return np.clip(total, -18, 18)

    @staticmethod
    def step(mixed: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(mixed * 2 + STEPS // 2), 0, STEPS - 1).astype(np.int64)

    def learn(self, inputs: np.ndarray, gates: np.ndarray, bit: np.ndarray, count: np.ndarray) -> None:
        """Predict, then move the weights along the coding cost's gradient."""
        error = (bit - _squash(self.mix(inputs, gates))) * count
        slope = np.stack([np.bincount(gates, error * inputs[:, k], GATES) for k in range(INPUTS)], 1)
        slope /= np.maximum(np.bincount(gates, count, GATES), 1)[:, None]
        self._squares += slope**2
        self.weights = self.weights + 0.02 * slope / np.sqrt(self._squares)

    def observe(self, inputs: np.ndarray, gates: np.ndarray, bit: np.ndarray, count: np.ndarray) -> None:
        """Note what followed the predictions. The weights must be final, or other predictions are refined."""
        mixed = self.mix(inputs, gates)
        p, cell = _squash(mixed), gates * STEPS + self.step(mixed)
        for k, value in enumerate((count, count * bit, count * p)):
            self.seen[..., k] += np.bincount(cell.ravel(), value.ravel(), GATES * STEPS).reshape(GATES, STEPS)

    def refined(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The mixed probability, moved by how far such predictions were off."""
        number, ones, expected = np.moveaxis(self.seen, -1, 0)
        usual = (expected + 0.01) / (number + 0.02)
        off = _stretch((ones + 20 * usual) / (number + 20)) - _stretch(usual)
        mixed = self.mix(inputs, gates)
        return np.clip(_squash(mixed + off[gates, self.step(mixed)]), LEAST, 1 - LEAST)


def count_words(docs: DataFrame, learn: Column, kinds: list[str]) -> DataFrame:
    """Every distinct word of all texts, with its count ``n`` in those where ``learn`` holds.

    ``k0``, ``k1`` and so on are its counts in those of each kind.
    """
    columns = ["n", *(f"k{i}" for i in range(len(kinds)))]

    def count(batch: pa.RecordBatch) -> dict:
        words = split_texts(batch.column("text"), LOWERED)
        learned = batch.column("learn").to_numpy(zero_copy_only=False)
        kind = pc.index_in(batch.column("kind"), pa.array(kinds, pa.string())).fill_null(-1).to_numpy()
        used = np.bincount(words.codes, minlength=len(words.vocabulary)) > 0
        out = {"word": words.vocabulary.filter(pa.array(used))}
        for i, column in enumerate(columns, -1):
            counted = np.repeat(learned if i < 0 else learned & (kind == i), np.diff(words.starts))
            out[column] = np.bincount(words.codes[counted], minlength=len(words.vocabulary))[used]
        return out

    rows = keyed(docs, "doc_id", learn.alias("learn"), F.col("lang").cast("string").alias("kind"))
    counted = map_batches(rows, count, "word string, " + ", ".join(f"{c} long" for c in columns), most=32 << 20)
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row's whole text with a model of the texts where ``learn`` (boolean, not null) holds.

    Tokens are runs without ASCII white space, A-Z in lower case, and one end.
    Returns doc_id, n_tokens, n_known (tokens that the training texts have),
    train_tokens, base_score (log10 probability of the tokens by their counts,
    one added to each), score (that by the mixing model), n_bytes and
    bits_per_byte. A null text counts as empty and has the end alone; rows are
    scored each for itself. Without training texts every word is unknown.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    shares = docs.filter(learn & F.col("lang").isNotNull()).groupBy("lang").count().orderBy("lang").toPandas()  # a row for each language
    kinds, shares = shares["lang"].tolist(), (shares["count"] / shares["count"].sum()).to_numpy()
    count_words(docs, learn, kinds).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    ends = docs.filter(learn).count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = total + ends, distinct + (ends > 0)

    # The end of a text is spelled as a word without letters.
    spelled = words.unionByName(spark.createDataFrame([("", ends)], "word string, n long"), allowMissingColumns=True)
    _word_scores(spelled.select("word", "n"), f"{folder}/scores")
    scores, turns = _with_kinds(spark.read.parquet(f"{folder}/scores"), words, shares)
    scores.write.parquet(f"{folder}/by-kind")
    scores = spark.read.parquet(f"{folder}/by-kind")
    summed = ["score", *turns]
    frequent = scores.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    end_n, *end_scores = scores.filter("word = ''").select("n", *summed).first()
    # Numbered words are predicted from those before them; the probabilities of all others add up to the rest.
    numbered = frequent.index[(frequent["word"] != "") & (frequent["n"] > 0)][: word_order.NUMBERED]
    order = spark.sparkContext.broadcast(word_order.train(docs, learn, frequent.loc[numbered, "word"].tolist()))
    spelling = frequent.loc[numbered]
    taken = [np.power(10.0, spelling["score"] + (spelling[t] if t else 0)).sum() for t in turns or [None]]
    rest_share = np.log10(np.maximum(1 - np.array(taken), LEAST))
    other = np.concatenate([[0.0], -rest_share]) if turns else -rest_share
    frequent.loc[numbered, summed] = 0.0
    held = spark.sparkContext.broadcast((pa.array(frequent["word"], pa.string()), frequent["n"].to_numpy(), frequent[summed].to_numpy()))
    whole = float(np.log10(total + distinct + 1))

    def add_up(batch: pa.RecordBatch) -> dict:
        """A row for each text with the sums over its frequent words, then one for each other word of it."""
        words = split_texts(batch.column("text"), LOWERED)
        known_words, n, score = held.value
        at = pc.index_in(words.vocabulary, known_words).fill_null(-1).to_numpy()
        here, count = at >= 0, batch.num_rows
        n, score = np.append(n, 0)[at], np.append(score, np.zeros((1, len(summed))), 0)[at]
        sizes = pc.binary_length(words.vocabulary).to_numpy().astype(np.int64)
        others = np.flatnonzero(~here[words.codes])
        pairs, times = np.unique(words.owners()[others].astype(np.int64) << 32 | words.codes[others], return_counts=True)
        rows, more = batch.column("row"), len(pairs)
        predicted, n_others = order.value.costs(words)

        def both(of_text: np.ndarray) -> np.ndarray:
            return np.concatenate([of_text, np.zeros(more, of_text.dtype)])

        return {
            "row": pa.concat_arrays([rows, rows.take(pa.array(pairs >> 32))]),
            "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(more, pa.int64())]),
            "n_tokens": both(np.diff(words.starts) + 1),
            "n_bytes": both(words.sums(sizes + 1) + 1),
            "n_known": both(words.sums((n > 0).astype(np.int64)) + (end_n > 0)),
            "base": both(words.sums(np.where(here, np.log10(n + 1), 0)) + np.log10(end_n + 1)),
            **{c: both(words.sums(score[:, i]) + end_scores[i] + n_others * other[i] + (0 if i else predicted)) for i, c in enumerate(summed)},
            "word": pa.concat_arrays([pa.nulls(count, pa.string()), words.vocabulary.take(pa.array(pairs & 0xFFFFFFFF))]),
            "times": np.concatenate([np.zeros(count, np.int64), times]),
        }

    schema = "row long, doc_id long, n_tokens long, n_bytes long, n_known long, base double, word string, times long, "
    schema += ", ".join(f"{c} double" for c in summed)
    map_batches(keyed(docs).withColumn("row", F.monotonically_increasing_id()), add_up, schema, most=4 << 20).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    times = F.col("times")
    joined = sums.filter("word is not null").select("row", "word", "times").join(scores, "word")
    rest = joined.select("row", F.when(F.col("n") > 0, times).alias("n_known"), (times * F.log10(F.col("n") + 1)).alias("base"), *((times * F.col(c)).alias(c) for c in summed))
    parts = sums.filter("word is null").drop("word", "times").unionByName(rest, allowMissingColumns=True)
    added = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "n_bytes", *summed)))
    if turns:
        # The sum over kinds of their shares and likelihoods, scaled by the largest so it can't vanish.
        largest = F.greatest(*turns, F.lit(-1e300))
        likelihood = reduce(Column.__add__, (float(p) * F.pow(F.lit(10.0), F.col(c) - largest) for p, c in zip(shares, turns, strict=True)))
        added = added.withColumn("score", F.col("score") + largest + F.log10(likelihood))
    return added.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * whole).alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _with_kinds(scores: DataFrame, words: DataFrame, shares: np.ndarray) -> tuple[DataFrame, list[str]]:
    """Add how much likelier each word is in texts of each kind, as log10; also the new columns' names.

    Adding these up over a text weighs the kinds anew after each word, so the
    model adapts to the language that the text turns out to have.
    """
    ratios = {f"t{i}": (F.coalesce(f"k{i}", F.lit(0)) / float(p) + 2) / (F.col("n") + 2) for i, p in enumerate(shares)}
    ratios = {c: F.when(F.col("word") == "", 1.0).otherwise(r) for c, r in ratios.items()}
    joined = scores.join(words.drop("n"), "word", "left")
    if not ratios:
        return joined, []
    # Each kind's probabilities of all words, known or not, have to add up to one.
    more = joined.agg(*(F.sum(F.pow(F.lit(10.0), "score") * (r - 1)) for r in ratios.values())).first()
    turned = [F.log10(r / (1 + float(m or 0))).alias(c) for (c, r), m in zip(ratios.items(), more, strict=True)]
    return joined.select("word", "n", "score", *turned), list(ratios)


def _word_scores(spelled: DataFrame, path: str) -> None:
    """Fit the model to (word, n) and save each word's log10 probability as (word, n, score)."""
    spark = spelled.sparkSession
    slots = spelled.filter("n > 0").mapInArrow(_slot_counts, "slot int, zeros double, ones double").groupBy("slot")
    guess = F.ln((F.sum("ones") + 0.1) / (F.sum("zeros") + 0.1)).cast("float").alias("guess")
    counted = slots.agg(guess).toArrow()  # at most as many rows as the table has slots
    filled = np.zeros(1 << TABLE_BITS, np.float32)
    filled[counted["slot"].to_numpy()] = counted["guess"].to_numpy()
    table = spark.sparkContext.broadcast(filled)
    alike = spelled.repartition(F.substring(F.col("word").cast("binary"), 1, GROUPED)).sortWithinPartitions("word")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, learned = Mixer(), 0
        for chunk in _chunks(batches):
            bits = Bits(*chunk)
            rows = np.random.default_rng(0).permutation(np.flatnonzero(bits.count > 0))
            if not len(rows):
                continue
            inputs, gates = np.empty((*bits.bit.shape, INPUTS), np.float32), np.empty(bits.bit.shape, np.int8)
            for part in bits.parts():
                inputs[part], gates[part] = bits.inputs(table.value, True, part)
            for part in np.array_split(rows, max(1, len(rows) // 4000)):
                weight = np.repeat(bits.count[part], 8)
                mixer.learn(inputs[part].reshape(-1, INPUTS), gates[part].ravel().astype(np.int64), bits.bit[part].ravel(), weight)
            learned += len(rows)
        values = np.append(mixer.weights * learned, learned)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["cell", "value"])

    def added(values: DataFrame) -> np.ndarray:
        return values.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()["value"].to_numpy()

    # Each task learned from its own words, and the weights are averaged. The map is made for these.
    values = added(alike.mapInArrow(train, "cell int, value double"))
    weights = values[:-1].reshape(GATES, INPUTS) / values[-1] if values[-1] else None

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(weights)
        for chunk in _chunks(batches):
            bits = Bits(*chunk)
            for part in bits.parts():
                mixer.observe(*bits.inputs(table.value, True, part), bits.bit[part], np.repeat(bits.count[part, None], 8, 1))
        values = mixer.seen.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], ["cell", "value"])

    mixer = Mixer(weights, added(alike.mapInArrow(observe, "cell int, value double")).reshape(GATES, STEPS, 3))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            bits = Bits(*chunk)
            cost = np.empty(len(bits.bit))
            for part in bits.parts():
                p = mixer.refined(*bits.inputs(table.value, False, part))
                cost[part] = np.log10(np.where(bits.bit[part], p, 1 - p)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.words, pa.binary()).cast(pa.string()), pa.array(chunk.counts.astype(np.int64)), pa.array(np.add.reduceat(cost, bits.starts[:-1]))],
                ["word", "n", "score"],
            )

    alike.mapInArrow(score, "word string, n long, score double").write.parquet(path)
