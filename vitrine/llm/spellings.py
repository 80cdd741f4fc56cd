"""Grouping the spelling variants of a collection's words.

Two words are near if they differ by one inserted, deleted or replaced letter.
Such words share either the first or the second half of one of them exactly, so
every word only meets the words with which it shares a half. Among these it is
looked up in an FM-index, an index of all suffixes of the words strung together
with a delimiter: the shared half is matched letter by letter from its end of
the word, then the search goes on across the other half and allows one error.
For first halves both the words and the index are reversed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import LOWERED, map_batches, split_texts
from vitrine.session import new_run_dir

# Words are runs of ASCII letters and the letters from U+00C0 to U+00FF, which all have one byte in Latin-1.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in LOWERED)
_OTHERS = "[^a-zA-ZÀ-ÿ]+"
#: Words that are indexed together; those sharing a more common half are dealt to several indexes.
INDEXED = 50_000


class WordIndex:
    """An FM-index of distinct words, each between two delimiters (byte 0)."""

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        size = len(text)
        # Suffixes are sorted by their first 7 bytes, then by twice as many each time, until words are told apart.
        padded = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.int64)
        rank = np.zeros(size, np.int64)
        for i in range(7):
            rank = rank << 8 | padded[i : i + size]
        known = 7
        while True:
            order = np.argsort(rank, kind="stable")
            new = np.concatenate([[0], np.cumsum(rank[order][1:] != rank[order][:-1])])
            if known >= max(map(len, words)) + 2 or new[-1] == size - 1:
                break
            place = np.empty(size, np.int64)
            place[order] = new + 1
            later = np.zeros(size, np.int64)
            later[:-known] = place[known:]
            rank, known = place << 32 | later, 2 * known
        self.size = size
        self.before = text[order - 1]  # the byte before each suffix, in the suffixes' order
        self.symbols = np.unique(text)
        self.steps = np.sort(self.before.astype(np.int64) * (size + 1) + np.arange(size))
        begins = np.flatnonzero(text == 0)
        self.word = np.searchsorted(begins, order)  # for suffixes that begin with a delimiter: the word after it
        self.words = len(words)

    def extend(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """A bound of the suffixes that begin with ``symbol`` and go on as those up to ``rank`` do."""
        return np.searchsorted(self.steps, symbol.astype(np.int64) * (self.size + 1) + rank)

    def _each_symbol(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every way to extend each interval by one letter: its number, the letter, and the new interval."""
        width = high - low
        small, large = np.flatnonzero(width <= 2 * len(self.symbols)), np.flatnonzero(width > 2 * len(self.symbols))
        times = width[small]
        at = np.arange(times.sum()) + np.repeat(low[small] - np.cumsum(times) + times, times)
        seen = np.unique(np.repeat(small, times) << 8 | self.before[at])
        seen = np.concatenate([seen, (large[:, None] << 8 | self.symbols).ravel()])
        which, symbol = seen >> 8, seen & 255
        which, symbol = which[symbol > 0], symbol[symbol > 0]
        low, high = self.extend(symbol, low[which]), self.extend(symbol, high[which])
        some = high > low
        return which[some], symbol[some], low[some], high[some]

    def near(self, queries: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word at one error from it whose last ``exact`` letters are the query's."""
        letters = np.frombuffer(b"".join(queries), np.uint8)
        sizes = np.array([len(q) for q in queries])
        starts = np.cumsum(sizes) - sizes

        def spell(query: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
            """Match each query's letters before ``left`` exactly, down to ``end``."""
            done = []
            while len(query):
                ready = left == end
                done.append([x[ready] for x in (query, left, low, high)])
                query, left, low, high, end = (x[~ready] for x in (query, left, low, high, end))
                symbol = letters[starts[query] + left - 1]
                low, high = self.extend(symbol, low), self.extend(symbol, high)
                query, left, low, high, end = (x[high > low] for x in (query, left - 1, low, high, end))
            return tuple(np.concatenate(x) for x in zip(*done, strict=True)) if done else (query, left, low, high)

        every = np.arange(len(queries))
        whole = np.zeros(len(queries), np.int64), np.full(len(queries), self.words + 1)
        query, left, low, high = spell(every, sizes, *whole, sizes - exact)
        erred = []
        while len(query):
            which, symbol, new_low, new_high = self._each_symbol(low, high)
            erred.append((query[which], left[which], new_low, new_high))  # a letter more
            some = left > 0
            erred.append((query[some], left[some] - 1, low[some], high[some]))  # a letter less
            some = left[which] > 0
            which, symbol, new_low, new_high = (x[some] for x in (which, symbol, new_low, new_high))
            query, left = query[which], left[which] - 1
            same = symbol == letters[starts[query] + left]
            erred.append(tuple(x[~same] for x in (query, left, new_low, new_high)))  # another letter
            query, left, low, high = (x[same] for x in (query, left, new_low, new_high))
        if not erred:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, left, low, high = (np.concatenate(x) for x in zip(*erred, strict=True))
        query, left, low, high = spell(query, left, low, high, np.zeros_like(left))
        edge = np.zeros(len(low), np.int64)
        low, high = self.extend(edge, low), self.extend(edge, high)
        found = np.unique(query[high > low] * self.words + self.word[low[high > low]])
        return found // self.words, found % self.words


def _nearest(rows: pa.Table) -> pa.Table:
    """How many words are near each query, and the most frequent of them, among rows indexed together."""
    out = []
    for turned in (False, True):
        part = rows.filter(pc.equal(rows["turned"], turned))
        indexed = part.filter(part["indexed"]).select(["text", "n"]).group_by("text", use_threads=False).aggregate([("n", "max")])
        asked = part.filter(part["asked"])
        if not indexed.num_rows or not asked.num_rows:
            continue
        words, queries = ([w.encode("latin-1") for w in t["text"].to_pylist()] for t in (indexed, asked))
        exact = asked["exact"].to_numpy()
        query, word = WordIndex(words).near(queries, exact)
        if turned:
            words, queries = ([w[::-1] for w in x] for x in (words, queries))
        else:
            # Words that share the first half as well are found by it.
            first = [queries[q][: len(queries[q]) - exact[q]] for q in range(len(queries))]
            alone = np.array([not words[w].startswith(first[q]) for q, w in zip(query.tolist(), word.tolist(), strict=True)], bool)
            query, word = query[alone], word[alone]
        if not len(query):
            continue
        n = indexed["n_max"].to_numpy()[word]
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((place[word], -n, query))
        named, first = np.unique(query[order], return_index=True)
        out.append(
            pa.table(
                {
                    "word": pa.array([queries[q].decode("latin-1") for q in named.tolist()], pa.string()),
                    "n_near": pa.array(np.diff(first, append=len(query)), pa.int64()),
                    "form": pa.array([words[w].decode("latin-1") for w in word[order][first].tolist()], pa.string()),
                    "form_n": pa.array(n[order][first], pa.int64()),
                }
            )
        )
    empty = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    return pa.concat_tables([empty.empty_table(), *out])


def word_counts(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs in all texts, A-Z in lower case."""

    def count(batch: pa.RecordBatch) -> dict:
        words = split_texts(batch.column("text"), _LETTERS)
        times = np.bincount(words.codes, minlength=len(words.vocabulary))
        parted = split_texts(pc.replace_substring_regex(words.vocabulary, _OTHERS, " "))
        n = np.bincount(parted.codes, times[parted.owners()], len(parted.vocabulary)).astype(np.int64)
        long = pc.greater_equal(pc.utf8_length(parted.vocabulary), shortest)
        return {"word": parted.vocabulary.filter(long), "n": pa.array(n).filter(long)}

    return map_batches(docs.select(F.col("text").cast("string")), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """For each of the distinct ``words`` (word, n) with near ones: their number, and the most frequent one with its n."""
    size, half = F.length("word"), F.expr("length(word) div 2")
    sides = []
    for turned, text, own in ((False, F.col("word"), size - half), (True, F.reverse("word"), half)):
        # A word is found by the halves of words of its own length and of one letter more or less.
        lengths = [F.expr(f"(length(word) + {more}) div 2") for more in ((0, 1, 2) if not turned else (-1, 0, 1))]
        rows = words.select(text.alias("text"), "n", own.cast("int").alias("exact"), F.explode(F.array_distinct(F.array(*lengths))).alias("shared"))
        key = F.expr("substring(text, length(text) - shared + 1)")
        sides.append(rows.select("text", "n", "exact", F.lit(turned).alias("turned"), key.alias("half"), (F.col("shared") == F.col("exact")).alias("asks")))
    rows = sides[0].unionByName(sides[1])
    common = rows.groupBy("turned", "half").count().filter(F.col("count") > indexed)
    common = common.select("turned", "half", F.ceil(F.col("count") / indexed).cast("int").alias("parts"))
    # Each part of a common half's words is asked for near words in every part.
    dealt = rows.join(common, ["turned", "half"], "left").withColumn("own", F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))).cast("int"))
    cells = F.expr("explode(if(parts is null, array(0), array_distinct(flatten(transform(sequence(0, parts - 1), i -> array(own * parts + i, i * parts + own))))))")
    dealt = dealt.select("*", cells.alias("cell"))
    bins = 1 + 4 * words.count() // indexed
    index = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("turned", "half"), F.lit(bins))).otherwise(F.xxhash64("turned", "half", "cell"))
    here, asked = F.expr("parts is null or cell div parts = own"), F.expr("asks and (parts is null or cell % parts = own)")
    dealt = dealt.select(index.alias("index"), "text", "n", "exact", "turned", here.alias("indexed"), asked.alias("asked"))
    found = dealt.groupBy("index").applyInArrow(_nearest, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def group_spellings(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Each frequent word of all texts with the more usual form that it seems to be a variant of.

    Words are runs of letters up to U+00FF with at least ``shortest`` letters
    and ``least`` occurrences (n); only A-Z are lower-cased. A word's form is its
    most frequent near word (of equals the first in code-point order) if that
    occurs at least ``times`` as often, else null; ``root`` is the last word
    that forms lead to. Returns word, form, root, n, n_near, the number of near
    words, and form_n. Null and empty texts have no words; repeated rows count
    each time; other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "spellings")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = saved(word_counts(docs, shortest).filter(F.col("n") >= least), "words")
    usual = F.col("form_n") >= times * F.col("n")
    joined = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n"))
    )
    forms = saved(joined, "forms")
    # Each round doubles the steps taken towards the root; n grows with every step, so there are few.
    roots, number = forms.filter("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(above, "root", "left")
        roots = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{number}")
        if roots.filter("moved").isEmpty():
            break
        number += 1
    out = forms.join(roots.select("word", "root"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
