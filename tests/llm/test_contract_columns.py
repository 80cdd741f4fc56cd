"""Columns that the queries return, against plain Python over made-up documents and under two partitionings."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import mixing, near_duplicates, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@pytest.fixture(scope="module")
def texts():
    # Made-up texts; the credentials in them are random letters made for the test.
    random = np.random.default_rng(12)
    words = ["tea", "fox", "Bridge", "é", "the", "of", "x#", "a|b", "token=abcdef1", "password: 'hunter22'", "AKIA" + "Q7" * 9, "0a" * 13, "under the MIT license", "cc-by-nc"]
    rows: list = [None, "", " \n\t", "one", "a\x0bb c\n\nc  ", "x\n" * 30]
    for _ in range(120):
        line = [str(w) for w in random.choice(words, random.integers(1, 90))]
        rows.append("".join(w + ("\n" if random.random() < 0.1 else " ") for w in line))
    return {i: t for i, t in enumerate(rows + rows[6:16] + ["again and again " * 2000])}


@pytest.fixture(scope="module", params=[1, 5])
def folder(spark, texts, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp("made"))
    rows = [(i, t, "en" if i % 3 else "de", f"s{i % 4}") for i, t in texts.items()]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    made.repartition(request.param, "source").write.parquet(f"{path}/documents.parquet")
    made.limit(0).write.parquet(f"{path}/none/documents.parquet")
    return path


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_counts_of_lines_and_words(spark, folder, texts):
    got = by_id(queries.line_cleaned_documents(spark, folder))
    for i, text in texts.items():
        words, text = WORD.findall(text or ""), text or ""
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_text_scores_by_counts(spark, folder, texts):
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    known = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total, got = sum(known.values()), by_id(queries.text_scores(spark, folder))
    for i, words in tokens.items():
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(known[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0


def test_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[j : j + 2]) for j in range(len(words) - 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = {k: min(a, b) if v in (a, b) else v for k, v in label.items()}
    got = by_id(queries.duplicate_groups(spark, folder))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def test_secret_spans(spark, folder, texts):
    got = by_id(queries.secret_spans(spark, folder))
    for i, text in texts.items():
        spans = []
        for place, (kind, pattern) in enumerate(SECRETS.items()):
            spans += [(m.start(), place, kind, m.end()) for m in pattern.finditer(text or "") if len(m[m.lastindex or 0]) >= LEAST[kind]]
        written = ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_license_phrases(spark, folder, texts):
    got = by_id(queries.license_labels(spark, folder))
    for i, text in texts.items():
        words, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), []
        for phrase, name in PHRASES.items():
            parts = phrase.split()
            found += [(j, name) for j in range(len(words)) if words[j : j + len(parts)] == parts]
        places = [j for j, _ in found]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({n for _, n in found})) and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_empty_tables_give_no_rows(spark, folder):
    for query in (queries.text_scores, queries.duplicate_groups, queries.line_cleaned_documents, queries.secret_spans, queries.license_labels, queries.surrogate_texts, queries.token_blocks):
        assert query(spark, f"{folder}/none").count() == 0


def test_a_text_scores_better_than_its_words_shuffled(spark):
    random = np.random.default_rng(1)
    phrases = ["out of the blue", "once upon a time", "as far as we know", "in spite of that"]
    said = [" ".join(random.choice(phrases, 12)) for _ in range(60)]
    mixed = [" ".join(random.permutation(t.split())) for t in said[:10]]
    docs = spark.createDataFrame([*enumerate(said), *((100 + i, t) for i, t in enumerate(mixed))], "doc_id long, text string").withColumn("lang", F.lit("en"))
    got = {r.doc_id: r.score for r in mixing.score_texts(docs, F.col("doc_id").between(10, 99)).collect()}
    assert all(got[i] > got[100 + i] + 5 for i in range(10))
    assert mixing.score_texts(docs.limit(3), F.lit(False)).filter("score < 0").count() == 3


def test_texts_of_a_crowd_that_are_not_similar_are_refuted_before_they_are_compared(spark, monkeypatch):
    shared = " ".join(f"w{i}" for i in range(80))  # of any two texts' 120 words; just too few
    rows = [(i, shared + "".join(f" own{i}x{j}" for j in range(20))) for i in range(200)]
    compared, confirm = [], near_duplicates._confirmed

    def counted(pairs, *more):
        compared.append(pairs.count())
        return confirm(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    got = near_duplicates.group_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1)
    assert all(r.component_id == r.doc_id for r in got.collect())
    assert sum(compared) < 200


def test_sketches_never_differ_in_more_than_the_sets():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 5000, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for n in (1, 40, 900, 4000)]
    bits = near_duplicates.sketches(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count(bits[i] ^ bits[j]).sum() <= len(np.setxor1d(a, b))


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g", "x"), (1, "a b c d e f g", "x")], "doc_id long, text string, row_key string")
    assert near_duplicates.drop_duplicates(docs).collect() == [(1, "a b c d e f g", "x")]
