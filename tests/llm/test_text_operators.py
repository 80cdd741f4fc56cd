"""Text operators on small made-up documents, odd ones included."""

from __future__ import annotations

import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import decontamination, language, licenses, line_quality, mixing, near_duplicates, packing, secrets, surrogates, token_files, tokens, word_order
from vitrine.llm.tokens import default_tokenizer
from vitrine.llm.words import LOWERED, split_texts

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew tea near an old stone bridge"
# Invented texts; the credentials and addresses in them are made up for the test.
TEXTS = [
    (1, PROSE, "en"),
    (2, PROSE + " today", "en"),
    (3, "der schnelle braune fuchs springt über den faulen hund und trinkt danach einen tee", "de"),
    (4, None, None),
    (5, "", None),
    (6, " \t\n", None),
    (7, "12 34 !!", None),
    (8, "Mrs Anna Smith wrote to anna@shop.example and Ann.B@shop.example from 10.1.2.3", "en"),
    (9, "again anna@shop.example; password = 'hunter2222' token=abc", "en"),
    (10, "Released under the MIT License. " + "word " * 5000, "en"),
    (None, "a row without an id", "en"),
    (1, PROSE, "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")
    return rows.withColumns({"row": F.lit("x"), "key": F.lit(1), "n": F.lit(2), "source": F.lit("s")}).repartition(3)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_packing_keeps_every_token(docs):
    got = packing.pack_documents(docs, default_tokenizer(), capacity=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in TEXTS)
    assert sum(r.length for r in got) == want
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    random = np.random.default_rng(1)
    for _ in range(50):
        lengths = random.integers(1, 101, 40)
        bins, _ = packing.best_fit(lengths, 100)
        assert packing.least_bins(lengths, 100) <= bins.max() + 1
        assert np.bincount(bins, lengths).max() <= 100


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", default_tokenizer())
    tokenizer, at, want = Tokenizer.from_file(default_tokenizer()), 0, {}
    for doc_id, text, _ in sorted((t for t in TEXTS), key=lambda t: (t[0] is not None, t[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.setdefault(doc_id, (at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = {r[0]: tuple(r)[1:] for r in sorted(token_files.read_token_counts(spark, f"{scratch}/tokens").collect(), key=lambda r: -r.start)}
    assert got == want
    block = next(b for b in map(lambda r: r.asDict(), spark.read.parquet(f"{scratch}/tokens").collect()) if b["n_tokens"] > 40)
    ids, _ = token_files.decode(block)
    assert (token_files.decode_range(block, 7, 31) == ids[7:31]).all()


def test_duplicates_are_grouped(docs):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates.group_duplicates(docs, size=2).collect()}
    assert got[2, 20] == got[1, 19] == 1 and got[5, 0] == 5 and got[3, 13] == 3
    assert near_duplicates.drop_duplicates(docs).filter("doc_id in (1, 2)").count() == 1
    assert near_duplicates.group_duplicates(docs.limit(0)).count() == 0


def test_duplicates_are_found_among_many_texts_with_one_template(spark):
    # Made-up words: all texts share 70 of 80, and each pair shares 4 more.
    random = np.random.default_rng(3)
    template, made = [f"common{i}" for i in range(70)], []
    for pair in range(1000):
        both = [f"w{x}" for x in random.integers(0, 1 << 40, 4)]
        made += [(2 * pair + i, " ".join(template + both + [f"w{x}" for x in random.integers(0, 1 << 40, 6)])) for i in range(2)]
    got = near_duplicates.group_duplicates(spark.createDataFrame(made, "doc_id long, text string"), size=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(2000)}


def test_languages(docs):
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.train(docs)).collect()}
    assert got[1] == "en" and got[3] == "de" and {got[i] for i in (4, 5, 6, 7)} == {"und"}
    assert language.train(docs.limit(0)) is None
    assert language.keep_identified(docs, None).count() == 8


def test_many_short_texts_need_little_memory_to_name_their_language():
    only = [language.Choice([name], np.zeros((language.FEATURES + 1, 0))) for name in ("germanic", "en")]
    texts = pa.array(["short text", "12"] * 5000)
    tracemalloc.start()
    names, _ = language._languages(texts, language.LanguageModel(only[0], only[1:]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert names.to_pylist() == ["en", "und"] * 5000
    assert most < 80e6


def test_personal_data_gets_consistent_surrogates(docs):
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    first = re.findall(r"\S+@\S+\w", got[8])
    assert len(set(first)) == 2 and first[0] in got[9]
    assert not any(x in got[8] for x in ("anna@", "Ann.B@", "Smith", "10.1.2.3")) and got[8].startswith("Mrs ")
    assert got[3] == TEXTS[2][1] and got[4] is None


def test_surnames_keep_their_surrogate(spark):
    # Made-up people.
    surnames = [f"{a}{b}{c}son" for a in ("Ab", "Er", "Il", "Os") for b in "bdfgklmnprst" for c in ("a", "e", "i", "o", "u", "au", "ei")]
    made = [(i, f"Mr {x} met Mrs {x} and Mrs Anna {x}. Mr. Anna {x} and Herr John {x} came") for i, x in enumerate(surnames)]
    got = surrogates.replace_personal_data(spark.createDataFrame(made, "doc_id long, text string"), "k").collect()
    new = {}
    for r in got:
        match = re.fullmatch(r"Mr (\S+) met Mrs (\S+) and Mrs (\S+) (\S+)\. Mr\. (\S+) (\S+) and Herr (\S+) (\S+) came", r.text)
        assert len({match[i] for i in (1, 2, 4, 6, 8)}) == 1 and match[3] != match[5]
        new[r.doc_id] = match[1], match[3], match[5], match[7]
    assert len({n[0] for n in new.values()}) == len(surnames) and len({n[1:] for n in new.values()}) == 1
    assert not {n[0] for n in new.values()} & set(surnames)


def test_more_names_than_short_surrogates(spark):
    # There are 16^3 given names of three syllables for each gender.
    names = spark.range(20_000).select(F.lit("male").alias("kind"), F.concat(F.lit("x"), F.col("id").cast("string")).alias("normal"))
    got = surrogates.assign_surrogates(names, "k")
    assert got.count() == got.select("surrogate").distinct().count() == 20_000


def test_phone_numbers_of_other_countries_are_replaced(spark):
    # Made-up numbers.
    phones = ["+33 1 23 45 67 89", "+49 30 12345678", "+44 20 7946 0958", "+34 612 345 678", "2125550123", "212-555-0123"]
    phones += ["01 23 45 67 89", "030 12345678", "0170/1234567", "612 345 678"]
    others = ["1 050 000 000", "1 000 000", "900 000 000", "1700000000", "2021-03-15", "3.14159265358", "1914-1918"]
    made = spark.createDataFrame([(i, f"call {x} now") for i, x in enumerate(phones + others)], "doc_id long, text string")
    got = [r.text[5:-4] for r in surrogates.replace_personal_data(made, "k").orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", x) for x in got] == [re.sub(r"\d", "0", x) for x in phones + others]
    assert not set(got) & set(phones) and got[len(phones) :] == others


def test_secrets(docs):
    got = {r.doc_id: r for r in secrets.find_secrets(docs, "source", "source").collect()}
    text = TEXTS[8][1]
    assert [(s.kind, s.start, s.stop) for s in got[9].spans] == [("assign", text.index("password"), text.index("' token"))]
    assert got[4].spans == [] and got[9].n_live == 1


def test_many_secrets_in_one_text(spark):
    # Made-up credentials; every third one is too short to count.
    parts = [f"token={'ab' if i % 3 == 0 else f'value{i}'} é" for i in range(100_000)]
    text, at, want = " ".join(parts), 0, []
    for i, part in enumerate(parts):
        want += [(at, at + len(part) - 2)] if i % 3 else []
        at += len(part) + 1
    found = secrets.find_secrets(spark.createDataFrame([(1, text, "s"), (2, None, None)], "doc_id long, text string, source string"), "source", "source")
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.start, s.stop) for s in got[1].spans] == want and got[1].n_live == len(want) and got[2].spans == []


def test_examples_are_told_from_live_secrets(spark):
    # Made-up credentials: four owners hold the first, one owner holds the second.
    made = [(i, "password=example1" + " secret=only-mine" * (i == 2), f"owner{i}") for i in range(4)]
    got = secrets.find_secrets(spark.createDataFrame(made, "doc_id long, text string, source string"), "source", "source")
    assert {r.doc_id: (r.n_live, r.n_copied) for r in got.collect()} == {0: (0, 1), 1: (0, 1), 2: (1, 1), 3: (0, 1)}
    assert got.filter("doc_id > 9").count() == 0


def test_lines_are_cleaned(spark):
    good = "\n".join(f"Line{i} tells{i} you{i} news{i} about{i} topic{i}." for i in range(12))
    bad = "\n".join("Home | About | Shop | Help" for _ in range(30))
    made = spark.createDataFrame([(1, good + "\nHome | Help | More"), (2, good[:60] + "\n" + bad), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in line_quality.clean_lines(made).collect()}
    assert got[1].kept and got[1].text == good and not got[2].kept and not got[3].kept
    assert got[2].n_dup_lines == 29 and got[3].n_words == 0


def test_lines_with_a_few_boilerplate_words_stay(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [f"{prose} a dialog in the design in a blog in print", f"{prose} then log in and read", f"{prose}\nPlease log in | Sign in"]
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].text for i in range(3)] == [*texts[:2], prose] and all(r.kept for r in got.values())


def test_passages_in_part_or_with_a_word_more_or_less(spark):
    item = [f"term{i}" for i in range(59)]
    texts = [item[10:40], [*item[:29], "extra", *item[29:]], item[:29] + item[30:], item[:12], [w for i in range(0, 55, 9) for w in [*item[i : i + 5], *"abcdefghij"]]]
    made = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_passages(made, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.n_matched for r in found} == {0: 30, 1: 59, 2: 58}


def test_passages_with_exchanged_words(spark, docs):
    changed = PROSE.replace("lazy", "idle").upper()
    made = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(20, f"before {changed} after")], "doc_id long, text string"))
    items = spark.createDataFrame([(7, PROSE), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_passages(made, items).collect()}
    assert found == {(1, 7, 0), (2, 7, 0), (20, 7, 1)}


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert (got[10].n_base, got[10].first_word, got[10].labels, got[10].n_words) == (1, 1, "mit", 5005)
    assert got[4].labels == "" and got[4].score == 0


def test_long_notices(spark):
    words = [f"clause{i}" for i in range(150)]
    texts = [words, [*words[:70], "extra", *words[70:]], words[:60], words[:100], ["clause1"] * 150]
    made = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(made, notices=(("made-up", " ".join(words)),)).collect()}
    assert [got[i].labels for i in range(5)] == ["made-up", "made-up", "", "made-up", ""]
    assert got[0].score == 1 and got[1].score == 146 / 148 and got[3].score == 98 / 148


def test_scores(docs):
    got = {r.doc_id: r for r in mixing.score_texts(docs, F.lit(True)).collect()}
    assert got[4].n_tokens == 1 and got[1].n_known == got[1].n_tokens == 21
    assert all(r.score < 0 and np.isfinite(r.score) for r in got.values())


def test_word_order_is_learned_from_all_texts(spark):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id doc_id", "concat_ws(' ', 'a', if(id % 3 = 0, 'b', 'c'), id % 7, 'a', if(id % 2 = 0, 'd', 'b')) text")
    order = word_order.train(docs, F.lit(True), list("abcd"))
    learner = word_order.Learner(order.counts)
    learner.learn(word_order.Contexts(split_texts(docs.select("text").toArrow()["text"], LOWERED), order.numbered))
    assert learner.learned == 6 * 3000
    np.testing.assert_allclose(order.weights, learner.weights, rtol=1e-5)


def test_frequent_words_stay_likely_whatever_task_learned_them(spark, tmp_path):
    words = [(f"{np.base_repr(i * 7919 % 46656, 36).lower()}{i % 10}", 1) for i in range(4000)] + [("the", 4000), ("of", 2000), ("and", 1500), ("to", 1000)]
    mixing._word_scores(spark.createDataFrame(words, "word string, n long"), f"{tmp_path}/scores")
    scores = {r.word: r.score for r in spark.read.parquet(f"{tmp_path}/scores").collect()}
    assert scores["the"] > -2 and scores["of"] > -2.5


def test_many_words_that_begin_alike_are_split_with_the_same_counts(monkeypatch):
    numbers = np.random.default_rng(0).integers(0, 3**8, 2000)
    words = sorted({b"abc", b"b", b"http", *(b"http://x" + np.base_repr(n, 3).encode() for n in numbers)})
    counts = np.arange(len(words)) % 5
    whole = mixing.Bits(words, counts.astype(float))
    monkeypatch.setattr(mixing, "TOGETHER", 50)
    batch = pa.RecordBatch.from_pydict({"word": [w.decode() for w in words], "n": counts})
    chunks = list(mixing._chunks([batch]))
    assert [w for c in chunks for w in c.words] == words and max(len(c.words) for c in chunks) <= 50
    parts = [mixing.Bits(*c) for c in chunks]
    for name in ("zeros", "ones"):
        np.testing.assert_array_equal(np.concatenate([getattr(p, name) for p in parts]), getattr(whole, name))


def test_long_beginnings_of_words_are_counted():
    words = sorted([b"x" * 60 + b"a", b"x" * 60 + b"b", b"x" * 60, b"xy", b"z"])
    bits = mixing.Bits(words, np.array([2.0, 3.0, 5.0, 7.0, 11.0]))
    known = (bits.zeros + bits.ones)[:, 0]
    assert [known[bits.starts[i] + 55] for i in range(3)] == [10, 10, 10]
    assert [known[bits.starts[i + 1] - 1] for i in range(3)] == [10, 3, 5]


def test_bits_of_many_words_are_counted_in_little_memory():
    words = pa.RecordBatch.from_pydict({"word": [f"{i:011}" for i in range(mixing.TOGETHER)], "n": [1] * mixing.TOGETHER})
    table = 8 * (2 << mixing.TABLE_BITS)  # bytes that any number of words takes
    tracemalloc.start()
    slots = list(mixing._slot_counts(iter([words])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sum(b.column("zeros").to_pylist()) + sum(b.column("ones").to_pylist()) for b in slots) == 20_000 * 12 * 8 * len(mixing.CONTEXTS)
    assert peak < 3 * table


def test_recurring_words_stay_known_when_others_are_forgotten(monkeypatch):
    class Counting:
        encoded = []

        def encode_batch_fast(self, words, add_special_tokens):
            self.encoded += words
            return [SimpleNamespace(ids=[len(w)]) for w in words]

    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    monkeypatch.setitem(tokens._known, "made-up", (Counting(), {}))
    for turn in range(5):
        ids, starts = tokens.word_ids(["the", *(f"{turn}-{i}" for i in range(25))], "made-up")
        assert ids[0] == 3 and len(starts) == 27
    assert Counting.encoded.count("the") == 1 and len(tokens._known["made-up"][1]) == 26
