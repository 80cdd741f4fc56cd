"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np

from vitrine.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else a[start:] == b[start + 1 :])


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up words over few letters, so that many are near each other; the long ones share a half.
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abé"), random.integers(4, 8))) for _ in range(500)]
    words += ["x" * 300 + "".join(random.choice(list("ab"), 5)) for _ in range(40)]
    texts = [" ".join(random.choice(words, 200)) for _ in range(40)] + [None, "", "12 – œuvre ÷÷÷÷÷÷", "Words-words wordS,words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    n = Counter(w for t in texts[:40] for w in t.split() if len(w) >= 5) | Counter({"÷÷÷÷÷÷": 1, "words": 4})
    n = {w: k for w, k in n.items() if k >= 3}
    near: dict = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(x, key=lambda u: (-n[u], u)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w))) for w, k in n.items()}
    got = spellings.group_spellings(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and form
    # Words that share a half too common for one index are dealt to several.
    counts = spark.createDataFrame(list(n.items()), "word string, n long")
    assert {r.word: r.n_near for r in spellings.near_words(counts, indexed=20).collect()} == {w: len(x) for w, x in near.items() if x}


def test_texts_without_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert spellings.group_spellings(docs).count() == 0 and spellings.group_spellings(docs.limit(0)).count() == 0
