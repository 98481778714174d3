"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import re

import numpy as np

from fxtally.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :])


def test_variants_equal_all_pairs(spark):
    # Made up for the test: short words over few letters, so that most have near ones, some of them accented.
    draw = np.random.default_rng(2)
    words = ["".join(draw.choice(list("aabcéÀ÷"), draw.integers(4, 8))) for _ in range(700)]
    often = 1 / np.arange(1, 701)
    often /= often.sum()
    texts = [None, "", "123 , !", " ".join(words), "x" * 40000 + " Hello,hello HELLO"] + [" ".join(draw.choice(words, 80, p=often)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long").repartition(3)
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for w, n in counts.items():
        near = [x for x in counts if _one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        want[w] = [forms[w], n, len(near), counts[forms[w]] if forms[w] else None]
    found = {r.word: r for r in spelling.spelling_variants(spelling.count_words(spelling.letter_runs(docs))).collect()}
    assert found.keys() == counts.keys() and sum(f is not None for f in forms.values()) > 20
    for w, r in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert [r.form, r.n, r.n_near, r.form_n, r.root] == [*want[w], root]


def test_empty_vocabulary(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(spelling.letter_runs(docs))).count() == 0


def test_small_filters_lose_nothing(spark):
    words = [f"{a}{b}{c}word" for a in "abcdef" for b in "abcdef" for c in "abcdef"]
    vocabulary = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    for most in (1 << 26, 8):
        filters = spelling.length_filters(vocabulary, most_bytes=most)
        found = {p for p in spelling.likely_neighbours(words, filters) if p[1] in set(words)}
        assert len(found) == 216 * 15 // 2
