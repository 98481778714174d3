"""The language model: exact counts, proper probabilities, and better guesses than word frequencies."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxtally.llm import language_model as lm


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: texts in which each word has few followers, so that context helps.
    draw = np.random.default_rng(6)
    texts = []
    for _ in range(300):
        word, out = 0, []
        for _ in range(int(draw.integers(5, 120))):
            word = (word * 3 + int(draw.integers(0, 3))) % 80
            out.append(f"W{word}" if draw.random() < 0.9 else f"rare{draw.integers(0, 500)}x")
        texts.append(" ".join(out))
    return [*enumerate([None, "", " \n\t", "unseen", "é\x1cö Ünseen", "w1 " * 30000, *texts, texts[0]]), (None, "w1 w2")]


def test_scores(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string").repartition(3)
    held_out = lambda i: i is not None and i % 10 == 3
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    counts = collections.Counter(w for i, t in rows if not held_out(i) for w in tokens(t))
    total = sum(counts.values())
    found = lm.score_texts(docs, F.col("doc_id") % 10 != 3, own_words=60, endings=8, known_words=70).collect()
    assert len(found) == len(rows)
    score = base = 0.0
    by_id = {r.doc_id: r for r in found}
    for i, t in rows:
        r, own = by_id[i], tokens(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert r.score < 0
        if held_out(i):
            score, base = score + r.score, base + r.base_score
    assert score > 0.85 * base


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(True)).count() == 0
    alone = lm.score_texts(spark.createDataFrame([(1, "a b")], docs.schema), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in alone] == [(3, 0, 0)] and math.isfinite(alone[0].score)


def test_probabilities_sum_to_one():
    shares = np.full(20, 0.05)
    model = lm.Model.start(shares, 8)
    draw = np.random.default_rng(1)
    line = np.cumsum(draw.integers(1, 3, 20000)) % 20
    contexts, targets = np.stack([line[2:-1], line[1:-2], line[:-3]]), line[3:]
    before = model.log_odds(contexts, targets).mean()
    model.learn(contexts, targets, shares, seed=0)
    assert model.log_odds(contexts, targets).mean() > before + 1
    odds = [model.log_odds(contexts[:, :50], np.full(50, w)) for w in range(20)]
    assert np.exp(odds).sum(axis=0) == pytest.approx(np.ones(50), abs=1e-4)
    model.bias[:] += 500  # far too large for a plain sum
    assert np.exp([model.log_odds(contexts[:, :50], np.full(50, w)) for w in range(20)]).sum(axis=0) == pytest.approx(np.ones(50), abs=1e-3)


def test_long_texts_keep_their_context():
    text = " ".join(f"w{i}" for i in range(200))
    whole, cut = ([], [])
    for size, out in ((1 << 20, whole), (40, cut)):
        for t in lm.token_blocks(iter([text, "", "a"]), size):
            names = t.distinct[t.places]
            out += [(int(i), *[names[p - k] for k in range(lm.CONTEXT + 1)]) for i, p in zip(t.texts, t.targets)]
    assert whole == cut and len(whole) == 201 + 1 + 2
