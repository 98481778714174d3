"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest

from fxtally.llm import phrases


def _expected(docs, least, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i : i + k], a) for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        rows = []
        for p, a in found.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bytes_per_range", [1 << 23, 3000])
def test_equals_plain_counting(spark, monkeypatch, bytes_per_range):
    # Made up for the test: few words, so that phrases repeat, with odd separators and one text of a single word.
    draw = np.random.default_rng(4)
    words = np.array("of The in a b\x1cc É new york York times é. , \n x;y b! \t-".split(" "))
    rows = [(["en", "fr", None][i % 3], " ".join(draw.choice(words, 120, p=np.r_[np.full(5, 0.12), np.full(len(words) - 5, 0.4 / (len(words) - 5))]))) for i in range(90)]
    rows += [("en", None), ("en", ""), ("de", "x" * 9000), ("en", "a a a a a a a a"), ("en", "new york times " * 40)]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n long").repartition(4)
    counted = phrases.phrase_counts
    monkeypatch.setattr(phrases, "phrase_counts", lambda d, least: counted(d, least, bytes_per_range))
    found = sorted(tuple(r) for r in phrases.collocations(docs, 20, 60).collect())
    assert found == _expected(rows, 20, 60) and len(found) > 100
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_cut_without_loss():
    text = " ".join(f"w{i % 7}" + "." * (i % 11 == 0) for i in range(500))
    whole, parts = collections.Counter(), collections.Counter()
    for size, total in ((1 << 20, whole), (50, parts)):
        for tokens, starts in phrases.text_blocks(iter([text, "", text]), size):
            words, grams, counts = phrases.count_ngrams(tokens, starts)
            total.update({b" ".join(words[g[g > 0] - 1]): int(n) for g, n in zip(grams, counts)})
    assert whole == parts and sum(whole.values()) == 1000


def test_automaton_round_trip():
    words, grams, counts = phrases.count_ngrams(b"a b a b c . a b a b d e f a b".split(), 15)
    built = phrases.CountTransducer.build(words, grams, counts)
    again = phrases.CountTransducer.load(built.dump())
    text = lambda t: [b" ".join(t.words[g[g > 0] - 1]) for g in t.grams()]
    assert text(again) == [b" ".join(words[g[g > 0] - 1]) for g in grams] and again.counts.tolist() == counts.tolist()
    assert len(built.labels) < (grams > 0).sum()
