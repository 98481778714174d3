"""Rules, mixing, sharding, tokens, packing and near copies against plain statements of them."""

from __future__ import annotations

import collections
import os
import re
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from fxtally.llm import mixing, near_copies, packing, quality_rules, sharding, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The quick fox and the lazy dog met in the wood , and it was a fine day for all of them to be out in the sun . "
# Made up for the test: nulls, blanks, repeats, near copies, odd characters and a text without white space.
TEXTS = [
    None, "", " \n\t ", "one", "one two", PROSE * 3, PROSE * 3, "".join(f"w{i} " for i in range(300)),
    "".join(f"w{i} " for i in range(299)) + "other", "a b c a b c a b c", "It's WE'RE don't 12,345.67 <|endoftext|> İ ẞ 日本語 é",
    "x" * 70000, "### $$$ | <a> \n### $$$ | <a> \n" * 20, " a b\x1cc", "same line\nsame line\n\nsame line",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4}", len(t or ""), 1, "x") for i, t in enumerate(TEXTS)]
    rows.append((None, "one two", None, None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size int, slot string").repartition(3)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_rule_measures(docs):
    found = rows_of(quality_rules.judge(docs))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "") and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rules_filter(spark, docs):
    prose = spark.createDataFrame([(1, PROSE + " ".join(f"of word{i}" for i in range(60)), "s"), (2, "### " * 99, "s")], "doc_id long, text string, n_words string")
    kept = quality_rules.keep_good(prose)
    assert kept.columns == prose.columns and [r.doc_id for r in kept.collect()] == [1]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == len(TEXTS) + 1
    total = sum(r.size for r in plan)
    targets = {(r.source_size, r.target) for r in plan}
    assert sum(t for _, t in targets) == pytest.approx(total) and all(t <= 3 * s for s, t in targets)
    for size, target in targets:
        own = [r for r in plan if r.source_size == size]
        taken = sum(r.size * len(r.positions) for r in own)
        assert abs(taken - target) <= max(r.size for r in own)
    assert all(0 <= p <= 1 for r in plan for p in r.positions)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in plan if r.doc_id is not None)
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes, shards", [([5], 3), ([1, 2, 3, 4, 5, 6, 7, 8, 9], 3), ([9, 1, 1, 1, 9], 2), ([0, 0, 4, 0], 2), ([7] * 10, 4), ([], 4)])
def test_minimax_cuts(sizes, shards):
    def largest(left, parts):
        if parts == 1 or not left:
            return sum(left)
        return min(max(sum(left[:i]), largest(left[i:], parts - 1)) for i in range(len(left) + 1))

    cuts = [0, *sharding.minimax_cuts(np.array(sizes, dtype=np.int64), shards), len(sizes)]
    assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == largest(sizes, shards)


def test_shards(docs):
    placed = sharding.shard_by_size(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(TEXTS) + 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_text = {(r.text_crc32, r.shard) for r in placed}
    assert len(by_text) == len({c for c, _ in by_text})
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 16 for r in placed if r.doc_id is not None)
    assert sharding.shard_by_size(docs.limit(0), 4).count() == 0


def test_token_counts_equal_the_library(docs, definition):
    library = Tokenizer.from_str(definition)
    found = rows_of(token_counts.count_tokens(docs, definition))
    counter = token_counts.TokenCounter(definition)
    for i, text in enumerate(TEXTS):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (want, len((text or "").encode()), want > 2048)
        assert counter.count((text or "")[:3000], size=5) == counter.count((text or "")[:3000])


def test_packing_round_trip(docs, definition):
    library = Tokenizer.from_str(definition)
    packed = [r for r in packing.pack_documents(docs, definition, packing.Capacity(256, 256, 256 * 256), keep_ids=True).collect() if r.doc_id is not None]
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in pieces for x in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) and r.start == 256 * r.piece for r in pieces)
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_best_fit_respects_every_capacity(score):
    counts = np.random.default_rng(5).integers(0, 40, 101)
    capacity = packing.Capacity(100, 7, 6000)
    counts[0] = 0  # no piece is empty
    counts[78:] = 0  # longer pieces alone exceed the attention capacity
    used = collections.defaultdict(list)
    for run in packing.best_fit(counts, capacity, score=score):
        for n in range(run.last - run.first):
            used[run.sequence_id + n // run.each].append((run.place + n % run.each * run.length, run.length))
    assert sum(len(u) for u in used.values()) == counts.sum()
    for pieces in used.values():
        pieces.sort()
        assert [p for p, _ in pieces] == np.cumsum([0, *[n for _, n in pieces[:-1]]]).tolist()
        assert len(pieces) <= 7 and sum(n for _, n in pieces) <= 100 and sum(n * n for _, n in pieces) <= 6000


def test_sequences_keep_the_training_order(spark, definition, scratch):
    # Made up for the test: two sources whose shares change in opposite directions.
    rows = [(i, f"{PROSE * (1 + i % 7)} w{i}", "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, weights=(3.0, 1.0), trends=((1.8, 0.2), (0.2, 1.8)))
    want = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(scratch)
    capacity = packing.Capacity(512, 512, 512 * 512)
    packed = packing.pack_in_order(spark.read.parquet(scratch), definition, capacity, stretch=4).collect()
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
    assert sorted(r.doc_id for r in packed) == sorted(want) and sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own[:-1]]]).tolist()
        assert sum(r.length for r in own) <= 512 and len({r.doc_id for r in own}) == len(own)
    got = [r.doc_id for i in range(len(sequences)) for r in sequences[i]]
    share = lambda ids: np.mean([i % 2 for i in ids])
    for k in range(0, len(want), len(want) // 5):
        part = slice(k, k + len(want) // 5)
        assert share(got[part]) == pytest.approx(share(want[part]), abs=0.12)
    assert share(got[-100:]) > share(got[:100]) + 0.3
    assert packing.pack_in_order(docs.limit(0), definition).count() == 0


def test_repeated_rows_are_one_document(spark):
    # Made up for the test: one document delivered six times, and another text under its id.
    rows = [(1, PROSE, "a")] * 6 + [(1, "some other words", "a")] + [(i, f"w{i} x{i} y{i} z{i}", "a") for i in range(2, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = near_copies.keep_first(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({(i, t) for i, t, _ in rows})


def test_mix_takes_repeated_rows_as_planned(spark):
    # Made up for the test: many equal rows, and rows that share only their id.
    rows = [(1, "one two three", "a")] * 20 + [(2, f"w{i} b c", "b") for i in range(20)] + [(i, "x y z", "a") for i in range(3, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = collections.Counter(r.text for r in mixing.mix(docs).collect())
    assert sum(taken.values()) == sum(len(r.positions) for r in mixing.mixing_plan(docs).collect())
    assert taken["one two three"] <= 3 * 20 and all(taken[f"w{i} b c"] <= 3 for i in range(20))


def test_near_copies_equal_brute_force(spark, docs):
    # Made up for the test: chains of texts that each differ a little from the one before.
    draw = np.random.default_rng(1)
    texts = {i: t for i, t in enumerate(TEXTS)}
    for family in range(12):
        words = [f"f{family}w{k}" for k in draw.integers(0, 60, 120)]
        for step in range(8):
            words[int(draw.integers(0, 120))] = f"new{step}"
            texts[len(texts)] = " ".join(words)
    table = spark.createDataFrame([*texts.items(), (None, "one two")], "doc_id long, text string")
    sets = {i: set(near_copies.shingles(t or "", 3).tolist()) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in texts:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    for block in (1 << 20, 200):
        found = rows_of(near_copies.near_copies(table, words=3, percent=90, rows=6, block=block))
        assert {i: r.component_id for i, r in found.items()} == root
        assert all(r.n_shingles == len(sets[i]) for i, r in found.items())
    assert near_copies.near_copies(docs.limit(0)).count() == 0
