"""The search for sets that overlap enough, against all pairs, and its time on a large family of copies."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from fxtally.llm.near_copies import overlap_links, shingles


def components(count: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest index that links lead to, for each index."""
    found = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != found[b]
            found[a] = found[b] = least
    return found


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_components_equal_all_pairs(percent):
    draw = random.Random(percent)
    for _ in range(200):
        bases = [draw.sample(range(60), draw.randint(0, 30)) for _ in range(3)]
        sets = []
        for _ in range(draw.randint(1, 40)):
            tokens = set(draw.choice(bases))
            for _ in range(draw.randint(0, 4)):
                tokens ^= {draw.choice([draw.randrange(60), draw.randrange(10**9)])}
            sets.append(np.array(sorted(tokens), dtype=np.uint64))
        similar = lambda a, b: len(a) and len(b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
        pairs = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
        assert components(len(sets), overlap_links(sets, percent)) == components(len(sets), pairs)


@pytest.mark.parametrize("new_words", [300, 10**9])
def test_large_families_take_no_quadratic_time(new_words):
    draw = random.Random(0)
    texts = set()
    while len(texts) < 16_000:
        words = [f"w{i}" for i in range(40)]
        for _ in range(draw.randint(1, 2)):
            words[draw.randrange(40)] = f"new{draw.randrange(new_words)}"
        texts.add(" ".join(words))
    sets = [shingles(t, 5) for t in sorted(texts)]
    start = time.monotonic()
    assert overlap_links(sets, 80)
    assert time.monotonic() - start < 60
