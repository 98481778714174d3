"""Find near copies: documents whose sets of word shingles overlap enough.

An inverted index answers which documents share at least T shingles with a
given one.  Its lists differ greatly in length, so only the short ones are
merged; a document found there is then looked up in the long ones by binary
search.  To spread the index over a cluster, documents are
first put into families that share a band of shingle minima; the search runs
inside each family, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.llm.common import components

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct hashed runs of `words` words, sorted; a shorter text is one run.

    A-Z count as lower case, and ASCII white space parts words.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashed = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    width = min(words, len(hashed))
    runs = np.zeros(len(hashed) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashed[i : len(hashed) - width + 1 + i]
    runs ^= runs >> np.uint64(32)
    return np.unique(runs * _MIX)


def bands(found: np.ndarray, count: int, rows: int) -> np.ndarray:
    """`count` hashes, each of the shingles' minima under `rows` hash functions."""
    seeds = np.random.default_rng(0).integers(0, 1 << 63, size=count * rows, dtype=np.uint64)
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 4096):
        least = np.minimum(least, ((found[at : at + 4096] ^ seeds[:, None]) * _MIX).min(axis=1))
    out = np.arange(count, dtype=np.uint64)
    for minima in least.reshape(rows, count):
        out = (out ^ (out >> np.uint64(31))) * _MIX + minima
    return out.view(np.int64)


def bands_needed(percent: int, rows: int, missed: float = 1e-8) -> int:
    """Bands after which a pair at the threshold shares none with a chance below `missed`."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def _classes(tokens: np.ndarray, common: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put sets together that overlap alike with all others: those of one size whose common tokens are the same.

    Returns each class's first set, each set's class and how many common tokens each set has.
    """
    ends = np.cumsum(sizes)
    mixed = (tokens + np.uint64(1)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX  # else sums of neighbouring tokens meet
    sums = [np.append(x.dtype.type(0), np.cumsum(np.where(common, x, x.dtype.type(0)))) for x in (mixed, np.ones(len(tokens), dtype=np.uint64))]
    digest, held = (s[ends] - s[ends - sizes] for s in sums)
    _, first, of = np.unique(np.column_stack([digest, held, sizes.astype(np.uint64)]), axis=0, return_index=True, return_inverse=True)
    return first, of.ravel(), held.astype(np.int64)


def overlap_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Index pairs that connect all sets whose Jaccard similarity is `percent` or more.

    Only a spanning forest of the links is returned.  Sets go from small to
    large, and each searches those before it for sets that share enough of its
    tokens.  Such a set has one of its own rarest tokens among the other's
    rarest, so only those short lists are merged; what they bring is looked up
    in all lists by binary search.  Lists are kept by component, and a
    component is left alone as soon as one of its sets is found to link, so a
    family of near copies takes time in proportion to its size.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    if not sizes.sum():
        return []
    tokens = np.concatenate(sets)
    _, token, often = np.unique(tokens, return_inverse=True, return_counts=True)
    first, of, common = _classes(tokens, often[token] > 1, sizes)
    first = first[sizes[first] > 0]
    # among sets of one size those with the commonest tokens go first, as the others are often copies of them
    usual = np.add.reduceat(np.append(often[token], 0), np.cumsum(sizes) - sizes)
    order = first[np.lexsort((-usual[first], sizes[first]))]
    rarity = np.empty(len(often), dtype=np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
    begins, count = np.cumsum(sizes) - sizes, len(order)
    rare_first = [np.sort(rarity[token[begins[s] : begins[s] + sizes[s]]]) for s in order]
    postings = np.sort(np.concatenate([held * count + i for i, held in enumerate(rare_first)]))
    size_of = sizes[order]

    def overlaps(held: np.ndarray, others: np.ndarray) -> np.ndarray:
        wanted = (held[:, None] * count + others).ravel()
        place = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        return (postings[place] == wanted).reshape(len(held), -1).sum(axis=0)

    lists: dict[int, dict[int, list[int]]] = {}  # by token and component
    listed: dict[int, list[int]] = {}  # each component's tokens in `lists`
    hub: dict[int, int] = {}  # the set that a component's latest link led to

    def members(component: int, short: list[list[int]], smallest: int) -> Iterator[int]:
        if component in hub:
            yield hub[component]
        for i, _ in groupby(heapq.merge(*map(reversed, short), reverse=True)):
            if size_of[i] < smallest:
                return
            yield i

    links = []
    for i, held in enumerate(rare_first):
        size = len(held)
        smallest = -(-percent * size // 100)
        short: dict[int, list[list[int]]] = {}
        for place, t in enumerate(held[: size - smallest + 1].tolist()):
            # sharing nothing rarer than t leaves too little for sets above this size
            largest = (size - place) * (100 + percent) // percent - size
            if largest < smallest:
                break
            end = int(np.searchsorted(size_of, largest, side="right")) if largest < size else count
            for component, found in lists.get(t, {}).items():
                if found[0] < end:
                    short.setdefault(component, []).append(found if found[-1] < end else found[: bisect_left(found, end)])
        waiting = {c: members(c, found, smallest) for c, found in short.items()}
        linked, take = {}, 1
        while waiting:
            tried = [(c, j) for c, those in waiting.items() for j in islice(those, take)]
            if not tried:
                break
            others = np.array([j for _, j in tried])
            shared = overlaps(held, others)
            for k in np.flatnonzero(100 * shared >= percent * (size + size_of[others] - shared)).tolist():
                linked.setdefault(*tried[k])
            left = {c for c, _ in tried} - linked.keys()
            waiting = {c: those for c, those in waiting.items() if c in left}
            take *= 4
        links += [(int(order[i]), int(order[j])) for j in linked.values()]
        home = max(linked, key=lambda c: len(listed[c]), default=i)
        if linked:
            hub[home] = linked[home]
        for component in linked.keys() - {home}:
            for t in listed[component]:
                if component in lists[t]:
                    less, more = sorted((lists[t].pop(component), lists[t].get(home, [])), key=len)
                    for j in less:
                        insort(more, j)
                    lists[t][home] = more
            listed[home] += listed.pop(component)
        rarest = held[: size - -(-2 * percent * size // (100 + percent)) + 1].tolist()
        for t in rarest:
            lists.setdefault(t, {}).setdefault(home, []).append(i)
        listed.setdefault(home, []).extend(rarest)

    # a class's other sets link wherever its first one does, and with each other if what they have in common is enough
    joined = np.zeros(len(sets), dtype=bool)
    joined[[i for link in links for i in link]] = True
    whole = np.zeros(of.max() + 1, dtype=np.int64)
    whole[of[order]] = order
    lead = whole[of]
    twins = (sizes > 0) & (lead != np.arange(len(sets))) & (joined[lead] | (100 * common >= percent * (2 * sizes - common)))
    return links + [(i, int(lead[i])) for i in np.flatnonzero(twins).tolist()]


def _sketches(docs: DataFrame, words: int, count: int, rows: int) -> DataFrame:
    """Per document its number of shingles, a digest of the set and its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": [bands(s, count, rows) if len(s) else np.empty(0, dtype=np.int64) for s in sets],
                }
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _families(distinct: DataFrame) -> DataFrame:
    """Connect the sets that share a band: (node, component)."""
    held = distinct.select("node", F.explode("bands").alias("band"))
    hubs = held.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    return components(held.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 5, block: int = 1 << 20) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Two documents link when the Jaccard similarity of their sets of `words`
    word shingles is `percent` or more.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links.  Texts without a
    word (null ones too) link with nothing; a row without a doc_id takes its
    component from an equal text, if any.  Equal sets are compared once.  A
    family with more than `block` shingles is searched in pairs of parts, so
    memory stays bounded and every link is still found.  A pair at the
    threshold is missed with a chance below 1e-8.
    """
    sketches = _sketches(docs, words, bands_needed(percent, rows), rows).checkpoint()
    first = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("s"))
    distinct = first.select("digest", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.bands")
    families = _families(distinct).withColumnRenamed("component", "family")
    members = distinct.select("node", "n_shingles").join(families, "node").checkpoint()
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # small families share a cell; a large one has a cell for each pair of its parts
    shared = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(total // block * 4 + 1)).alias("cell"), F.lit(-1).alias("x"), F.lit(-1).alias("y")))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda k: F.struct(F.col("family").alias("cell"), F.least(k, "part").alias("x"), F.greatest(k, "part").alias("y")),
    )
    cells = members.join(sizes, "family").withColumn("part", part).select("node", F.when(F.col("parts") == 1, shared).otherwise(pairs).alias("cells"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "cells": batch["cells"], "found": [shingles(t, words).view(np.int64) for t in batch["text"]]})

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        nodes = cell["node"].to_numpy()
        links = overlap_links([x.view(np.uint64) for x in cell["found"]], percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    texts = docs.select("doc_id", "text").join(cells, F.col("doc_id") == F.col("node")).select("doc_id", "cells", "text")
    held = texts.mapInPandas(sets, "node long, cells array<struct<cell: long, x: int, y: int>>, found array<long>")
    links = held.select("node", "found", F.inline("cells")).groupBy("cell", "x", "y").applyInPandas(search, "a long, b long")
    joined = components(links).withColumnRenamed("component", "joined")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(distinct.select("digest", "node"), "digest", "left")
        .join(joined, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("joined", "node", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """Of each group of near copies only the document with the smallest doc_id.

    Of rows that share that doc_id and the text one stays; rows that share a
    doc_id but not the text all stay, and rows without a doc_id go.
    """
    kept = near_copies(docs, **options).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
