"""Mine collocations: phrases found together far more often than their parts would be by chance.

Each block of text becomes an acyclic automaton of its word n-grams that counts
how often they occur.  The automata are cut by ranges of prefixes; those of one
range are united, and their weights summed, in one task.  A phrase's count is
the weight that passes through its state.  Frequent phrases are then composed
with these counts again to look up both parts of every cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 5

_TOKEN = re.compile(rb"[^ \t]+")
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


class CountTransducer(NamedTuple):
    """An acyclic automaton of n-grams of up to LONGEST words, written in sorted order.

    Every n-gram adds only the transitions after the prefix that it shares with
    the one before.  `labels` are their words' places in `words`; `counts` is
    how often each n-gram occurs.
    """

    words: np.ndarray
    shared: np.ndarray
    length: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> CountTransducer:
        """From sorted distinct n-grams, a row of places in `words` each, counted from 1 and filled up with 0."""
        same = np.zeros(grams.shape, dtype=bool)
        same[1:] = np.logical_and.accumulate(grams[1:] == grams[:-1], axis=1)
        shared, length = same.sum(axis=1), (grams > 0).sum(axis=1)
        depth = np.arange(LONGEST)
        used, labels = np.unique(grams[(depth >= shared[:, None]) & (depth < length[:, None])], return_inverse=True)
        return cls(words[used - 1], shared.astype(np.uint8), length.astype(np.uint8), labels.astype(np.uint16 if len(used) < 1 << 16 else np.uint32), counts.astype(np.uint32))

    def grams(self) -> np.ndarray:
        """The n-grams, as `build` takes them."""
        depth, rows = np.arange(LONGEST), np.arange(len(self.counts))
        out = np.zeros((len(rows), LONGEST), dtype=np.int32)
        out[(depth >= self.shared[:, None]) & (depth < self.length[:, None])] = self.labels.astype(np.int32) + 1
        for d in range(LONGEST):
            out[:, d] = out[np.maximum.accumulate(np.where(self.shared <= d, rows, 0)), d]
        return out

    def dump(self) -> dict[str, bytes]:
        return {"words": b" ".join(self.words.tolist()), **{name: getattr(self, name).tobytes() for name in ("shared", "length", "labels", "counts")}}

    @classmethod
    def load(cls, row: dict[str, bytes]) -> CountTransducer:
        words = np.array(row["words"].split(b" "), dtype=object)
        labels = np.frombuffer(row["labels"], dtype=np.uint16 if len(words) < 1 << 16 else np.uint32)
        return cls(words, np.frombuffer(row["shared"], dtype=np.uint8), np.frombuffer(row["length"], dtype=np.uint8), labels, np.frombuffer(row["counts"], dtype=np.uint32))


_PARTS = "words binary, shared binary, length binary, labels binary, counts binary"


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in sorted order and the sum of each one's counts."""
    base = np.int64(grams.max(initial=0) + 1)
    order = np.lexsort((grams[:, 4], grams[:, 2] * base + grams[:, 3], grams[:, 0] * base + grams[:, 1]))
    grams = grams[order]
    first = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]).any(axis=1)))[: len(grams)]
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _prefix_keys(words: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """64 bits that place an n-gram among the prefix ranges: 16 of the hash of each of its first four words."""
    parts = np.append(np.uint64(0), pd.util.hash_array(words, categorize=False) >> np.uint64(48))
    return np.bitwise_or.reduce([parts[grams[:, d]] << np.uint64(48 - 16 * d) for d in range(4)])


def text_blocks(texts: Iterator[str], size: int = 1 << 22) -> Iterator[tuple[list[bytes], int]]:
    """Words of about `size` bytes of text at a time, a full stop between pieces.

    The number tells how many of them may begin an n-gram; the rest belong to
    the next block, so that a long text can be cut anywhere.
    """
    held, length = [], 0

    def cut() -> Iterator[tuple[list[bytes], int]]:
        whole = b" . ".join(held)
        at = 0
        while at < len(whole):
            space = whole.find(b" ", at + size)
            end = len(whole) if space < 0 else space
            words = whole[at:end].split()
            yield words + [m[0] for m in islice(_TOKEN.finditer(whole, end), LONGEST - 1)], len(words)
            at = end

    for text in texts:
        held.append(text.encode().lower().translate(_PIECES).replace(b".", b" . "))
        length += len(held[-1])
        if length >= size:
            yield from cut()
            held, length = [], 0
    yield from cut()


def count_ngrams(tokens: list[bytes], starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, its distinct n-grams and their counts.

    An n-gram begins at every word and ends after LONGEST words or with its piece.
    """
    places, words = pd.factorize(np.array([b".", *tokens], dtype=object))
    ids = np.append(places[1:], [0] * LONGEST).astype(np.int32)  # the full stop has place 0
    columns = [ids[:starts]]
    for d in range(1, LONGEST):
        columns.append(np.where(columns[-1] > 0, ids[d : d + starts], 0))
    grams = np.stack(columns, axis=1)[columns[0] > 0]
    return words[1:], *_summed(grams, np.ones(len(grams), dtype=np.int64))


def _range_edges(texts: DataFrame, bytes_per_range: int, samples: int = 16) -> np.ndarray:
    """Keys that cut the n-grams into ranges of about equal size.

    Taken from a sample, as any edges give the same counts.  Their number grows
    with the text: `samples` keys of 8 bytes reach the driver for each range.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // bytes_per_range + 1
    wanted = samples * ranges
    # one n-gram in 64 of as many texts as that takes, at about six bytes a word
    share = min(1.0, wanted * 64 * 6 / max(size, 1))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens, starts in text_blocks(iter(batch["text"])):
                words, grams, _ = count_ngrams(tokens, starts)
                yield pd.DataFrame({"key": _prefix_keys(words, grams)[np.random.default_rng(len(words)).random(len(grams)) < 1 / 64].view(np.int64)})

    found = np.sort(texts.sample(share, seed=1).select("text").mapInPandas(keys, "key long").toPandas()["key"].to_numpy().view(np.uint64))
    return np.unique(found[np.arange(1, ranges) * len(found) // ranges]) if len(found) else found


def _united(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of automata: words, distinct n-grams and summed counts."""
    loaded = [CountTransducer.load(row) for row in parts.to_dict("records")]
    places, words = pd.factorize(np.concatenate([t.words for t in loaded]))
    grams, at = [], 0
    for t in loaded:
        grams.append(np.append(0, places[at : at + len(t.words)] + 1).astype(np.int32)[t.grams()])
        at += len(t.words)
    return words, *_summed(np.concatenate(grams), np.concatenate([t.counts for t in loaded]).astype(np.int64))


def _prefix_weights(words: np.ndarray, grams: np.ndarray, counts: np.ndarray, least: int, edges: list[int]) -> Iterator[tuple[str, int, int]]:
    """Phrases with their number of words and occurrences, if there are `least` or if the phrase goes on beyond an edge."""
    yield "", 0, int(counts.sum())
    keys = _prefix_keys(words, grams)
    fresh = np.zeros(len(grams), dtype=bool)
    fresh[:1] = True
    for d in range(LONGEST):
        fresh[1:] |= grams[1:, d] != grams[:-1, d]
        first = np.flatnonzero(fresh)
        weight = np.add.reduceat(counts, first)
        rest = np.uint64((1 << max(0, 48 - 16 * d)) - 1)
        low, high = keys[first] & ~rest, keys[first] | rest
        crossing = np.logical_or.reduce([(low < np.uint64(e)) & (high >= np.uint64(e)) for e in edges]) if edges else False
        for i in np.flatnonzero((grams[first, d] > 0) & ((weight >= least) | crossing)):
            yield b" ".join(words[grams[first[i], : d + 1] - 1]).decode(), d + 1, int(weight[i])


def phrase_counts(docs: DataFrame, least: int = 100, bytes_per_range: int = 1 << 23) -> DataFrame:
    """How often phrases of up to LONGEST words occur in each language: (lang, phrase, words, n).

    Phrases lie within pieces, which end at .,;:!? and line breaks; A-Z count
    as lower case and overlapping occurrences each count.  Those found fewer
    than `least` times are left out, but the empty phrase is always there: its
    count is the language's number of words.  A null lang is `und`.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    edges = _range_edges(texts, bytes_per_range)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                for tokens, starts in text_blocks(iter(own)):
                    words, grams, counts = count_ngrams(tokens, starts)
                    place = np.searchsorted(edges, _prefix_keys(words, grams), side="right")
                    order = np.argsort(place, kind="stable")
                    bounds = np.searchsorted(place[order], np.arange(len(edges) + 2))
                    rows = [
                        {"lang": lang, "part": part, **CountTransducer.build(words, grams[order[a:b]], counts[order[a:b]]).dump()}
                        for part, (a, b) in enumerate(zip(bounds, bounds[1:]))
                        if b > a
                    ]
                    if rows:
                        yield pd.DataFrame(rows)

    def unite(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        part = key[1]
        own = [int(e) for e in edges[max(part - 1, 0) : part + 1]]
        found = pd.DataFrame(_prefix_weights(*_united(parts), least, own), columns=["phrase", "words", "n"])
        return found.assign(lang=key[0])[["lang", "phrase", "words", "n"]]

    blocks = texts.mapInPandas(count, f"lang string, part int, {_PARTS}")
    ranges = blocks.groupBy("lang", "part").applyInPandas(unite, "lang string, phrase string, words int, n long")
    return ranges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _some_words(first: Column | int, number: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), F.lit(first), F.lit(number)), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases of two or more words that stick together best.

    Cut after its first words, a phrase found `a` times scores
    floor(1000 * a * n / (l * r)), where l and r are its parts' counts and n is
    the language's number of words; its lowest cut counts, the first among
    equals.  A phrase that is always part of one longer phrase is left out.
    Returns lang, rank, phrase, a, l, r, n, score.  An empty table gives none.
    """
    counts = phrase_counts(docs, least).checkpoint()
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    # a phrase inside a longer one that is as frequent also lies in one that is a single word longer
    inner = F.array(_some_words(1, F.col("words") - 1), _some_words(2, F.col("words") - 1))
    inside = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    cuts = phrases.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = cuts.select("lang", "phrase", "a", "k", _some_words(1, F.col("k")).alias("left"), _some_words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    held = counts.select("lang", "phrase", "n")
    sizes = F.broadcast(held.where("phrase = ''").select("lang", "n"))  # one row a language
    looked_up = (
        parts.join(held.toDF("lang", "left", "l"), ["lang", "left"]).join(held.toDF("lang", "right", "r"), ["lang", "right"]).join(sizes, "lang")
    )
    exact = "cast(1000 as decimal(4,0)) * (cast(a as decimal(15,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = looked_up.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
