"""Group spelling variants: words one edit apart, each led to its more frequent form.

Every word's neighbourhood is generated edit by edit and probed against Bloom
filters of the vocabulary, one per word length, that each task holds.  Only
edits that a filter lets through are written out as words and shuffled to an
exact join with the vocabulary, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of words: a-z and the accented ones from U+00C0 to U+00FF.
ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letter_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per run of letters in `text`, as `word` with A-Z in lower case, beside the columns `keep`.

    Null texts have none.
    """
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*keep, F.explode(F.regexp_extract_all(lowered, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The vocabulary: distinct words that are long and frequent enough, with their number `n`."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, _BASE)]), dtype=np.uint64)


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each hash and the four bits that it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _BASE
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def _by_length(words: pd.Series) -> Iterator[tuple[int, pd.Series]]:
    return iter(words.groupby(words.str.len()))


def length_filters(vocabulary: DataFrame, bits_per_word: int = 24, most_bytes: int = 1 << 26) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of the words of each length.

    Together they take at most `most_bytes`, however large the vocabulary is;
    beyond that they let more false words through, which costs time only.
    """
    sizes = {r["length"]: r["words"] for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("words")).collect()}
    share = min(1.0, most_bytes * 8 / max(1, bits_per_word * sum(sizes.values())))
    blocks = {length: int(words * bits_per_word * share / 64) + 1 for length, words in sizes.items()}

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in _by_length(batch["word"]):
                block, bits = _block_and_bits((_codes(words.tolist()) * _powers(length)).sum(axis=1, dtype=np.uint64), blocks[length])
                yield pd.DataFrame({"length": length, "block": block.view(np.int64), "bits": bits.view(np.int64)})

    rows = vocabulary.select("word").mapInPandas(hashed, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}
    for length, part in rows.toPandas().groupby("length"):
        filters[length][part["block"].to_numpy()] = part["bits"].to_numpy().view(np.uint64)
    return filters


def _likely(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    block, bits = _block_and_bits(hashes, len(known))
    return known[block] & bits == bits


def likely_neighbours(words: list[str], filters: dict[int, np.ndarray], alphabet: str = ALPHABET) -> Iterator[tuple[str, str]]:
    """Each word of one length with the edits of it that the filters let through.

    Letters are deleted or replaced by later ones; the other half of a
    neighbourhood turns up from the neighbours' side.
    """
    codes = _codes(words)
    length = codes.shape[1]
    terms = codes * _powers(length)
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length > 1 and length - 1 in filters:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        shorter = before + (whole[:, None] - before - terms) * _INVERSE
        found = _likely(shorter, filters[length - 1])
        found[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # deleting either of two equal letters gives the same word
        for w, i in zip(*map(np.ndarray.tolist, np.nonzero(found))):
            yield words[w], words[w][:i] + words[w][i + 1 :]
    letters = np.array(sorted(map(ord, alphabet)), dtype=np.uint64)
    for i, power in enumerate(_powers(length)):
        changed = whole[:, None] + (letters - codes[:, i : i + 1]) * power
        found = _likely(changed, filters[length]) & (letters > codes[:, i : i + 1])
        for w, c in zip(*map(np.ndarray.tolist, np.nonzero(found))):
            yield words[w], words[w][:i] + chr(int(letters[c])) + words[w][i + 1 :]


def near_words(vocabulary: DataFrame, block: int = 4096) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, both ways round: (word, near, near_n)."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(length_filters(vocabulary))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, words in _by_length(batch["word"]):
                for at in range(0, len(words), block):
                    yield pd.DataFrame(likely_neighbours(words.iloc[at : at + block].tolist(), filters.value), columns=["word", "near"])

    likely = vocabulary.select("word").mapInPandas(probe, "word string, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").join(vocabulary, "word")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each (word, form) leads to: (word, root).

    Every round doubles the steps taken.  Forms grow at least twofold in
    frequency with each step, so a few rounds do.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """Group the words of a vocabulary (word, n), whose words are distinct and made of ALPHABET.

    A word's form is the most frequent word near it, the first in code-point
    order among equals, if it is at least `times` as frequent; `root` is where
    following forms ends.  Returns word, form, root, n, n_near and form_n for
    every word; one without a form has null ones and is its own root.
    """
    vocabulary = vocabulary.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.n") >= F.col("n") * times
    chosen = (
        vocabulary.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n"))
        .checkpoint()
    )
    roots = _roots(chosen.where("form is not null"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
