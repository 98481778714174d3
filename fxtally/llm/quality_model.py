"""Score text quality with a factorisation machine.

Features are hashed words, structure statistics in steps, and metadata.  Every
pair of features interacts through the product of their factors; the sum over
all pairs is half of (sum)^2 - (sum of squares), so scoring takes time linear
in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for hashed words; the statistics' slots follow.
WORDS = 1 << 15
_STEPS = np.array([0.002, 0.01, 0.03, 0.07, 0.15, 0.25, 0.4, 0.55, 0.7, 0.85, 0.95])
_STATISTICS = 10
SLOTS = WORDS + _STATISTICS * (len(_STEPS) + 1)
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:'\"()-?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)


def features(text: str, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a text and their values; `size` is its length by the metadata.

    An empty text has the statistics of nothing, so it is scored as well.
    """
    data = text.encode()
    words = data.lower().split()
    distinct = sorted(set(words))
    lines = [x for x in data.split(b"\n") if x.strip()]
    share = lambda part, whole: part / max(whole, 1)
    holds = lambda letters: len(data) - len(data.translate(None, letters))
    pairs = len(set(zip(words, words[1:])))
    statistics = np.array(
        [
            share(holds(_UPPER), len(data)),
            share(holds(_DIGITS), len(data)),
            share(holds(_SYMBOLS), len(data)),
            share(holds(_MARKS), len(data)),
            share(len(distinct), len(words)),
            share(pairs, len(words) - 1),
            share(len(set(lines)), len(lines)),
            min(share(len(data), len(words)) / 20, 1),
            min(np.log1p(len(words)) / 12, 1),
            min(np.log1p(max(size, 0)) / 16, 1),
        ]
    )
    steps = WORDS + np.arange(_STATISTICS) * (len(_STEPS) + 1) + np.searchsorted(_STEPS, statistics)
    hashed = np.empty(0, dtype=np.int64)
    if distinct:
        hashed = (pd.util.hash_array(np.array(distinct, dtype=object), categorize=False) % np.uint64(WORDS)).astype(np.int64)
    values = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), np.ones(_STATISTICS)])
    return np.concatenate([hashed, steps]).astype(np.int32), values.astype(np.float32)


class FactorisationMachine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def terms(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of the rows that begin at `starts`, and each row's summed factors."""
        held = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(held, starts)
        pairs = (sums**2 - np.add.reduceat(held**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        out = np.empty(len(rows))
        for at in range(0, len(rows), 256):
            part = rows[at : at + 256]
            starts = np.cumsum([0, *[len(s) for s, _ in part[:-1]]])
            logits = self.terms(np.concatenate([s for s, _ in part]), np.concatenate([v for _, v in part]), starts)[0]
            out[at : at + 256] = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
        return out


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 4, epochs: int = 8, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, in a fixed order."""
    draw = np.random.default_rng(0)
    bias, weights = 0.0, np.zeros(SLOTS, dtype=np.float32)
    factors = draw.normal(0, 0.02, (SLOTS, rank)).astype(np.float32)
    seen = np.full((SLOTS, rank + 1), 1e-6, dtype=np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 64):
            part = [rows[i] for i in order[at : at + 64]]
            sizes = np.array([len(s) for s, _ in part])
            slots, values = (np.concatenate([r[i] for r in part]) for i in (0, 1))
            machine = FactorisationMachine(bias, weights, factors)
            logits, sums = machine.terms(slots, values, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[order[at : at + 64]]).astype(np.float32) / len(part)
            each = np.repeat(error, sizes) * values
            slope = np.column_stack([each, each[:, None] * (np.repeat(sums, sizes, axis=0) - factors[slots] * values[:, None])])
            sort = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[sort], return_index=True)
            slope = np.add.reduceat(slope[sort], first) + decay * np.column_stack([weights[used], factors[used]])
            seen[used] += slope**2
            step = rate * slope / np.sqrt(seen[used])
            weights[used] -= step[:, 0]
            factors[used] -= step[:, 1:]
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, weights, factors)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)).alias("size"))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> FactorisationMachine:
    """Learn from at most `rows` labelled documents, those first in the order of a hash.

    `labels` has doc_id and quality (0 or 1); null labels are passed over.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, n) for t, n in zip(batch["text"], batch["size"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "slots": [s for s, _ in found], "worth": [v for _, v in found]})

    # the sample is bounded, so it can go to every task
    held = _texts(docs).join(F.broadcast(chosen), "doc_id").mapInPandas(prepare, "doc_id long, quality int, slots array<int>, worth array<float>")
    sample = held.toPandas().sort_values("doc_id")
    if sample.empty:
        return FactorisationMachine(0.0, np.zeros(SLOTS, dtype=np.float32), np.zeros((SLOTS, 1), dtype=np.float32))
    return train(list(zip(sample["slots"], sample["worth"])), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Add `score`, the probability of good quality, to the doc_id of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(machine))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = FactorisationMachine(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": known.score([features(t, n) for t, n in zip(batch["text"], batch["size"])])})

    return _texts(docs).mapInPandas(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models are tested on and never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def keep_high_quality(docs: DataFrame, machine: FactorisationMachine, least: float = 0.7) -> DataFrame:
    """The documents that score `least` or more, with their own columns.

    Rows without a doc_id are left out.
    """
    good = score_quality(docs, machine).where(F.col("score") >= least).select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns)
