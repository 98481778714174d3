"""Score texts with a log-bilinear language model.

The previous words' vectors add up to a prediction, whose products with all
output vectors give the next output's probability.  Frequent words have an
output of their own; the others share one per word ending and are told apart by
how often they occur.  The model starts from a bounded sample and then learns
from every training text: each task improves its own copy by noise-contrastive
estimation, and the copies are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many previous words count.
CONTEXT = 3
#: What smoothing adds to every count.
EXTRA = 0.1
#: The end of a text is a token, written as the empty word; a blank stands before its start.
END, START = b"", b" "

_SPACE = re.compile(rb"[ \t-\r]")


class Vocabulary(NamedTuple):
    """Outputs of the model: one for each of `words`, then `endings` that all other words share."""

    words: dict[bytes, int]
    endings: int

    @property
    def size(self) -> int:
        return len(self.words) + self.endings

    def outputs(self, words: np.ndarray) -> np.ndarray:
        """The output of each word, as 16-bit numbers, which sort fast; START has the one after all others."""
        own = np.array([self.words.get(w, -1) for w in words], dtype=np.int64)
        ending = pd.util.hash_array(np.array([w[-3:] for w in words], dtype=object), categorize=False) % np.uint64(self.endings)
        return np.where(own >= 0, own, np.where(words == START, self.size, len(self.words) + ending.astype(np.int64))).astype(np.int16)


class Model(NamedTuple):
    """Vectors of context words by distance, output vectors, output biases, and the squares of all past gradients."""

    inner: np.ndarray
    outer: np.ndarray
    bias: np.ndarray
    past: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, width: int) -> Model:
        """A model that predicts each output by its share."""
        draw = np.random.default_rng(0)
        vectors = lambda *shape: (draw.standard_normal((*shape, width)) * 0.1).astype(np.float32)
        inner, outer = vectors(CONTEXT, len(shares) + 1), vectors(len(shares))
        return cls(inner, outer, np.log(shares).astype(np.float32), np.full(inner.size + outer.size + len(shares), 1e-6, dtype=np.float32))

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        return sum(self.inner[k].take(contexts[k], axis=0) for k in range(CONTEXT))

    def log_odds(self, contexts: np.ndarray, targets: np.ndarray, batch: int = 256) -> np.ndarray:
        """The natural logarithm of each target's normalised probability."""
        out = np.empty(len(targets), dtype=np.float64)
        outer, ones = np.ascontiguousarray(self.outer.T), np.ones(len(self.bias), dtype=np.float32)
        held = np.empty((batch, len(ones)), dtype=np.float32)  # used again for every batch
        for at in range(0, len(targets), batch):
            target = targets[at : at + batch]
            logits = np.matmul(self.predict(contexts[:, at : at + batch]), outer, out=held[: len(target)])
            logits += self.bias
            chosen = logits[np.arange(len(target)), target]
            highest = np.maximum(logits.max() - 60, 0)  # keeps sums finite
            if highest > 0:
                highest = logits.max(axis=1)
                logits -= highest[:, None]
            out[at : at + batch] = chosen - highest - np.log(np.exp(logits, out=logits) @ ones)
        return out

    def learn(self, contexts: np.ndarray, targets: np.ndarray, shares: np.ndarray, seed: int, rate: float = 0.1, batch: int = 2048, noise: int = 64) -> None:
        """Tell targets from noise outputs, which a batch shares, and improve the model in place."""
        draw, width = np.random.default_rng(seed), self.outer.shape[1]
        sums, offset = np.cumsum(shares), np.log(noise * shares).astype(np.float32)

        def unlikely(scores: np.ndarray) -> np.ndarray:
            """1 / (1 + e ** scores), in place."""
            np.exp(np.minimum(scores, 60, out=scores), out=scores)
            scores += 1
            return np.reciprocal(scores, out=scores)

        def gathered(ids: np.ndarray, gradients: np.ndarray, rows: int) -> np.ndarray:
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            out = np.zeros((rows, width), dtype=np.float32)
            out[ids[first]] = np.add.reduceat(gradients.take(order, axis=0), first, axis=0)
            return out.ravel()

        steps = -(-len(targets) // batch)
        for at in range(steps):
            # examples from all over, as neighbours are alike
            context, target = np.ascontiguousarray(contexts[:, at::steps]), np.ascontiguousarray(targets[at::steps])
            other = np.minimum(np.searchsorted(sums, draw.random(noise) * sums[-1]), len(shares) - 1)
            query, near, far = self.predict(context), self.outer.take(target, axis=0), self.outer[other]
            right = unlikely(np.einsum("ij,ij->i", query, near) + (self.bias - offset)[target])
            wrong = query @ -far.T
            wrong -= (self.bias - offset)[other]
            wrong = np.negative(unlikely(wrong), out=wrong)
            towards = right[:, None] * near + wrong @ far
            gradient = np.concatenate(
                [
                    *[gathered(c, towards, self.inner.shape[1]) for c in context],
                    gathered(target, right[:, None] * query, len(shares)) + gathered(other, wrong.T @ query, len(shares)),
                    (np.bincount(target, right, len(shares)) + np.bincount(other, wrong.sum(axis=0), len(shares))).astype(np.float32),
                ]
            )
            gradient /= len(target)
            self.past[:] += gradient**2
            gradient *= rate / np.sqrt(self.past)
            first, second = self.inner.size, self.inner.size + self.outer.size
            self.inner[:] += gradient[:first].reshape(self.inner.shape)
            self.outer[:] += gradient[first:second].reshape(self.outer.shape)
            self.bias[:] += gradient[second:]


class Tokens(NamedTuple):
    """Words of several texts in one line: which text each belongs to and where targets stand."""

    distinct: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    targets: np.ndarray

    def contexts(self, outputs: np.ndarray) -> np.ndarray:
        """The outputs of the words before each target, the nearest first."""
        line = outputs[self.places]
        return np.stack([line[self.targets - k] for k in range(1, CONTEXT + 1)])


def token_blocks(texts: Iterator[str], size: int = 1 << 22) -> Iterator[Tokens]:
    """The words of texts, each text closed by END, about `size` bytes at a time.

    A-Z count as lower case, and ASCII white space parts words.  A longer text
    is cut between words, and its last words go before the next part.
    """
    words: list[bytes] = []
    spans: list[tuple[int, int, int]] = []  # text, first target, end
    held = 0

    def block() -> Tokens:
        places = pa.array(words, type=pa.large_binary()).dictionary_encode().indices.to_numpy()
        # words are numbered as they appear, so a new one has a number above all before it
        new = np.flatnonzero(np.diff(np.maximum.accumulate(places), prepend=-1))
        distinct = np.array([words[i] for i in new.tolist()], dtype=object)
        targets = np.concatenate([np.arange(a, b) for _, a, b in spans])
        return Tokens(distinct, places, np.repeat([t for t, _, _ in spans], [b - a for _, a, b in spans]), targets)

    for number, text in enumerate(texts):
        whole, at, before = text.encode().lower(), 0, [START] * CONTEXT
        while at <= len(whole):
            space = _SPACE.search(whole, at + size)
            end = space.start() if space else len(whole) + 1
            found = whole[at:end].split() + ([] if space else [END])
            spans.append((number, len(words) + CONTEXT, len(words) + CONTEXT + len(found)))
            words += before + found
            before = (before + found)[-CONTEXT:]
            held += end - at
            at = end
            if held >= size:
                yield block()
                words, spans, held = [], [], 0
    if spans:
        yield block()


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all of `text`: (word, n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens in token_blocks(iter(batch["text"])):
                n = np.bincount(tokens.places[tokens.targets], minlength=len(tokens.distinct))
                yield pd.DataFrame({"word": [w.decode() for w in tokens.distinct[n > 0]], "n": n[n > 0]})

    return texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, vocabulary: Vocabulary, shares: np.ndarray, total: int, width: int = 32, warm_tokens: int = 1 << 20, warm_rounds: int = 4) -> Model:
    """Learn from a sample of about `warm_tokens` tokens first, then from every text once."""

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tokens in token_blocks(iter(batch["text"])):
                outputs = vocabulary.outputs(tokens.distinct)
                examples = np.vstack([tokens.contexts(outputs), outputs[tokens.places[tokens.targets]]]).astype(np.int16)
                yield pd.DataFrame({"examples": [examples[:, a : a + 65536].tobytes() for a in range(0, examples.shape[1], 65536)]})

    sample = texts.sample(min(1.0, warm_tokens / max(total, 1)), seed=1).select("text").mapInPandas(numbered, "examples binary").toPandas()
    warm = Model.start(shares, width)
    if len(sample):
        examples = np.concatenate([np.frombuffer(e, dtype=np.int16).reshape(CONTEXT + 1, -1) for e in sample["examples"]], axis=1)
        for n in range(warm_rounds):
            warm.learn(examples[:-1], examples[-1], shares, seed=n)

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, seen = Model(*[x.copy() for x in warm]), 0
        for batch in batches:
            for tokens in token_blocks(iter(batch["text"])):
                outputs = vocabulary.outputs(tokens.distinct)
                own.learn(tokens.contexts(outputs), outputs[tokens.places[tokens.targets]], shares, seed=seen)
                seen += len(tokens.targets)
        if seen:
            yield pd.DataFrame({"seen": [seen], "model": [_packed(own, seen)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, sums = 0, 0.0
        for batch in batches:
            for n, model in zip(batch["seen"], batch["model"]):
                seen, sums = seen + n, sums + np.frombuffer(model)
        if seen:
            yield pd.DataFrame({"seen": [seen], "model": [sums.tobytes()]})

    # every task's model is as large as any other's, so summing them in a few tasks leaves a few for here
    models = texts.select("text").mapInPandas(improve, "seen long, model binary").repartition(16).mapInPandas(add, "seen long, model binary").toPandas()
    if not len(models):
        return warm
    mean = sum(np.frombuffer(m) for m in models["model"]) / models["seen"].sum()
    first, second = warm.inner.size, warm.inner.size + warm.outer.size
    parts = mean[:first].reshape(warm.inner.shape), mean[first:second].reshape(warm.outer.shape), mean[second:]
    return Model(*[p.astype(np.float32) for p in parts], warm.past)


def _packed(model: Model, weight: int) -> bytes:
    return (np.concatenate([model.inner.ravel(), model.outer.ravel(), model.bias]).astype(np.float64) * weight).tobytes()


def _output_sizes(counts: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences and distinct words of each output."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = np.array([w.encode() for w in batch["word"]], dtype=object)
            yield pd.DataFrame({"output": vocabulary.outputs(words), "n": batch["n"]})

    rows = counts.mapInPandas(placed, "output int, n long").groupBy("output").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    sums, words = np.zeros(vocabulary.size), np.zeros(vocabulary.size)
    sums[rows["output"]], words[rows["output"]] = rows["n"], rows["words"]
    return sums, words


def score_texts(docs: DataFrame, training: Column, own_words: int = 288, endings: int = 96, known_words: int = 1 << 20) -> DataFrame:
    """The log10 probability of every text, with that of a plain count of words beside it.

    The model learns from the rows that `training` holds for, all of them.
    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (smoothed word frequencies) and score, one row per
    row of `docs`.  A null text counts as empty: it is its end alone.

    Tasks hold the counts of words that make up at least one in `known_words`
    tokens, so there are never more of them than that; those of all others come
    from a join.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(True)).alias("training"))
    known = texts.where("training")
    counts = count_tokens(known).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("n") * known_words >= total).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = {w.encode(): n for w, n in zip(top["word"], top["n"])}
    vocabulary = Vocabulary({w: i for i, w in enumerate(list(frequent)[:own_words])}, endings)
    sums, words = _output_sizes(counts, vocabulary)
    shares = (sums + 1) / (sums + 1).sum()
    # the part of an output's probability that a word found n times gets is (n + EXTRA) / among
    among = sums + EXTRA * (words + 1)
    among[: len(vocabulary.words)] -= EXTRA  # these stand for one word alone
    everywhere = total + EXTRA * (distinct + 1)
    held = docs.sparkSession.sparkContext.broadcast((train(known, vocabulary, shares, total), vocabulary, frequent))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, vocabulary, frequent = held.value
        for batch in batches:
            rows = len(batch)
            n_tokens, n_known, base, scores = (np.zeros(rows) for _ in range(4))
            rare = [[] for _ in range(rows)]
            for tokens in token_blocks(iter(batch["text"])):
                places, outputs = tokens.places[tokens.targets], vocabulary.outputs(tokens.distinct)
                n = np.array([frequent.get(w, 0) for w in tokens.distinct])
                target, found = outputs[places], n[places]
                weight = np.log10(found + EXTRA)
                odds = model.log_odds(tokens.contexts(outputs), target) / np.log(10)
                for sums_, values in (
                    (n_tokens, None), (n_known, found > 0), (base, weight - np.log10(everywhere)), (scores, odds + weight - np.log10(among)[target]),
                ):
                    sums_ += np.bincount(tokens.texts, values, rows)
                others = np.flatnonzero(found == 0)
                for i, w in zip(tokens.texts[others].tolist(), tokens.distinct[places[others]].tolist()):
                    rare[i].append(w.decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": n_tokens.astype(int), "n_known": n_known.astype(int), "base": base, "score": scores, "rare": rare})

    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<string>"
    scored = texts.select("doc_id", "text").mapInPandas(score, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    # a rare word was taken for an unknown one so far; its count adds as much to either score
    gain = F.log10((F.col("n") + EXTRA) / EXTRA)
    found = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(gain).alias("gain"))
    more, gained = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + gained).alias("base_score"), (F.col("score") + gained).alias("score"),
    )
