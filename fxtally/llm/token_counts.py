"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

A state stands for all that the merges so far leave open: for each recent
place at which a longer token may still begin, the text since then, the token
before it and how many tokens stand after it.  A transition reads one symbol
and emits by how much the number of tokens changes, so counting needs no
merging.  States are built when a text first reaches them.

After white space the transducer is always in its start state.  The state map
of a stretch of text is therefore the number of tokens between its first and
last white space, with the open word at either end.  Such maps compose in any
grouping, so a long text is counted stretch by stretch and joined in a tree.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "</w>"
START = 0
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class Transducer:
    """Counts the tokens of one pre-tokenised piece (byte-level symbols)."""

    def __init__(self, vocabulary: dict[str, int], merges: list, limit: int = 500_000):
        self.vocabulary = frozenset(vocabulary)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        texts = {t.removesuffix(END) for t in vocabulary}
        self.openings = {t[:n] for t in texts for n in range(1, len(t))} | {t for t in texts if t + END in self.vocabulary}
        self.limit = limit
        self._reset()

    def _reset(self) -> None:
        self.states: list[tuple] = [(("", None, 0),)]
        self.numbers = {self.states[0]: START}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.stays: dict[tuple[str | None, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, as training laid them down."""
        while len(symbols) > 1:
            rank, pair = min((self.ranks.get(p, len(self.ranks)), p) for p in zip(symbols, symbols[1:]))
            if rank == len(self.ranks):
                break
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i : i + 2]) == pair:
                    out.append(pair[0] + pair[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _stays(self, before: str | None, token: str) -> bool:
        """True if no merge crosses or breaks up these two neighbours."""
        key = (before, token)
        if key not in self.stays:
            body = token.removesuffix(END)
            symbols = [*(before or ""), *body[:-1], body[-1] + token[len(body) :]]
            self.stays[key] = self.merged(symbols) == [t for t in key if t]
        return self.stays[key]

    def _build(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition that reads `symbol`; an ending symbol leads back to START."""
        here = self.states[state]
        token, emitted = next((t + symbol, 1 - after) for t, before, after in here if t + symbol in self.vocabulary and self._stays(before, t + symbol))
        if symbol.endswith(END):
            move = (START, emitted)
        else:
            still = [(t + symbol, before, after + emitted) for t, before, after in here if t + symbol in self.openings]
            then = (*still, ("", token, 0))
            number = self.numbers.setdefault(then, len(self.states))
            if number == len(self.states):
                self.states.append(then)
                self.moves.append({})
            move = (number, emitted)
        self.moves[state][symbol] = move
        return move

    def count(self, piece: str) -> int:
        if len(self.states) > self.limit:
            self._reset()
        state, total = START, 0
        for symbol in (*piece[:-1], piece[-1] + END):
            state, emitted = self.moves[state].get(symbol) or self._build(state, symbol)
            total += emitted
        return total


class Stretch(NamedTuple):
    """The state map of a stretch of text; `inner` is None if it has no white space."""

    head: bytes
    inner: int | None
    tail: bytes


class TokenCounter(dict):
    """Maps a word (UTF-8, without white space) to its number of tokens."""

    def __init__(self, definition: str, limit: int = 1_000_000):
        super().__init__()
        model = json.loads(definition)["model"]
        self.transducer = Transducer(model["vocab"], model["merges"])
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t.content) for t in library.get_added_tokens_decoder().values()) or r"(?!)")
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        text, total = word.decode(), 0
        if text.isascii() and text.isprintable() and "<|" not in text:
            pieces = _ASCII_PIECES.findall(text.lower())
        else:
            total = len(self.special.findall(text))
            parts = [self.normalizer.normalize_str(p) for p in self.special.split(text) if p]
            pieces = [piece for p in parts for piece, _ in self.splitter.pre_tokenize_str(p) if piece]
        total += sum(map(self.transducer.count, pieces))
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = total
        return total

    def stretch(self, text: bytes) -> Stretch:
        words = text.split()
        if len(words) == 1 and len(words[0]) == len(text) or not text:
            return Stretch(text, None, b"")
        head = words.pop(0) if words and not text[:1].isspace() else b""
        tail = words.pop() if words and not text[-1:].isspace() else b""
        return Stretch(head, sum(map(self.__getitem__, words)), tail)

    def joined(self, a: Stretch, b: Stretch) -> Stretch:
        if a.inner is None:
            return Stretch(a.head + b.head, b.inner, b.tail)
        if b.inner is None:
            return Stretch(a.head, a.inner, a.tail + b.head)
        middle = a.tail + b.head
        return Stretch(a.head, a.inner + (self[middle] if middle else 0) + b.inner, b.tail)

    def count(self, text: str, size: int = 1 << 16) -> int:
        data = text.encode()
        maps = [self.stretch(data[i : i + size]) for i in range(0, max(len(data), 1), size)]
        while len(maps) > 1:
            maps = [self.joined(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return (inner or 0) + sum(self[w] for w in (head, tail) if w)


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """The worker's own transducer, kept from task to task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text; a null text counts as empty.

    `definition` is the JSON text of a lower-casing BPE tokenizer with word
    ends.  Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit, true
    above `limit` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
