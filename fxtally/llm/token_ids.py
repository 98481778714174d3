"""Token ids of whole texts, with each distinct word tokenised once per worker."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """Maps a word (UTF-8, without white space) to its ids as 32-bit little-endian bytes.

    For a lower-casing BPE vocabulary with word ends, in which no token spans
    white space.  A text's ids are those of its words in a row, so
    ``b"".join(map(ids.__getitem__, text.encode().split()))`` has them all.
    At `limit` words the memory starts afresh, which changes no result.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isprintable() and "<|" not in text:
            tokenize = self.tokenizer.model.tokenize
            ids = [t.id for piece in _PIECES.findall(text.lower()) for t in tokenize(piece)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The worker's own memory of words, kept from task to task."""
    return WordIds(definition)
