"""Tokenizer files and the caches that spare encoding the same piece of text twice."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Mapping
from typing import Any

import regex
from tokenizers import Tokenizer


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file; ``folder`` defaults to $TOKENIZER_DIR.

    The content is what travels to the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceCache(dict):
    """Encoded pieces of text: a fixed tier of frequent ones and a bounded tier of others.

    Looking up an unknown piece encodes and keeps it.  At ``limit`` entries the cache starts
    again from the fixed tier, so a worker's memory stays bounded.
    """

    def __init__(self, encode: Callable[[str], Any], frequent: Mapping[str, Any] | None = None, limit: int = 1 << 19):
        super().__init__(frequent or {})
        self.encode, self.frequent, self.limit = encode, frequent or {}, limit

    def __missing__(self, piece: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        value = self[piece] = self.encode(piece)
        return value


def encoder(tokenizer: str | Tokenizer) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, without added begin and end tokens."""
    if isinstance(tokenizer, str):
        tokenizer = Tokenizer.from_str(tokenizer)
    return lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids


#: Byte-level vocabularies write a byte as the Latin-1 character of its number; the bytes that are
#: no printable character there are written as the characters from U+0100 on, in order.
BYTE_CHARS = {b: 0x100 + n for n, b in enumerate(b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD)}


class WordEncoder:
    """Token ids of single words, as little-endian unsigned 32-bit numbers.

    For tokenizers that split normalised text by a pattern before they merge.  Words are split
    by the same pattern first: their parts (letters, a digit, punctuation) repeat far more often
    than whole words do, and only new parts are encoded.
    """

    def __init__(self, text: str, cached: int = 1 << 19):
        described, tokenizer = json.loads(text), Tokenizer.from_str(text)
        special = [regex.escape(t["content"]) for t in described["added_tokens"]]
        self.odd = regex.compile("|".join([*special, "[^\x00-\u052F]"])).search
        self.split = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.normalize = tokenizer.normalizer.normalize_str
        self.merge, self.encode = tokenizer.model.tokenize, encoder(tokenizer)
        self.parts = PieceCache(self._part, limit=cached)

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [t.id for t in self.merge(shown)]).tobytes()

    def __call__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "\u0130":  # one part, and lower case is all that normalising does
            return self.parts[word.lower()]
        # Control characters, rare scripts and spelled-out special tokens are left to the tokenizer.
        if not word.isprintable() or self.odd(word):
            return array("I", self.encode(word)).tobytes()
        return b"".join([self.parts[p] for p in self.split(word.lower() if word.isascii() else self.normalize(word))])
