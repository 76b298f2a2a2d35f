"""Exact token ids with a public tokenizer, one lookup per word."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!|]*)")
# Byte-level tokenizers write every byte as a visible character: itself, or the next one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_CHARACTERS = [chr(b) if b in _VISIBLE else chr(256 + _HIDDEN.index(b)) for b in range(256)]


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its token ids, as little-endian 32-bit bytes.

    For tokenizers that drop white space, so that no token spans two words: the ids of a
    text are then those of its words in a row. Each word is encoded when first seen. If the
    tokenizer also ignores case and parts letters from punctuation, as a trial at the start
    tells, plain words go straight to its merge table, which is faster.
    """

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.model = self.tokenizer.model
        self.plain = True
        trial = ["Été.", "Other,", "straße|", "à!!"]
        self.plain = all(self[w.encode()] == self._exact(w) for w in trial)
        self.clear()

    def _exact(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        found = _PLAIN.fullmatch(text) if self.plain else None
        if not found:
            out = self._exact(text)
        else:
            letters, marks = found[1].lower(), found[2]
            if marks:
                out = self[letters.encode()] + self[marks.encode()]
            elif letters != text:
                out = self[letters.encode()]
            else:
                tokens = self.model.tokenize("".join([_CHARACTERS[b] for b in word]))
                out = np.array([t.id for t in tokens], "<u4").tobytes()
        self[word] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; null is empty."""
        if not text:
            return b""
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))
