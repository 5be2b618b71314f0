"""Encode texts with a tokenizer whose tokens never cross white space, one distinct word at a time.

Natural text repeats its words, so each distinct word goes through the tokenizers library once per
worker and whole texts are joined from the cached ids.
"""

from __future__ import annotations

from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import byte_letters
from tessera.llm.common import text_slices

_LETTERS = {byte: letter for letter, byte in byte_letters().items()}

#: Some 200 bytes each.
CACHED_WORDS = 300_000
#: ASCII punctuation without the apostrophe, which may belong to a word.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder(dict):
    """Maps a word to its ids as little-endian 32-bit bytes; words are added when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.asarray(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem = word.rstrip(MARKS)
        if stem != word and stem.lower().isalpha():
            # Letters and the marks after them are encoded apart, so they can be looked up apart, unless
            # the small form of a letter ends in a combining mark, which joins them.
            found = self[stem] + self[word[len(stem):]]
        elif (small := word.lower()) != word and small.isalpha() and "\u03a3" not in word:
            # Capital sigma has two small forms, between which the tokenizer does not choose as Python does.
            found = self[small]
        elif small == word and word.isalpha() and is_normalized("NFC", word):
            # Small letters are one piece for the tokenizer's model, which reads their bytes as letters.
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)
            found = self._bytes([t.id for t in self._model.tokenize(letters)])
        else:
            found = self._bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian 32-bit bytes."""
        return b"".join(b"".join(map(self.__getitem__, part.replace("\n", " ").split(" ")))
                        for part in text_slices(text))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)
