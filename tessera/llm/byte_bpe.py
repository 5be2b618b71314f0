"""Exact byte-level BPE encoding by backtracking, and decoding from an offset table.

Repeated merging is replaced by a search from left to right: take the longest token that matches
(an Aho-Corasick automaton finds them all in one pass), and accept it only if it may stand next to
the token before it.  Two tokens may stand side by side if merging their joined bytes would give
back those two; the answers are kept in a table.  Where no token fits, the last one is taken back and
a shorter one tried.  A place that led to a dead end is marked and never tried again, so the work
stays in proportion to the length.  The first complete sequence is the one that merging gives.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.common import whole_texts

#: How the vocabulary's tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000
_OUT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Maps a piece of text to its ids as little-endian 32-bit bytes, filled when first asked for."""

    def __init__(self, coder: ByteBpe):
        super().__init__()
        self._encode = coder.encode_bytes

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self._encode(word.encode("utf-8"))
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary file; also a cache from word to ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        in_bytes = {t: bytes(letters[c] for c in t) for t in vocabulary}
        self._id = {in_bytes[t]: i for t, i in vocabulary.items()}
        tokens = {i: b for b, i in self._id.items()} | {i: t.encode() for t, i in self.special.items()}
        self._bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._offsets = np.concatenate([[0], np.cumsum([len(b) for b in self._bytes])])
        self._letters = np.frombuffer(b"".join(self._bytes), dtype=np.uint8)
        self._merged: dict[tuple[int, int], int] = {}
        self._rank = [-1] * len(self._bytes)
        self._halves: list[tuple[int, int] | None] = [None] * len(self._bytes)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            whole = vocabulary[left + right]
            self._merged[pair] = rank
            self._rank[whole], self._halves[whole] = rank, pair
        self._automaton = ahocorasick.Automaton()
        for token, number in self._id.items():
            self._automaton.add_word(token.decode("latin-1"), number)
        self._automaton.make_automaton()
        self._reach = max(map(len, self._id))
        self._fits: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int] = {}
        self._words = _Words(self)
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._word = regex.compile(SPLIT)
        self._decimal = [b"%d" % i for i in range(len(self._bytes))]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives those two tokens."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[left, right] = self._stays_apart(left, right)
        return known

    def _stays_apart(self, left: int, right: int) -> bool:
        # Undo the merges next to the boundary, latest first.  A merge across it that comes before the
        # one just undone would have happened instead; on equal rank the left place goes first.
        before = len(self._merged)
        while True:
            across = self._merged.get((left, right), len(self._merged))
            if across < before:
                return False
            if self._rank[left] < 0 and self._rank[right] < 0:
                return True
            if self._rank[left] > self._rank[right]:
                before, left = self._rank[left], self._halves[left][1]
            else:
                before, right = self._rank[right] + 1, self._halves[right][0]

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper start of ``token``; -1 if there is none."""
        found = self._shorter.get(token)
        if found is None:
            own = self._bytes[token]
            found = next((self._id[own[:n]] for n in range(len(own) - 1, 0, -1) if own[:n] in self._id), -1)
            self._shorter[token] = found
        return found

    def _longest(self, text: str, at: int) -> int:
        """The longest token that starts at ``at``."""
        return next(self._automaton.iter_long(text[at:at + self._reach]))[1]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of one piece of text that the split pattern gives."""
        whole = self._id.get(data)
        if whole is not None:
            return [whole]
        text = data.decode("latin-1")
        ids = [token for _, token in self._automaton.iter_long(text)]
        # Taking the longest token each time is right more often than not.
        if all(map(self.fits, ids, ids[1:])):
            return ids
        open_ends = bytearray(b"\1") * (len(data) + 1)
        at, token = 0, ids[0]
        ids = []
        while at < len(data):
            while token >= 0:
                end = at + len(self._bytes[token])
                if open_ends[end] and (not ids or self.fits(ids[-1], token)):
                    break
                token = self._next_shorter(token)
            if token >= 0:
                ids.append(token)
                at = end
                token = self._longest(text, at) if at < len(data) else -1
            else:
                open_ends[at] = 0
                last = ids.pop()
                at -= len(self._bytes[last])
                token = last
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text; the strings of special tokens give their ids."""
        parts = []
        for part in self._special_split.split(text):
            if part in self.special:
                parts.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            parts.append(b"".join(map(self._words.__getitem__, self._word.findall(part))))
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def decode(self, ids: np.ndarray, step: int = 1 << 18) -> bytes:
        """The text's bytes: each id's stretch of one letter table, gathered for many ids at once."""
        out = []
        for first in range(0, len(ids), step):
            own = ids[first:first + step].astype(np.int64)
            starts = self._offsets[own]
            lengths = self._offsets[own + 1] - starts
            before = np.cumsum(lengths) - lengths
            places = np.repeat(starts - before, lengths) + np.arange(lengths.sum())
            out.append(self._letters[places].tobytes())
        return b"".join(out)

    def decimal(self, ids: np.ndarray) -> bytes:
        """Ids in decimal, joined by commas."""
        return b",".join(map(self._decimal.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and vocabulary file."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; null and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(vocabulary)
        for batch in batches:
            ids = [coder.encode(t.as_py()).astype(np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    return whole_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text; return the number of ids and digests of ids and decoded text.

    Null and empty texts give zero ids and the digests of nothing; repeated rows stay repeated.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(vocabulary)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(coder.decimal(ids)).hexdigest())
                decoded = coder.decode(ids).decode("utf-8", "replace").encode("utf-8")
                of_text.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return whole_texts(docs).mapInArrow(digest, _OUT)
