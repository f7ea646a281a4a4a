"""Byte-level BPE by dynamic programming over prefixes.

In the BPE encoding of a piece of text, the last token of every prefix is
unique: it is the one token that ends there and stays next to the last token of
what precedes it, because merging the two alone gives back the same two. So one
remembered token per prefix determines the whole encoding. Longer pieces reuse
the prefixes they share with earlier ones, text can be appended exactly, and
after an edit only the pieces around it are encoded again.

Null texts count as empty and have no tokens. Results equal those of the
``tiktoken`` library without special tokens.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Splits a text into pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Entries remembered per Python worker: pairs of tokens, prefixes with their last token, and words with their ids.
REMEMBERED_PAIRS = 500_000
REMEMBERED_PREFIXES = 250_000
REMEMBERED_WORDS = 450_000
# Results are handed on whenever they reach this size.
BATCH_BYTES = 4 << 20


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def _tokens(ranks: dict[bytes, int]) -> list[bytes]:
    """Each token's bytes, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _decoded(tokens: list[bytes], ids: bytes) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class PrefixEncoder:
    """Encodes pieces, texts and edited texts with the given token ranks."""

    def __init__(self, rank_file: bytes) -> None:
        self.ranks = _ranks(rank_file)
        self.tokens = _tokens(self.ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.last: dict[bytes, int] = {}
        self.neighbours: dict[int, bool] = {}
        # How long a token with the given last three bytes can be.
        self.reach: dict[bytes, int] = {}
        for token in self.ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.words = _Words(self)
        self.marks = {mark: self.words.ids(mark) for mark in ".,"}

    def _merged(self, data: bytes) -> list[bytes]:
        """``data`` after joining, again and again, the neighbours whose union has the lowest rank."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(
                zip(parts, parts[1:], strict=False)))
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their bytes; -1 stands for nothing before."""
        key = (before << 32) + token
        known = self.neighbours.get(key)
        if known is None:
            pair = [self.tokens[i] for i in (before, token) if i >= 0]
            known = self.neighbours[key] = self._merged(b"".join(pair)) == pair
        return known

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of each non-empty prefix of a piece."""
        out: list[int] = []
        for end in range(1, len(piece) + 1):
            for length in range(min(end, self.reach.get(piece[max(0, end - 3) : end], 2)), 0, -1):
                token = self.ranks.get(piece[end - length : end])
                if token is not None and self._stay_apart(out[end - length - 1] if length < end else -1, token):
                    out.append(token)
                    break
        return out

    def _last(self, prefix: bytes) -> int:
        """The last token of a short prefix, remembered for all pieces that begin with it."""
        known = self.last.get(prefix)
        if known is None:
            for length in range(min(len(prefix), self.reach.get(prefix[-3:], 2)), 0, -1):
                token = self.ranks.get(prefix[-length:])
                if token is not None:
                    rest = prefix[:-length]
                    if self._stay_apart(self._last(rest) if rest else -1, token):
                        known = token
                        break
            self.last[prefix] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ids = []
        if len(piece) <= 64:
            while piece:
                ids.append(self._last(piece))
                piece = piece[: -len(self.tokens[ids[-1]])]
        else:
            last, end = self.last_tokens(piece), len(piece)
            while end:
                ids.append(last[end - 1])
                end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        if len(self.last) > REMEMBERED_PREFIXES:
            self.last.clear()
        if len(self.neighbours) > REMEMBERED_PAIRS:
            self.neighbours.clear()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if "  " in text:
            return b"".join(self.words.ids(piece) for piece in self.split(text))
        # A piece never reaches over a single space; the space belongs to what follows it.
        first, *rest = text.split(" ")
        return (self.words.ids(first) if first else b"") + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        """The text's bytes."""
        return _decoded(self.tokens, ids)


class _Words(dict):
    """Ids of a space and the word after it, each encoded once."""

    def __init__(self, encoder: PrefixEncoder) -> None:
        super().__init__()
        self.encoder = encoder

    def ids(self, text: str) -> bytes:
        ids = [i for piece in self.encoder.split(text) for i in self.encoder.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self.encoder.marks[word[-1]]
        else:
            ids = self.ids(" " + word)
        self[word] = ids
        return ids


class EncodedText:
    """A text with its pieces' ids, which can grow and change without being encoded anew."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self.encoder = encoder
        self.text = ""
        self.ends: list[int] = []
        self.pieces: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of text[start:end]; only pieces near the edit are encoded."""
        text = self.text[:start] + new + self.text[end:]
        # A piece depends on its own text and at most two characters after it.
        keep = int(np.searchsorted(self.ends, start - 1, side="left"))
        while keep and self.text[self.ends[keep - 1] - 1].isspace():
            keep -= 1
        shift = len(text) - len(self.text)
        old = {e + shift: i for i, e in enumerate(self.ends) if e >= end}
        at = self.ends[keep - 1] if keep else 0
        ends, pieces, resume = self.ends[:keep], self.pieces[:keep], len(self.ends)
        for match in regex.compile(SPLIT_PATTERN).finditer(text, at):
            ends.append(match.end())
            pieces.append(self.encoder.encode_piece(match.group().encode()))
            if match.end() >= start + len(new) and match.end() in old:
                resume = old[match.end()] + 1
                break
        self.text = text
        self.ends = ends + [e + shift for e in self.ends[resume:]]
        self.pieces = pieces + self.pieces[resume:]

    @property
    def ids(self) -> list[int]:
        return [i for piece in self.pieces for i in piece]


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> PrefixEncoder:
    return PrefixEncoder(rank_file)


@lru_cache(maxsize=1)
def _token_table(rank_file: bytes) -> list[bytes]:
    return _tokens(_ranks(rank_file))


def _appended(docs: DataFrame, source: str, name: str, convert: Callable[[], Callable[[Any], bytes]]) -> DataFrame:
    """``docs`` with a binary column made value by value, passed on in small batches to bound memory.

    ``convert`` returns the conversion and is called once per task.
    """
    rows = docs.drop(name)

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch in batches:
            start, size, made = 0, 0, []
            for value in batch[source]:
                made.append(one(value.as_py()))
                size += len(made[-1])
                if size >= BATCH_BYTES:
                    yield batch.slice(start, len(made)).append_column(name, pa.array(made, pa.binary()))
                    start, size, made = start + len(made), 0, []
            yield batch.slice(start).append_column(name, pa.array(made, pa.binary()))

    return rows.mapInArrow(append, StructType([*rows.schema.fields, StructField(name, BinaryType())]))


def with_ids(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of a text column, as binary little-endian 32-bit integers."""

    def convert() -> Callable[[str | None], bytes]:
        encoder = _encoder(rank_file)
        return lambda value: encoder.encode(value or "")

    return _appended(docs, text, ids, convert)


def with_decoded(docs: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that a column of token ids stands for."""

    def convert() -> Callable[[bytes | None], bytes]:
        tokens = _token_table(rank_file)
        return lambda value: _decoded(tokens, value or b"")

    return _appended(docs, ids, decoded, convert)
