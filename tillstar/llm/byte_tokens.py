"""Byte-level BPE: texts to token ids and back.

A vocabulary ranks byte strings; encoding merges the adjacent pair with the
lowest rank until none is left. The same ids come out without merging: they
are the one way to cut a piece of text into tokens of which every two
neighbours would have been left side by side by the merges. So the encoder
finds the longest token that ends at each byte with an Aho-Corasick automaton,
lays tokens from the end of the piece to its start, longest first, and steps
back where two neighbours do not fit. Only one row of fitting tokens leads to
any position, so a position found to be a dead end stays one and the work is
linear in the length of the piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import rows_and_text

#: How texts are split into pieces, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces (and characters) handled at a time, so that a long text stays small in memory.
PIECES = 1 << 16
#: Encoded pieces that a task remembers, and the longest of them in characters.
REMEMBERED, SHORT = 1 << 18, 64
#: Bytes of results sent back to Spark at a time.
BATCH_BYTES = 1 << 24

_NEVER = 1 << 32


def read_vocabulary(path: str) -> bytes:
    """A rank file: one line per token, its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("the vocabulary has to hold all single bytes")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern)
        self.halves = {token: self._last_merge(token) for token in self.ranks}
        self._automaton = ahocorasick.Automaton()
        merged = {token for token, parts in self.halves.items() if parts}
        for token in merged:
            self._automaton.add_word(token.decode("latin-1"), token)
        self._automaton.make_automaton()
        #: The longest token that each token ends with, itself left out.
        self._shorter = {t: next((t[i:] for i in range(1, len(t)) if t[i:] in merged), None) for t in merged}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._pieces = _Pieces(self)

    # -- which tokens can stand side by side -------------------------------
    def _last_merge(self, token: bytes) -> tuple[bytes, ...]:
        """The two tokens whose merge makes ``token`` (a single byte is its own
        part); none if merging its bytes never makes it, so that it can only
        stand for a whole piece."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            at = ranks.index(min(ranks))
            if ranks[at] == _NEVER:
                return ()
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged,
        each with the rank of the merge that ends it."""
        edge, until = [(token, _NEVER)], _NEVER
        while len(token) > 1:
            until, token = self.ranks[token], self.halves[token][side]
            edge.append((token, until))
        return edge[::-1]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side: while
        both grow, no merge across their border may come before the next merge
        on either side (of equal ranks, the leftmost comes first)."""
        lefts, rights, i, j = self._edge(left, -1), self._edge(right, 0), 0, 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_until and across <= b_until:
                return False
            if a_until == b_until == _NEVER:
                return True
            i, j = (i + 1, j) if a_until <= b_until else (i, j + 1)

    # -- encoding ----------------------------------------------------------
    def tokenize(self, piece: bytes) -> list[bytes]:
        """The tokens of one piece."""
        if piece in self.ranks:
            return [piece]
        longest, last = [b""] * len(piece), -1  # the longest token that ends with each byte
        for end, token in self._automaton.iter(piece.decode("latin-1")):
            if end != last:  # the first found is the longest
                longest[end] = token
                last = end
        shorter, known, dead = self._shorter, self._fits, set()
        laid: list[bytes] = []  # from the end of the piece
        at, token, right = len(piece), longest[-1], b""
        while at:
            while token:
                if at - len(token) not in dead:
                    fits = known.get((token, right)) if right else True
                    if fits is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        fits = known[token, right] = self.fits(token, right)
                    if fits:
                        break
                token = shorter[token]
            if token:
                laid.append(token)
                at -= len(token)
                right, token = token, longest[at - 1]
            else:
                dead.add(at)
                token = laid.pop()
                at += len(token)
                right, token = laid[-1] if laid else b"", shorter[token]
        return laid[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(text) <= PIECES:
            return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))
        pieces = (found.group() for found in self._split.finditer(text))
        return b"".join(iter(lambda: b"".join(map(self._pieces.__getitem__, islice(pieces, PIECES))), b""))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        known, step = self.tokens.__getitem__, 4 * PIECES
        return b"".join(b"".join(map(known, np.frombuffer(ids[i:i + step], dtype="<u4").tolist()))
                        for i in range(0, len(ids), step))


class _Pieces(dict):
    """Packed ids by piece, computed when first asked for."""

    def __init__(self, codec: Codec):
        super().__init__()
        self._codec = codec

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self._codec._packed.__getitem__, self._codec.tokenize(piece.encode())))
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, pattern: str) -> Codec:
    return Codec(vocabulary, pattern)


def _mapped(df: DataFrame, column: str, result: str, change) -> DataFrame:
    """``row`` and the binary ``result`` of ``change`` for each value of ``column``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, start, out, size = batch.column(1), 0, [], 0
            for i in range(len(values)):
                out.append(change(values[i].as_py() or b""))
                size += len(out[-1])
                if size >= BATCH_BYTES or i + 1 == len(values):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(out)), pa.array(out, pa.binary())], names=["row", result])
                    start, out, size = i + 1, [], 0

    df = df.select("row", F.col(column).cast("binary").alias(column))
    return df.mapInArrow(apply, df.withColumnRenamed(column, result).schema)


def encode_texts(docs: DataFrame, vocabulary: bytes, pattern: str = PATTERN) -> DataFrame:
    """Encode the column ``text`` with the rank file ``vocabulary`` (see
    ``read_vocabulary``); special tokens have no meaning in it.

    Returns one row per input row: ``row`` (all columns but the text) and
    ``ids``, packed as little-endian unsigned 32-bit integers. Null and empty
    texts have no ids. Bytes that are not UTF-8 are read as U+FFFD."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _mapped(rows_and_text(docs), "text", "ids",
                   lambda text: _codec(shared.value, pattern).encode(text.decode("utf-8", "replace")))


def decode_texts(encoded: DataFrame, vocabulary: bytes, pattern: str = PATTERN) -> DataFrame:
    """The bytes (``decoded``) of the packed ``ids`` of each ``row``; null ids
    give no bytes, ids that the vocabulary lacks an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return _mapped(encoded, "ids", "decoded", lambda ids: _codec(shared.value, pattern).decode(ids))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that the environment
    variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
