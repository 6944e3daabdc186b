"""Byte-level BPE encoding and decoding of a text column.

A text is cut into pre-tokens by the vocabulary's split pattern and each pre-token is
encoded by itself. A pre-token that is a vocabulary entry is resolved by one lookup in a
minimal perfect hash; any other is merged from its bytes, always joining the leftmost
pair of lowest rank, with a heap of candidate pairs over a linked list of parts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.perfect_hash import PerfectHash

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Encoded pieces that one Python worker remembers at a time (about 200 MB).
REMEMBERED_PIECES = 800_000

_NO_BREAK = regex.compile(r" (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 token and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Whole-token lookup, merging and decoding for one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.hash = PerfectHash(self.tokens)
        self.by_id = {i: token for token, i in ranks.items()}

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        at = self.hash.candidate(piece)
        return [self.ids[at]] if self.tokens[at] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of a pre-token by rank; O(n log n) in its length."""
        rank_of, push, pop = self.ranks.get, heapq.heappush, heapq.heappop
        n = len(piece)
        # A part starts at i and ends at after[i]; before[i] is the start of the part on its left;
        # joined[i] is the rank of part i joined with the next one, or None.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        joined = [rank_of(piece[i:i + 2]) for i in range(n - 1)]
        joined.append(None)
        heap = [rank << 32 | i for i, rank in enumerate(joined) if rank is not None]
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            left = entry & 0xFFFFFFFF
            if joined[left] != entry >> 32:
                continue  # one of the two parts has been merged since
            middle = after[left]
            end = after[left] = after[middle]
            joined[middle] = joined[left] = None
            before[end] = left
            if end < n and (rank := rank_of(piece[left:after[end]])) is not None:
                joined[left] = rank
                push(heap, rank << 32 | left)
            if left:
                left = before[left]
                joined[left] = rank = rank_of(piece[left:end])
                if rank is not None:
                    push(heap, rank << 32 | left)
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[piece[start:after[start]]])
            start = after[start]
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids))


class Remembered(dict):
    """Results of ``encode(prefix + piece)`` by piece; emptied when ``limit`` are held."""

    def __init__(self, encode: Callable[[str], bytes], limit: int, prefix: str = ""):
        super().__init__()
        self.encode, self.limit, self.prefix = encode, limit, prefix

    def __missing__(self, piece: str) -> bytes:
        packed = self.encode(self.prefix + piece)
        if len(self) >= self.limit:
            self.clear()
        self[piece] = packed
        return packed


class Encoder:
    """Encodes whole texts to packed ids (little-endian unsigned 32-bit), remembering pieces.

    The split pattern always starts a new pre-token at a space before a visible
    character, so a text can be cut there and equal pieces encoded once. Texts with
    other spaces (runs, or one before a line break or the end) are encoded in one go.
    ``encode`` gives the packed ids of any text.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.first = Remembered(encode, REMEMBERED_PIECES // 20)
        self.spaced = Remembered(encode, REMEMBERED_PIECES // 2, " ")

    def packed(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _NO_BREAK.search(text):
            return self.encode(text)
        head, *rest = text.split(" ")
        return (self.first[head] if head else b"") + b"".join(map(self.spaced.__getitem__, rest))


class Codec(Encoder):
    """Text to packed ids and back for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.pre_tokens = regex.compile(pattern).findall
        self.known = Remembered(self._piece, REMEMBERED_PIECES)
        super().__init__(lambda text: b"".join(map(self.known.__getitem__, self.pre_tokens(text))))

    def _piece(self, piece: str) -> bytes:
        ids = self.vocabulary.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, packed: bytes) -> bytes:
        return self.vocabulary.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(maxsize=1)
def _codec(vocabulary, pattern: str) -> Codec:
    return Codec(vocabulary.value, pattern)


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` (array<int>) to every row: the tokens of the whole text.

    A null or empty text has no tokens. An existing ``ids`` column is replaced. The
    vocabulary, whose size does not depend on the data, is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids_of(texts):
        codec = _codec(shared, pattern)
        return texts.map(lambda t: np.frombuffer(codec.packed(t), "<u4").astype("i4"))

    return documents.withColumn("ids", ids_of(F.col(text)))


def decode(documents: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary) to every row: the bytes of its tokens (null ids: none)."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def bytes_of(rows):
        vocabulary = _codec(shared, SPLIT_PATTERN).vocabulary
        return rows.map(lambda r: b"" if r is None else vocabulary.decode(r.tolist()))

    return documents.withColumn("decoded", bytes_of(F.col(ids)))


def round_trip_digests(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256): encode each text, decode it, digest both.

    Ids are digested as little-endian unsigned 32-bit integers. One pass, no shuffle,
    and only digests leave the Python workers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared, SPLIT_PATTERN)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                packed = codec.packed(value.as_py())
                counts.append(len(packed) // 4)
                encoded.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(packed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(key, text)
    return rows.mapInArrow(digests, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_tokens long, "
                                    "ids_sha256 string, decoded_sha256 string")
