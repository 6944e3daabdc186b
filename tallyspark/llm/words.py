"""Hashes of words and of runs of words, computed for many texts at a time.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All arithmetic is on unsigned 64-bit integers and wraps around.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at a time; a longer text is worked on by itself.
SLICE_BYTES = 1_000_000
# The same where every byte is hashed, which takes arrays of many times their size.
HASHED_BYTES = 250_000

_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        is_kept = n <= 2 * SLICE_BYTES
        steps = np.full(1 << n.bit_length() if is_kept else n, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if is_kept:
            _powers[base] = known
    return known[:n]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every run, from one running total."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def text_slices(texts: Sequence[str | None] | pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[str | None]]:
    """The texts in lists of about ``slice_bytes``, at least one text each.

    Of an Arrow column, only one list at a time exists as Python strings.
    """
    is_column = isinstance(texts, pa.Array)
    sizes = (pc.fill_null(pc.binary_length(texts), 0).to_pylist() if is_column else [len(t or "") for t in texts])
    start = size = 0
    for end, more in enumerate(sizes, 1):
        size += more
        if size >= slice_bytes or end == len(sizes):
            part = texts[start:end]
            yield part.to_pylist() if is_column else list(part)
            start, size = end, 0


def word_spans(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts, start and end of every word in them, words per text).

    ``lower`` folds A-Z first. A null text has no words.
    """
    encoded = [(text or "").encode() for text in texts]
    joined = b"\n".join(encoded) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return data, starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes."""
    return _run_hashes(_BYTE_VALUES[data], starts, ends)


def word_hashes(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, words per text); ``lower`` folds A-Z first. A null text has no words."""
    data, starts, ends, counts = word_spans(texts, lower)
    return span_hashes(data, starts, ends), counts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _run_hashes(words, starts, starts + width)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` consecutive values (none if there are fewer)."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])
