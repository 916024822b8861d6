"""Words of Arrow text columns as numpy arrays, without a Python object per word.

Texts are taken as UTF-8 bytes. A slice holds whole rows, about a megabyte in
all, so that memory follows the slice and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15


class Slice(NamedTuple):
    """Rows ``first`` up to ``last`` of a column: their bytes, and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts a text or binary column into runs of whole rows. Null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_ascii() -> np.ndarray:
    """Every byte's value with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_class(*separators: tuple[int, int]) -> np.ndarray:
    """Which bytes belong to words: all but the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in separators:
        table[low:high + 1] = False
    return table


#: Words end at ASCII white space.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_EXACT = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD))
_FOLDED = _EXACT[lower_ascii()]
_BASE = 0xD6E8FEB86659FD93
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, count: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64, or of its inverse."""
    have = _powers[kind]
    base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
    while len(have) < count:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    if len(have) <= 4 * SLICE_BYTES:
        _powers[kind] = have
    return have[:count]


class Words(NamedTuple):
    """Word spans of a slice, and the index of each row's first word (with an end mark)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(part: Slice, is_word: np.ndarray) -> Words:
    """Finds the words of every row; no word reaches across rows."""
    inside = is_word[part.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, part.offsets))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of an array of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of byte spans; with ``fold``, A-Z are taken as a-z."""
    return sequence_hashes((_FOLDED if fold else _EXACT)[data], starts, ends)


def run_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """A hash of every ``count`` consecutive values, row borders ignored."""
    total = np.zeros(max(0, len(hashes) - count + 1), np.uint64)
    for k in range(count):
        total = (total ^ hashes[k:k + len(total)]) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mixed(total)


def run_starts(rows: np.ndarray, count: int) -> np.ndarray:
    """Indexes of words at which ``count`` words of the same row begin."""
    lengths = np.maximum(np.diff(rows) - count + 1, 0)
    return np.arange(lengths.sum()) + np.repeat(rows[:-1] - (np.cumsum(lengths) - lengths), lengths)


def row_of(rows: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The row of each word index."""
    return np.searchsorted(rows, index, "right") - 1
