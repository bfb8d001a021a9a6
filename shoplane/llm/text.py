"""Vectorised helpers over Arrow text columns: slices, word spans and 64-bit span hashes.

A batch of texts is handled as one byte array with document offsets, so the
work per word is a few numpy operations and no text is copied into Python
strings. Memory is bounded by the slice size, or by one document where that is
longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C13

#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their UTF-8 bytes and where each text begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``max_bytes``; null counts as empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, index, data = column.buffers()
    offsets = np.frombuffer(index, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _chunks(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Every span's bytes, eight at a time as one number each; the last is filled up with zeros."""
    at = spread(starts, counts, step=8)
    words = np.ndarray(len(data) + 1, dtype="<u8", buffer=np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    left = np.minimum(np.repeat(stops, counts) - at, 8).astype(np.uint64)
    return words[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of every span ``data[start:stop]``; ``lower`` reads A-Z as a-z.

    Every eight bytes are scrambled with their place in the span before they
    are added up, so no pattern of bytes cancels out.
    """
    if lower:
        data = _LOWER[data]
    counts = (stops - starts + 7) >> 3
    ends = np.cumsum(counts)
    place = np.arange(int(counts.sum()), dtype=np.uint64) - np.repeat(ends - counts, counts).astype(np.uint64)
    mixed = mix(_chunks(data, starts, counts, stops) ^ mix(place * np.uint64(_BASE) + np.uint64(1)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    return mix((sums[ends] - sums[ends - counts]) ^ (stops - starts).astype(np.uint64) * np.uint64(_BASE))


def spans_equal(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, like: np.ndarray) -> bool:
    """Whether every span has the bytes of the span with the number in ``like``."""
    lengths = stops - starts
    if not np.array_equal(lengths, lengths[like]):
        return False
    other = np.flatnonzero(like != np.arange(len(like)))
    counts, like = (lengths[other] + 7) >> 3, like[other]
    mine = _chunks(data, starts[other], counts, stops[other])
    return np.array_equal(mine, _chunks(data, starts[like], counts, stops[like]))


def word_spans(texts: Texts, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word, and the number of words before each text (and in all).

    ``between`` flags the bytes that separate words.
    """
    inside = ~between[texts.data]
    size = len(inside)
    edge = np.zeros(size + 1, dtype=bool)
    edge[texts.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    if size:
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items, whatever text they belong to."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the item bounds of the texts."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spread(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Positions ``start, start + step, ...`` of every run, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before * step, lengths) + np.arange(total) * step
