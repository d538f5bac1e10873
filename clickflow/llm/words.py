"""Vectorised word hashes over Arrow text, for tasks that look at every word.

A word is a run of characters other than space and ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
# A random odd base and a random value for each byte make sums of
# value * base^position differ for different words.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
# Bytes that are hashed at once, whatever the length of texts and words.
SLICE_BYTES = 1 << 18
_POWERS, _INVERSE_POWERS = (np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(SLICE_BYTES, base))) for base in (_BASE, _BASE_INVERSE))


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word ``data[starts[i]:ends[i]]``, the sum of its byte values times powers of the base."""
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = int(starts[first])
        last = int(np.searchsorted(ends, begin + SLICE_BYTES, "right"))
        if last == first:
            # A word longer than a slice is summed up piece by piece.
            total, shift = np.zeros(1, np.uint64), np.ones(1, np.uint64)
            for at in range(begin, int(ends[first]), SLICE_BYTES):
                values = _BYTE_VALUE[data[at : min(at + SLICE_BYTES, int(ends[first]))]]
                total += shift * (values * _POWERS[: len(values)]).sum(dtype=np.uint64)
                shift *= _POWERS[SLICE_BYTES]
            found[first] = total[0]
            last = first + 1
        else:
            piece = data[begin : int(ends[last - 1])]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[piece] * _POWERS[: len(piece)], out=sums[1:])
            a, b = starts[first:last] - begin, ends[first:last] - begin
            found[first:last] = (sums[b] - sums[a]) * _INVERSE_POWERS[a]
        first = last
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Hashes of the words of some texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words_of(texts: pa.Array, separators: np.ndarray = _SEPARATOR) -> Words:
    """Hash every word of ``texts`` (no nulls). ``separators`` marks the bytes that end a word."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data, offsets = np.frombuffer(data, np.uint8)[first:last], offsets - first
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(mix(_word_sums(data, starts, ends)), np.searchsorted(starts, offsets))


def windows_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` hashes from each place on; the last ``size - 1`` places have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= _BASE
        total += hashes[i : i + n]
    return mix(total)


def text_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``block_bytes`` of text; a longer text is a block of its own."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_pylist()
        start = 0
        for i, length in enumerate(lengths):
            if size and size + length > block_bytes:
                held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held).combine_chunks()
                held, size, start = [], 0, i
            size += length
        held.append(batch.slice(start))
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()
