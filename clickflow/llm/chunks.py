"""Texts as distinct chunks, so that each is tokenized once per block.

A chunk is a run of white space with all signs up to the next one. Byte-level
BPE with the usual split pattern never joins a word to the white space behind
it, so the tokens of a text are those of its chunks in order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Rules differ on whether the separators U+001C to U+001F are white space, so no chunk starts at one or right behind it.
_PERHAPS_WHITE = _WHITE.copy()
_PERHAPS_WHITE[0x1C:0x20] = True


@dataclass
class Chunks:
    """Distinct chunks; text ``i`` is made of ``chunks[codes[bounds[i]:bounds[i + 1]]]``."""

    chunks: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text where white space follows something else.

    White space outside ASCII begins with the bytes C2, E1, E2 or E3; behind a
    character that does, there is no start.
    """
    at = np.flatnonzero(_WHITE[data[1:]] & ~_PERHAPS_WHITE[data[:-1]]) + 1
    wide = data[at - 1] >= 0x80
    lead = (data[np.maximum(at - 2, 0)] == 0xC2) | ((data[np.maximum(at - 3, 0)] >= 0xE1) & (data[np.maximum(at - 3, 0)] <= 0xE3))
    return at[~(wide & lead)]


def text_data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large string array without nulls, and where each text begins in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    return (np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)), offsets - first


def chunks_of(texts: pa.Array) -> Chunks:
    """Cut texts (no nulls) into chunks; an empty text has none."""
    data, offsets = text_data(texts.cast(pa.large_string()))
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    new[chunk_starts(data)] = True
    new[-1] = False
    starts = np.flatnonzero(new)
    ends = np.append(starts, len(data))
    every = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    return Chunks(every.dictionary, every.indices.to_numpy(), np.searchsorted(starts, offsets))


def slices_of(text: pa.Array, size: int) -> Iterator[pa.Array]:
    """One long text in pieces of about ``size`` bytes that start with chunks."""
    data, _ = text_data(text.cast(pa.large_string()))
    begin = 0
    while len(data) - begin > size:
        # Without white space in sight the piece grows until there is some.
        reach, cuts = size, np.empty(0, np.int64)
        while not len(cuts) and begin + reach < len(data):
            cuts = chunk_starts(data[begin + reach - size : begin + reach])
            cuts = cuts[cuts > 3]
            reach += size
        if not len(cuts):
            break
        end = begin + reach - 2 * size + int(cuts[-1])
        yield pa.array([data[begin:end].tobytes().decode()], pa.large_string())
        begin = end
    yield pa.array([data[begin:].tobytes().decode()], pa.large_string())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes ``starts[i] .. starts[i] + sizes[i] - 1``, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass
class Ragged:
    """Rows of different lengths; row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        sizes = np.diff(self.bounds)[rows]
        return Ragged(self.values[spread(self.bounds[rows], sizes)], np.append(0, np.cumsum(sizes)))

    def merged(self, bounds: np.ndarray) -> Ragged:
        """Neighbouring rows joined: row ``i`` becomes rows ``bounds[i]:bounds[i + 1]``."""
        return Ragged(self.values, self.bounds[bounds])


def encode_block(encoder, texts: pa.Array, size: int) -> Ragged:
    """Tokens of each text, as unsigned 32-bit integers. A text longer than ``size`` bytes, alone in its block, is encoded in slices."""
    if len(texts) != 1 or texts.nbytes <= size:
        tokens = encoder.encode(texts)
        return Ragged(tokens.values.astype("<u4"), tokens.bounds)
    values = np.concatenate([encoder.encode(piece).values.astype("<u4") for piece in slices_of(texts, size)])
    return Ragged(values, np.array([0, len(values)]))


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file of the driver to all executors; tasks find it by the name returned."""
    path = os.path.realpath(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_file(name: str) -> str:
    return SparkFiles.get(name)
