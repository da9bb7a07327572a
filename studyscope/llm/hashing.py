"""Vectorised hashing of words, and rows packed by hash range for cheap shuffles.

Operators that compare every word sequence of a corpus would shuffle one small row per word. Instead a task
hashes a block of texts at once, sorts the hashes, and packs each range of them into one row of raw arrays;
Spark then groups those rows by range. The number of ranges follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False  # white space: tab to carriage return, and space

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000

#: Text whose results a task gathers before it passes them on.
BATCH_BYTES = 6_000_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


@dataclass
class Words:
    """Where the words (runs of bytes without white space) of several texts stand."""

    #: The texts with a space around each, and where each text starts in it, with the end appended.
    data: np.ndarray
    text_starts: np.ndarray
    #: First byte and end of each word in ``data``.
    starts: np.ndarray
    ends: np.ndarray
    #: Number of each text's first word, with the end appended.
    bounds: np.ndarray


class WordHasher:
    """Hashes of the words of many texts at once."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def locate(self, texts: Sequence[bytes]) -> Words:
        """Find all words."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        solid = SOLID[data]
        edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self, words: Words) -> np.ndarray:
        """A 64-bit hash of each word, in order."""
        data = words.data
        if len(data) > len(self.up):
            self.up, self.down = powers(BASE, len(data) * 5 // 4), powers(INVERSE, len(data) * 5 // 4)
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])
        return mix((sums[words.ends - 1] - sums[words.starts - 1]) * self.down[words.starts])

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The word hashes of all texts in order, and the number of each text's first word, with the end appended."""
        words = self.locate(texts)
        return self.hashes(words), words.bounds


def slices(texts: Sequence[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of a bounded total size, each with the position of its first text."""
    first, some, size = 0, [], 0
    for at, text in enumerate(texts):
        text = text or b""
        if some and size + len(text) > SLICE_BYTES:
            yield first, some
            first, some, size = at, [], 0
        some.append(text)
        size += len(text)
    if some:
        yield first, some


def smaller(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``most_bytes`` of text in one column."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(size // most_bytes)) + 1).tolist(), batch.num_rows]
        for a, b in pairwise(cuts):
            yield batch.slice(a, b - a)


def range_count(spark: SparkSession) -> int:
    """How many hash ranges to deal rows out to: a few for each shuffle partition."""
    return 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def ranges_of(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """The number of the hash range that each key falls into."""
    return (((keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)).astype(np.int32)


def packed_by_range(keys: np.ndarray, columns: Sequence[np.ndarray], n_ranges: int) -> pa.RecordBatch:
    """One row for each range of the sorted ``keys``: its number, and the part of each column as raw bytes."""
    ranges = ranges_of(keys, n_ranges)
    cuts = np.concatenate([[0], np.flatnonzero(ranges[1:] != ranges[:-1]) + 1, [len(keys)]]) if len(keys) else [0]
    parts = [[array[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for array in columns]
    numbers = pa.array(ranges[cuts[:-1]] if len(keys) else [], pa.int32())
    arrays = [numbers, *(pa.array(part, pa.binary()) for part in parts)]
    return pa.RecordBatch.from_arrays(arrays, names=["range", *(f"c{i}" for i in range(len(parts)))])


def unpacked(table: pa.Table, kinds: Sequence[type]) -> list[np.ndarray]:
    """The arrays of a range, joined over all rows that hold a part of it."""
    return [np.frombuffer(b"".join(table[f"c{i}"].to_pylist()), kind) for i, kind in enumerate(kinds)]
