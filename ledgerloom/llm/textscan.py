"""Vectorised scanning of text columns inside Arrow batches.

Texts reach the Python workers as Arrow batches. The functions here view a
slice of rows as one array of UTF-8 bytes and find and hash words (or lines)
for all rows of the slice at once with numpy, so cost per word is a few
nanoseconds and memory is bounded by the slice, not by the partition. A slice
holds at least one whole row: one text must fit a worker about thirty times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2_000_000

# Multipliers of the hashes below: odd 64-bit constants from splitmix64.
STEP = np.uint64(0xBF58476D1CE4E5B9)
MIX = np.uint64(0x94D049BB133111EB)


def map_batches(
    df: DataFrame, columns: list[str], scan: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``scan`` to slices of ``columns`` whose text (the last column) is at most SLICE_BYTES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield from scan(part)

    return df.select(*columns).mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about SLICE_BYTES of its last column."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets of each text (NULL is empty)."""
    texts = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that are separated by ASCII white space only.
SPACED_WORD = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
PLAIN_WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Each byte, with A-Z lower-cased.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Spans:
    """Words (or lines) of a slice: byte ranges, and the first one of each row."""

    starts: np.ndarray
    ends: np.ndarray
    row_first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row_first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each span."""
        return np.repeat(np.arange(len(self.row_first) - 1), self.counts)


def find_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Spans:
    """Maximal runs of bytes in ``members``, never across two rows."""
    inside = members[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    if len(data):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = np.flatnonzero(np.diff(offsets))
        before[offsets[filled]] = False
        after[offsets[filled + 1] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


@cache
def _byte_values() -> np.ndarray:
    return scramble(np.arange(1, 257, dtype=np.uint64) * STEP)


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    forward = np.full(length, STEP, np.uint64)
    backward = np.full(length, np.uint64(pow(int(STEP), -1, 2**64)), np.uint64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2**64, for at least ``length`` positions."""
    return _powers(1 << max(21, int(length).bit_length()))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * STEP
    x = (x ^ (x >> np.uint64(27))) * MIX
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums over all prefixes from which ``range_hashes`` takes any range's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they lie."""
    raw = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return scramble(raw + (ends - starts).astype(np.uint64) * MIX)


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive item hashes, across row borders too."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * STEP + items[i : i + n]
    return scramble(total)


def window_rows(spans: Spans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First span and row of each run of ``length`` spans that stays within its row."""
    rows = spans.rows
    n = len(rows) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(rows[:n] == rows[length - 1 :])
    return first, rows[first]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one for each byte or span) over each row's range."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
