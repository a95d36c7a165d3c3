"""Reading documents as bytes and hashing their words with numpy, a block of rows at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Words and word sequences are compared by 64-bit hashes that are the
same on every machine and in every run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 21
SPACES = b"\t\n\x0b\x0c\r "
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def text_bytes(text: str | Column = "text") -> Column:
    """A text column as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can serve as a key."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODE = BYTE_CODE.copy()
FOLDED_CODE[65:91] = BYTE_CODE[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        known = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (base, inverse))
        if size <= 4 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[0][:n], known[1][:n]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """The hash of each range of ``codes``; equal ranges have equal hashes wherever they lie."""
    up, down = powers(base, len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


@dataclass
class Block:
    """Some consecutive rows of a batch: their bytes one after another, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Count the marked bytes of each row."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary column without nulls into blocks of about ``limit`` bytes, or into single rows if it is 0; a longer row stays whole."""
    if not len(column):
        return
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1) if limit else first + 1
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a block in order: first byte, end, row within the block, and hash."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one row."""
        first = np.arange(max(0, len(self.row) - n + 1))
        first = first[self.row[first] == self.row[first + n - 1]]
        return first, range_hashes(self.hashes, first, first + n, WORD_BASE)


def words_of(block: Block, fold_case: bool = False) -> Words:
    """Find and hash the words of a block; ``fold_case`` treats A-Z as a-z."""
    data, offsets = block.data, block.offsets
    space = IS_SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.concatenate([[True], space])[:-1] if len(space) else space.copy()
    after = np.concatenate([space, [True]])[1:] if len(space) else space.copy()
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    return Words(starts, ends, row, range_hashes((FOLDED_CODE if fold_case else BYTE_CODE)[data], starts, ends, BYTE_BASE))
