"""Helpers for Arrow batches of texts: bounded slices and vectorised word hashing.

Everything here runs inside Spark tasks on one slice of a batch at a time, so
memory follows the slice and the longest single text, never a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plenaria.session import fresh_dir

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table once into the session's shared work folder and read it back.

    This cuts lineage and survives lost executors: later jobs read files that
    every executor reaches instead of recomputing or pinning blocks.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``most`` bytes (one row at least)."""
    for batch in batches:
        offsets = byte_offsets(batch.column(column))
        first, rows = 0, batch.num_rows
        while first < rows:
            after = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            after = min(rows, max(first + 1, after))
            yield batch.slice(first, after - first)
            first = after


def byte_offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    whole = np.frombuffer(texts.buffers()[1] or bytes(8), dtype=width)
    return whole[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and each row's bounds in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = byte_offsets(texts)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def kept(build: Callable[..., Any], *given: Any) -> Any:
    """Build a large helper once per worker process.

    Workers outlive their tasks.  Only the latest helper is kept, so that the
    tables of one step do not fill memory during the next.
    """
    return build(*given)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class ByteHash:
    """Hashes of any stretch of a byte array from one running sum.

    The running sum of ``byte * base**position`` modulo 2**64 gives the hash of
    a stretch by one subtraction; multiplying by the inverse power of its start
    makes the hash independent of where the stretch stands.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        up, self._down = kept(_powers, size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + (np.uint8(32) * ((data >= 65) & (data <= 90))).astype(np.uint8)


# Space and the control characters from tab to carriage return separate words.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(
    data: np.ndarray, rows: np.ndarray, separators: np.ndarray = BLANK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's bounds in that list of words.

    ``rows`` holds the rows' byte bounds; a word never crosses them.
    """
    inside = ~separators[data]
    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = ~inside[:-1]
    opens[rows] = True
    starts = np.flatnonzero(inside & opens[:-1])
    closes = np.ones(len(data) + 1, bool)
    closes[:-1] = ~inside
    closes[rows] = True
    ends = np.flatnonzero(inside & closes[1:]) + 1
    return starts, ends, np.searchsorted(starts, rows)


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted 64-bit hashes, rows end to end, with bounds.

    Letters A-Z count as a-z.  A text with fewer than ``width`` words has one
    shingle, its whole word sequence; a text without words has none.
    """
    data, rows = text_bytes(texts)
    data = ascii_lower(data)
    starts, ends, bounds = word_bounds(data, rows)
    words = ByteHash(data).of(starts, ends)
    whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        whole = whole * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(whole)]
    whole = mixed(whole)
    sets, sizes = [], np.zeros(len(texts) + 1, np.int64)
    for row in range(len(texts)):
        first, after = bounds[row], bounds[row + 1]
        if after - first >= width:
            sets.append(np.unique(whole[first : after - width + 1]))
        elif after > first:
            short = np.full(1, after - first, np.uint64)
            for word in words[first:after]:
                short = (short * np.uint64(0xA0761D6478BD642F)) ^ word
            sets.append(mixed(short))
        else:
            continue
        sizes[row + 1] = len(sets[-1])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)
