"""Vectorised text helpers shared by the corpus operators.

Texts are handled as the UTF-8 bytes of an Arrow column, many documents per
NumPy call. A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[ord(c) for c in SPACES]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: One random value for each byte at each of 64 places in a word.
BYTE_VALUES = mix(np.arange(1, 64 * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n + 1 values)."""
    word = ~IS_SPACE[data]
    if not word.any():
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1] | edge[1:-1]
    closes[:-1] &= ~word[1:] | edge[1:-1]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(start):
        return np.zeros(0, np.uint64)
    at = np.arange(len(data), dtype=np.int64)
    opened = np.zeros(len(data), np.int64)
    opened[start] = start
    place = at - np.maximum.accumulate(opened)
    value = BYTE_VALUES[((place & 63) << 8) | data] * ((place >> 6) * 2 + 1).astype(np.uint64)
    value[IS_SPACE[data]] = 0
    return mix(np.add.reduceat(value, start))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring hashes, whatever text they belong to."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - size + 1 + k]
    return mix(runs)


def run_starts(first_word: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words that start a run of ``size`` words within one text."""
    n = int(first_word[-1])
    closed = np.repeat(first_word[1:], np.diff(first_word))
    return np.flatnonzero(np.arange(n) + size <= closed)


def with_columns(schema: T.StructType, added: T.StructType) -> T.StructType:
    """``schema`` with the ``added`` fields; an added field takes the place of one with its name."""
    names = {f.name.lower() for f in added}
    return T.StructType([f for f in schema if f.name.lower() not in names] + list(added))


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that no other column can clash with names used within."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null. Counts the places where a word begins."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
