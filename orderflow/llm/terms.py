"""Terms of texts as Arrow arrays: runs of certain characters, with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderflow.llm import text as tx

CHUNK_BYTES = 8 << 20

#: Bytes of letters and of all characters beyond ASCII, and the same with digits.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[0x30:0x3A] = True


def find_terms(column: pa.Array, allowed: np.ndarray) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """The terms of a column of texts, a few megabytes of text at a time.

    Yields the first and the last row (exclusive), all terms of these rows as binary
    values in their order, and for each term the number of its row, counted from the
    first. Null and empty texts have no terms. ``allowed`` tells which bytes terms are made of.
    """
    data, offsets = tx.text_buffer(column)
    for lo, hi in tx.chunks(offsets, CHUNK_BYTES):
        part = tx.LOWER[data[offsets[lo]:offsets[hi]]]
        bounds = offsets[lo:hi + 1] - offsets[lo]
        inside = np.append(allowed[part], False)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[bounds] |= inside[bounds]  # a text begins a new term
        start = np.flatnonzero(opens)
        letters = part[inside[:-1]]
        ends = np.append(np.cumsum(inside)[start] - 1, len(letters)).astype(np.int64)
        yield lo, hi, pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)]), \
            np.searchsorted(bounds, start, "right") - 1
