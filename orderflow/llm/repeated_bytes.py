"""Removing long strings that occur more than once in a corpus, exactly and byte by byte.

Stretches of text around a common anchor are put in suffix order. Two suffixes are
compared through hashes of their prefixes: a binary search finds how far they agree, so a
comparison in the mergesort takes logarithmic time. Neighbours in the order that agree
over a whole range of windows prove all of them repeated; where they do not, the range is
halved. Every agreement is confirmed on the bytes, and a hash collision starts the
comparison again with another base.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm import text as tx
from orderflow.llm.passages import BASE, PrefixHashes, Units, Windows, read_bytes, repeated_windows

MIN_BYTES = 200
ANCHOR_BYTES = 40
BASES = (BASE, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class HashCollision(Exception):
    """Two different strings had equal hashes."""


class Suffixes:
    """The suffixes of a byte string, compared by their hashes."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        self.data = data
        self.hashes = PrefixHashes(tx.BYTE_VALUES[data], base)

    def common(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``i`` and ``j``, at most ``length``."""
        agreed = np.zeros(len(i), np.int64)
        step = 1 << int(length.max(initial=1)).bit_length() - 1
        while step:
            at = np.flatnonzero(agreed + step <= length)
            a, b = i[at] + agreed[at], j[at] + agreed[at]
            agreed[at[self.hashes.of(a, a + step) == self.hashes.of(b, b + step)]] += step
            step >>= 1
        return agreed

    def classes(self, group: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A number for each suffix, shared by those of its group that begin with the same ``length`` bytes.

        All members of a group have one length.
        """
        n = len(group)
        order = np.argsort(group, kind="stable")
        opens = np.append(True, group[order][1:] != group[order][:-1])[:n]
        first = np.flatnonzero(opens)
        sizes = np.diff(np.append(first, n))
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):  # merge neighbouring runs in all groups at once
            slot = np.flatnonzero(size > width)
            place, item = slot - base[slot], order[slot]
            run = place // width
            low = np.minimum((run ^ 1) * width, size[slot])
            lo, hi = low.copy(), np.minimum(low + width, size[slot])
            while True:
                open_ = np.flatnonzero(lo < hi)
                if not len(open_):
                    break
                mid = (lo[open_] + hi[open_]) // 2
                mine, other = item[open_], order[base[slot[open_]] + mid]
                a, b, most = start[mine], start[other], length[mine]
                agreed = self.common(a, b, most)
                last = np.minimum(agreed, most - 1)
                smaller = np.where(agreed == most, run[open_] % 2 == 1, self.data[b + last] < self.data[a + last])
                lo[open_[smaller]] = mid[smaller] + 1
                hi[open_[~smaller]] = mid[~smaller]
            moved = order.copy()
            moved[base[slot] + (run & ~1) * width + place - run * width + lo - low] = item
            order = moved
            width *= 2
        pair = np.flatnonzero(~opens)
        a, b, most = start[order[pair - 1]], start[order[pair]], length[order[pair]]
        same = self.common(a, b, most) == most
        self._verify(a[same], b[same], most[same])
        differs = np.ones(n, bool)
        differs[pair[same]] = False
        out = np.empty(n, np.int64)
        out[order] = np.cumsum(differs)
        return out

    def _verify(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> None:
        for lo in range(0, len(a), 4096):
            n = length[lo:lo + 4096]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            if (self.data[np.repeat(a[lo:lo + 4096], n) + within]
                    != self.data[np.repeat(b[lo:lo + 4096], n) + within]).any():
                raise HashCollision


def repeated_ranges(suffixes: Suffixes, group: np.ndarray, start: np.ndarray, first: np.ndarray, last: np.ndarray,
                    repeated: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of windows found twice, as rows of (stretch, first window, last window).

    A stretch belongs to a ``group`` with a common anchor, and its windows are numbered from
    that anchor: window ``first`` begins at byte ``start``. Those of stretches already known
    to be ``repeated`` are reported whole. Only windows of the same number can be equal.
    """
    known = np.flatnonzero(repeated)
    rows = [(known, first[known], last[known])]
    item, a, b, done = np.arange(len(group)), first, last, repeated
    # No more windows to a block than all still share a byte.
    step = 1 << min(int((last - first).max(initial=0)).bit_length(), size.bit_length() - 1)
    while step and len(item):
        pieces = b // step - a // step + 1
        item, done, whole_a, whole_b = (np.repeat(x, pieces) for x in (item, done, a, b))
        block = np.repeat(a // step, pieces) + np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        a, b = np.maximum(whole_a, block * step), np.minimum(whole_b, block * step + step - 1)
        # All windows of a block share its core: where that is found once, none of them repeats.
        core = block * step + step - 1
        _, place = np.unique(np.stack([group[item], block]), axis=1, return_inverse=True)
        alike = suffixes.classes(place.ravel(), start[item] + core - first[item], np.full(len(item), size - step + 1))
        kept = np.bincount(alike)[alike] > 1
        item, a, b, done, alike = (x[kept] for x in (item, a, b, done, alike))
        if step > 1:
            _, place = np.unique(np.stack([alike, a, b]), axis=1, return_inverse=True)
            alike = suffixes.classes(place.ravel(), start[item] + a - first[item], b - a + size)
        new = (np.bincount(alike)[alike] > 1) & ~done if len(item) else done
        rows.append((item[new], a[new], b[new]))
        # One of each class stays, for others to be compared with.
        done = done | new
        _, one = np.unique(alike, return_index=True)
        stays = ~done
        stays[one] = True
        unsettled = np.unique(group[item[~done]])
        stays &= np.isin(group[item], unsettled)
        item, a, b, done = (x[stays] for x in (item, a, b, done))
        step >>= 1
    return tuple(np.concatenate(x) for x in zip(*rows))


def _compare(size: int):
    def compare(runs: pa.Table) -> pa.Table:
        key, at, which = np.unique(runs["key"].to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(which, runs["n"].to_numpy(), len(key))
        data, offsets = tx.text_buffer(runs["text"].take(pa.array(at)))
        first = -runs["before"].to_numpy()[at].astype(np.int64)
        last = first + np.diff(offsets) - size
        group = runs["gathered_by"].to_numpy()[at]
        for base in BASES:
            try:
                item, a, b = repeated_ranges(Suffixes(data, base), group, offsets[:-1], first, last, n > 1, size)
                break
            except HashCollision:
                continue
        else:
            raise HashCollision(f"with each of {len(BASES)} bases")
        order = np.argsort(item, kind="stable")
        ranges = np.stack([a - first[item], b - first[item]], axis=1)[order].astype("<i4")
        ends = np.searchsorted(item[order], np.arange(len(key) + 1))
        found = [ranges[i:j].tobytes() for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
        some = np.flatnonzero(np.diff(ends)[which] > 0)
        return pa.table({"block": runs["block"].take(pa.array(some)), "key": runs["key"].take(pa.array(some)),
                         "found": pa.array([found[i] for i in which[some].tolist()], pa.binary())})

    return compare


def covered(n: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Which of ``n`` units lie in any of the ranges from ``lo`` up to ``hi``."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, lo, 1)
    np.add.at(depth, hi, -1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeated_bytes(docs: DataFrame, size: int = MIN_BYTES) -> DataFrame:
    """``docs`` without bytes covered by a ``size``-byte string that starts anywhere else too.

    Returns ``doc_id, n_bytes, n_removed, spans, kept`` for each row. Texts are UTF-8
    bytes; ``kept`` (binary) joins what is left, so it may begin or end within a character.
    ``spans`` holds the start and end of each removed run. All copies of a repeated string
    go, within one document and across. A null text counts as empty. Repeated rows are
    copies of each other like any texts. Other columns are left out.
    """
    windows = Windows(read_bytes, size, max(1, size // 5))

    def finish(texts: pa.Table, units: Units, found: Iterator[tuple[int, int, bytes]]) -> pa.Table:
        rows = list(found)
        ranges = np.frombuffer(b"".join(x[2] for x in rows), "<i4").reshape(-1, 2)
        lo = np.repeat(np.array([x[0] for x in rows], np.int64), [len(x[2]) // 8 for x in rows])
        gone = covered(len(units.data), lo + ranges[:, 0], lo + ranges[:, 1] + size)
        kept, removed, spans = [], [], []
        for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist()):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            kept.append(units.data[a:b][~own].tobytes() if len(edges) else units.data[a:b].tobytes())
            removed.append(int(own.sum()))
            spans.append([{"start": x, "end": y} for x, y in edges.reshape(-1, 2).tolist()])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(np.diff(units.first)),
                         "n_removed": pa.array(removed, pa.int64()), "spans": pa.array(spans, pa.list_(span)),
                         "kept": pa.array(kept, pa.binary())})

    return repeated_windows(docs, windows, _compare(size), finish,
                            "doc_id long, n_bytes long, n_removed long, "
                            "spans array<struct<start: long, end: long>>, kept binary")
