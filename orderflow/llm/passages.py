"""Finding text that repeats anywhere in a corpus, window by window.

A window is ``size`` neighbouring units (bytes or words) of one document. Whether a
window repeats is settled without ever shuffling all windows:

1. Documents are dealt into blocks of a few megabytes. Each window picks an anchor: the
   run of ``gram`` units within it whose hash is smallest. Equal windows pick equal anchors,
   and neighbouring windows mostly share one, so anchors are few. They are counted where the
   texts lie; only their hashes are shuffled.
2. Anchors found only once are dropped. Around the others, the run of windows that share
   an anchor is cut out once for each block, however often the block holds it, and sent to
   the task that gathers that anchor.
3. That task compares the runs and returns its findings to their blocks.

An anchor may be a phrase of very many documents that differ around it. The windows of such
a hot anchor are gathered one by one, so that only equal ones meet, sent once for each block.
Where an anchor has many windows that would be too much text: they are first counted by their
hashes, and only runs of windows found again are cut out, in short pieces that are gathered by
all that a piece's windows have in common. What surrounds a passage in each document is thus
left out, and its many holders send the same few pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm import text as tx
from orderflow.sources.tables import job_dir

BLOCK_BYTES = 8 << 20
SEGMENT = 1 << 20
HOT_ANCHOR = 20_000
PIECES = 8

BASE = 0xD6E8FEB86659FD93
_LOW = np.uint64((1 << 32) - 1)


class PrefixHashes:
    """Polynomial hashes of any stretch of a sequence, each in constant time."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray, base: int = BASE):
        n = len(values)
        if base == BASE and n < len(PrefixHashes._powers):
            self.powers, self.inverses = PrefixHashes._powers, PrefixHashes._inverses
        else:
            self.powers, self.inverses = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(n + 1, b, np.uint64)])) for b in (base, pow(base, -1, 1 << 64)))
            if base == BASE:
                PrefixHashes._powers, PrefixHashes._inverses = self.powers, self.inverses
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:n], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverses[start]


@dataclass(frozen=True)
class Units:
    """The units of a block: hash values, byte positions, and the first unit of each document (n + 1)."""

    data: np.ndarray
    values: np.ndarray
    start: np.ndarray | None
    end: np.ndarray | None
    first: np.ndarray

    def text(self, lo: int, hi: int) -> bytes:
        """The text from unit ``lo`` up to unit ``hi``."""
        a, b = (lo, hi) if self.start is None else (self.start[lo], self.end[hi - 1])
        return self.data[a:b].tobytes()


def read_bytes(column: pa.Array) -> Units:
    """Every byte as a unit."""
    data, offsets = tx.text_buffer(column)
    return Units(data, data, None, None, offsets)


def read_words(column: pa.Array) -> Units:
    """Every word as a unit."""
    data, offsets = tx.text_buffer(column)
    parts = []
    for lo, hi in tx.chunks(offsets):
        own = data[offsets[lo]:offsets[hi]]
        start, end, first = tx.find_words(own, offsets[lo:hi + 1] - offsets[lo])
        parts.append((tx.hash_words(own, start, end), start + offsets[lo], end + offsets[lo], np.diff(first)))
    values, start, end, counts = (np.concatenate(x) for x in zip(*parts)) if parts else \
        (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return Units(data, values, start, end, np.concatenate([[0], np.cumsum(counts)]))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


@dataclass(frozen=True)
class Runs:
    """Runs of windows with a common anchor: first and last window, anchor, and their hashes."""

    lo: np.ndarray
    hi: np.ndarray
    anchor: np.ndarray
    gathered_by: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Which windows are looked at: ``size`` units each, with anchors of ``gram`` units."""

    read: Callable[[pa.Array], Units]
    size: int
    gram: int

    @property
    def crowded(self) -> bool:
        """Whether an anchor has too many windows to send the text of each."""
        return self.size - self.gram + 1 > 2 * PIECES

    def runs(self, units: Units, wanted: np.ndarray | None = None, hot: np.ndarray | None = None,
             repeated: np.ndarray | None = None) -> Iterator[Runs]:
        """The runs of a block, of the ``wanted`` anchors alone if given.

        Those of ``hot`` anchors come as single windows, gathered by what they hold, or, given
        the ``repeated`` ones, as pieces of runs of these.
        """
        width = self.size - self.gram + 1
        for a in range(0, max(len(units.values) - self.size + 1, 0), SEGMENT):
            values = units.values[a:a + SEGMENT + self.size - 1]
            hashes = PrefixHashes(tx.BYTE_VALUES[values] if values.dtype == np.uint8 else values)
            n = len(values) - self.size + 1
            at = np.arange(len(values) - self.gram + 1)
            grams = tx.mix(hashes.of(at, at + self.gram))
            least = (_sliding_min((grams & ~_LOW) | at.astype(np.uint64), width) & _LOW).astype(np.int64)
            edges = units.first[(units.first > a) & (units.first < a + len(values))] - a
            across = np.zeros(n + 1, np.int64)
            np.add.at(across, np.minimum(np.maximum(edges - self.size + 1, 0), n), 1)
            np.add.at(across, np.minimum(edges, n), -1)
            inside = np.cumsum(across[:-1]) == 0
            change = np.ones(n, bool)
            change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
            lo = np.flatnonzero(change)
            hi = np.append(lo[1:], n) - 1
            lo, hi = lo[inside[lo]], hi[inside[lo]]
            anchor = least[lo]
            by = grams[anchor]
            if wanted is not None:
                found = np.isin(by, wanted)
                lo, hi, anchor, by = lo[found], hi[found], anchor[found], by[found]
            if hot is not None and len(hot):
                is_hot = np.isin(by, hot)
                cold = [x[~is_hot] for x in (lo, hi, anchor, by)]
                parts = self._single(hashes, *[x[is_hot] for x in (lo, hi, anchor, by)])
                if repeated is not None:
                    again = np.isin(parts[-1], repeated)
                    parts = self._pieces(hashes, *[x[again] for x in parts])
                lo, hi, anchor, by = (np.concatenate(x) for x in zip(cold, parts))
            yield Runs(lo + a, hi + a, anchor + a, by, self._keys(hashes, lo, hi, anchor, by))

    def _keys(self, hashes: PrefixHashes, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray, by: np.ndarray) -> np.ndarray:
        return tx.mix(hashes.of(lo, hi + self.size) + (anchor - lo).astype(np.uint64) * np.uint64(BASE) + by)

    def _single(self, hashes: PrefixHashes, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each window of the runs as a run of its own."""
        n = hi - lo + 1
        at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        anchor = np.repeat(anchor, n)
        return at, at, anchor, self._keys(hashes, at, at, anchor, np.repeat(by, n))

    def _pieces(self, hashes: PrefixHashes, at: np.ndarray, _: np.ndarray, anchor: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, ...]:
        """Neighbouring windows of an anchor joined again, in pieces by their distance from it."""
        step = -(-(self.size - self.gram + 1) // PIECES)
        joined = (at[1:] == at[:-1] + 1) & (anchor[1:] == anchor[:-1])
        new = np.flatnonzero(np.append(True, ~joined)[:len(at)])
        lo, hi, anchor = at[new], at[np.append(new[1:], len(at)) - 1] if len(new) else new, anchor[new]
        rows = []
        for piece in range(PIECES):
            last = anchor - piece * step
            a, b = np.maximum(lo, last - step + 1), np.minimum(hi, last)
            some = a <= b
            common = tx.mix(hashes.of(last[some], last[some] - step + 1 + self.size) + np.uint64(piece + 1))
            rows.append((a[some], b[some], anchor[some], common))
        return tuple(np.concatenate(x) for x in zip(*rows))


RUNS = "block long, key long, gathered_by long, before int, n long, first_doc long, text binary"


#: What a block is told: anchors found again, those of them that are hot, their windows found again, and findings.
ANCHOR, HOT, WINDOW, FOUND = range(4)


def _told(table: pa.Table, *kinds: int) -> np.ndarray:
    """The keys of some kinds in what a block is told."""
    return table["key"].to_numpy().view(np.uint64)[np.isin(table["kind"].to_numpy(), kinds)]


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def repeated_windows(docs: DataFrame, windows: Windows, compare: Callable[[pa.Table], pa.Table],
                     finish: Callable, schema: str) -> DataFrame:
    """Apply the findings about repeated windows to every document of ``docs`` (``doc_id``, ``text``).

    ``compare`` gets the rows RUNS of all runs gathered by some anchors and returns rows of
    (block, key, found), where ``found`` is for it to define. ``finish`` gets a block's
    documents, its units and an iterator of (first window, last window, found), and returns
    a table of ``schema``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = BLOCK_BYTES
    blocks = 1 + total // block_bytes
    # Rows without an id are dealt by their text.
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks))
                        .alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def counted(runs_of: Callable[[Units], Iterator[Runs]]) -> DataFrame:
        """How often some texts have each key, and in which blocks: the first, and a list of any others.

        The texts stay where they are. A key comes once from many texts, however many of them have it.
        """
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = batch.column(0).to_numpy()
                _, offsets = tx.text_buffer(batch.column(1))
                for lo, hi in tx.chunks(offsets, block_bytes):
                    units = windows.read(batch.column(1).slice(lo, hi - lo))
                    found = [(x.gathered_by, np.searchsorted(units.first, x.lo, "right") - 1 + lo) for x in runs_of(units)]
                    if not found:
                        continue
                    key, owner = (np.concatenate(x) for x in zip(*found))
                    block = blocks[owner]
                    order = np.lexsort((block, key))
                    key, block = key[order], block[order]
                    first = np.append(True, key[1:] != key[:-1])[:len(key)]
                    other = ~first & np.append(True, block[1:] != block[:-1])[:len(key)]
                    new = np.flatnonzero(first)
                    ends = np.append(0, np.cumsum(np.add.reduceat(other, new, dtype=np.int64))) if len(new) else np.zeros(1, np.int64)
                    others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(block[other]), mask=pa.array(np.diff(ends) == 0))
                    yield pa.RecordBatch.from_arrays([pa.array(block[new]), others, _longs(key[new]), pa.array(np.diff(np.append(new, len(key))))],
                                                     ["block", "others", "key", "n"])

        return dealt.select("block", "text").mapInArrow(count, "block long, others array<long>, key long, n long")

    def found_again(counts: DataFrame, kind: Column) -> DataFrame:
        """The keys found more than once, for each block that has them. The counts are shuffled once, by key."""
        blocks = F.when(F.col("others").isNull(), F.array("block")).otherwise(F.concat(F.array("block"), "others"))
        return counts.withColumn("total", F.sum("n").over(Window.partitionBy("key"))).where("total > 1") \
            .select("key", kind.alias("kind"), F.explode(blocks).alias("block")).distinct().select("block", "key", "kind")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return df.sparkSession.read.parquet(f"{path}/{name}")

    by_block = dealt.groupBy("block")
    known = found_again(counted(windows.runs), F.when(F.col("total") > HOT_ANCHOR, HOT).otherwise(ANCHOR))
    if windows.crowded:
        path = job_dir(docs.sparkSession, "repeated_windows")
        known = stored(known, "anchors")
    hot = known.where(F.col("kind") == HOT)
    # One hot anchor for each HOT_ANCHOR places at most, so the list is short.
    hot_keys = np.array([r.key for r in hot.select("key").distinct().collect()] if windows.crowded else [], np.int64).view(np.uint64)
    if len(hot_keys):
        again = stored(found_again(counted(lambda units: windows.runs(units, hot_keys, hot_keys)), F.lit(WINDOW)), "windows")
        known, hot = known.unionByName(again), hot.unionByName(again)

    def repeated(told: pa.Table) -> np.ndarray | None:
        return _told(told, WINDOW) if windows.crowded else None

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        names = ["block", "key", "gathered_by", "before", "n", "first_doc", "text"]
        rows: list[list] = [[] for _ in names]
        if len(texts) and len(told):
            units = windows.read(texts["text"])
            ids = texts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            runs = list(windows.runs(units, _told(told, ANCHOR, HOT), _told(told, HOT), repeated(told)))
            lo, hi, anchor, by, key = (np.concatenate([getattr(r, x) for r in runs]) if runs else np.zeros(0, np.uint64)
                                       for x in ("lo", "hi", "anchor", "gathered_by", "key"))
            owner = ids[np.searchsorted(units.first, lo, "right") - 1] if len(lo) else ids[:0]
            order = np.lexsort((owner, key))
            key = key[order]
            new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            at = order[new]
            texts_of = [units.text(a, b + windows.size) for a, b in zip(lo[at].tolist(), hi[at].tolist())]
            rows = [np.full(len(at), texts["block"][0].as_py()), key[new].view(np.int64), by[at].view(np.int64),
                    (anchor - lo)[at].astype(np.int32), np.diff(np.append(new, len(key))), owner[at], texts_of]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.table([pa.array(x, k) for x, k in zip(rows, kinds)], names)

    runs = by_block.cogroup(known.groupBy("block")).applyInArrow(cut, RUNS)
    found = runs.groupBy(F.pmod("gathered_by", F.lit(8 * blocks))).applyInArrow(
        compare, "block long, key long, found binary")
    told_last = found.withColumn("kind", F.lit(FOUND)).unionByName(hot.withColumn("found", F.lit(None).cast("binary")))

    def apply(texts: pa.Table, told: pa.Table) -> pa.Table:
        units = windows.read(texts["text"])
        keys = _told(told, FOUND)
        findings = told["found"].drop_null().to_pylist()
        order = np.argsort(keys)

        def located() -> Iterator[tuple[int, int, bytes]]:
            if not len(keys):
                return
            for runs in windows.runs(units, None, _told(told, HOT), repeated(told)):
                at = np.minimum(np.searchsorted(keys, runs.key, sorter=order), len(keys) - 1)
                hit = keys[order[at]] == runs.key
                for lo, hi, i in zip(runs.lo[hit].tolist(), runs.hi[hit].tolist(), order[at[hit]].tolist()):
                    yield lo, hi, findings[i]

        return finish(texts, units, located())

    return by_block.cogroup(told_last.groupBy("block")).applyInArrow(apply, schema)
