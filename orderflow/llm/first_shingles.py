"""Which sets can be similar, told by their first shingles.

All sets list their shingles in one order, rare ones first. The first shingle that two sets
share bounds their overlap: nothing before it is shared, and no more than what is left of
either set can be. Documents made from one template differ in their rare shingles, which come
first, so those that differ too much never meet, however many there are.

Only meetings across groups are wanted. Where a shingle's sets mostly belong to one group,
these meet only the others, not each other. A shingle that many sets have is split by
set size, as a shingle late in the order can only be the first one shared with smaller sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm import text as tx

#: Shingles known as frequent. Their number decides how many sets meet in vain, not what is found.
FREQUENT = 1 << 18
#: Shingles are counted in ranges by the first 8 bits of their hashes, and known by these and the next 32.
RANGES, KNOWN_BITS = 1 << 8, 40
#: Shingles that a task counts at a time.
PORTION = 1_000_000
COUNTS = "range int, shingles binary, times binary"


def counted(shingles: Iterator[np.ndarray], most: int = PORTION) -> Iterator[pa.RecordBatch]:
    """How many sets have each shingle, as rows of COUNTS for each portion of about ``most``. Each array has the members of some sets."""
    held, n = [], 0
    for x in (part for own in shingles for part in np.split(own, range(most, len(own), most))):
        held.append(x)
        n += len(x)
        if n >= most:
            yield _in_ranges(held)
            held, n = [], 0
    if n:
        yield _in_ranges(held)


def _in_ranges(held: list[np.ndarray]) -> pa.RecordBatch:
    """The counts of one portion, those of each range of shingles together."""
    shingle = tx.mix(np.concatenate(held))
    shingle.sort()
    new = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    n, shingle = np.diff(new, append=len(shingle)).astype("<u4"), shingle[new]
    ends = np.searchsorted(shingle, np.arange(RANGES, dtype=np.uint64) << np.uint64(56))
    some = np.flatnonzero(np.diff(ends, append=len(shingle)))
    kept = (shingle >> np.uint64(64 - KNOWN_BITS)).astype("<u4"), n  # the range has the bits that are cut off
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(
        [own.tobytes() for own in np.split(x, ends[1:]) if len(own)], pa.binary()) for x in kept)], ["range", "shingles", "times"])


def most_frequent(counts: DataFrame) -> np.ndarray:
    """The first bits of the hashes of the FREQUENT most frequent shingles, rarest first, told by all rows of COUNTS.

    Every shingle is counted over all sets. Counts of single portions would miss those that are
    rare in each, the more so the more portions there are.
    """
    most = 2 * FREQUENT // RANGES  # as hashes are even, each range has about as many frequent ones

    def add(rows: pa.Table) -> pa.Table:
        shingles, times = (np.frombuffer(b"".join(rows[x].to_pylist()), "<u4") for x in ("shingles", "times"))
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        new = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        n = np.add.reduceat(times[order], new, dtype=np.int64)
        often = np.flatnonzero(n > 2)
        often = often[np.argsort(-n[often], kind="stable")[:most]]
        known = (rows["range"][0].as_py() << 32) + shingles[new[often]].astype(np.int64)
        return pa.table({"shingle": known, "n": n[often]})

    # As Arrow data, for the list is long.
    often = counts.groupBy("range").applyInArrow(add, "shingle long, n long") \
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return often["shingle"].to_numpy()[::-1].astype(np.uint64)


class Order:
    """The common order of shingles: those not known as ``frequent``, then these, rarest first."""

    def __init__(self, frequent: np.ndarray):
        self._place = np.argsort(frequent)
        self._known = frequent[self._place]

    def first(self, x: np.ndarray, percent: int) -> np.ndarray:
        """The first shingles of a sorted set, one of which it shares with any set similar enough."""
        n = len(x) - -(-percent * len(x) // 100) + 1
        if len(self._known):
            known = tx.mix(x) >> np.uint64(64 - KNOWN_BITS)
            at = np.minimum(np.searchsorted(self._known, known), len(self._known) - 1)
            x = x[np.argsort(np.where(self._known[at] == known, self._place[at], -1), kind="stable")]
        return x[:n].view(np.int64)


def first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The first shingles of ``sets`` (``node long, shingles array<long>``, sorted) as ``key, node, size, pos``."""
    def read(column: pa.Array) -> list[np.ndarray]:
        ends = column.offsets.to_numpy() - column.offsets[0].as_py()
        return np.split(column.flatten().to_numpy().view(np.uint64), ends[1:-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted(batch.column(0).flatten().to_numpy().view(np.uint64) for batch in batches)

    order = Order(most_frequent(sets.select("shingles").mapInArrow(count, COUNTS)))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = read(batch.column(1)) if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in own], pa.int64()), pa.array(
                [order.first(x, percent) for x in own], pa.list_(pa.int64()))], ["node", "size", "keys"])

    return sets.select("node", "shingles").mapInArrow(take, "node long, size long, keys array<long>") \
        .select("node", "size", F.posexplode("keys").alias("pos", "key"))


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(1.05))


def meetings(held: DataFrame, percent: int, tile: int) -> DataFrame:
    """All pairs that can be similar across groups, as ``a, b``, each once.

    ``held`` has the first shingles of each set and its group: ``key, node, size, pos, group``. Shingles of more
    than ``tile`` sets are split by set size.
    """
    p = percent
    several = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high")) \
        .where("low != high").select("key", (F.col("n") > tile).alias("split"))
    # ``rest`` bounds the overlap of two sets that first share this shingle.
    held = held.join(several, "key").withColumn("rest", F.col("size") - F.col("pos"))
    none = F.lit(-1).cast("long")
    smaller = held.where(f"{100 + p} * rest >= {2 * p} * size") \
        .withColumn("part", F.when(F.col("split"), _size_class(F.col("size"))).otherwise(none)).withColumn("larger", F.lit(False))
    larger = held.withColumn("least", F.expr(f"({p} * size + 99) div 100")) \
        .withColumn("most", F.least("size", F.expr(f"({100 + p} * rest) div {p} - size"))).where("least <= most") \
        .withColumn("part", F.explode(F.when(F.col("split"), F.sequence(_size_class(F.col("least")), _size_class(F.col("most"))))
                                      .otherwise(F.array(none)))).withColumn("larger", F.lit(True))
    columns = ["key", "part", "larger", "node", "group", "size", "rest"]
    rows = smaller.select(columns).unionByName(larger.select(columns))
    main = rows.groupBy("key", "part", "group").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("key", "part").agg(F.max_by("group", "n").alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rows = rows.join(main, ["key", "part"]).withColumn("outside", F.col("group") != F.col("main"))

    def of(end: str, larger: bool) -> DataFrame:
        return rows.where(F.col("larger") == larger).select(
            "key", "part", *[F.col(x).alias(f"{x}_{end}") for x in ("node", "group", "size", "rest", "outside")])

    a, b = of("a", False), of("b", True)
    can = (F.col("group_a") != F.col("group_b")) \
        & ((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("node_a") < F.col("node_b")))) \
        & (p * (F.col("size_a") + F.col("size_b")) <= (100 + p) * F.least("rest_a", "rest_b"))
    met = [x.join(y, ["key", "part"]).where(can) for x, y in ((a.where("outside_a"), b), (a.where("not outside_a"), b.where("outside_b")))]
    return met[0].unionByName(met[1]).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
