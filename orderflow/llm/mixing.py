"""Mixing sources to target weights by entropy balancing.

Each source gets a target of words. Among all document rates that meet the targets,
the mix takes those closest, in relative entropy, to taking every document once. They
have the form min(cap, exp(t * size)), with one tilt t for each source, found by
Newton's method on the convex dual. Rates depend on source and size alone, so the
number of documents of each size is all that the iterations need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
SLICES = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    The sources share the sum of all sizes. In code-point order, null last, they weigh
    ``weights`` in turn. No target exceeds ``cap`` times its source's size; what a source
    cannot take is shared among the others by weight. Handles one row for each source.
    """
    cycle = F.array(*map(F.lit, weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(cycle, place % len(weights)))
    # Taking the sources by how soon they are full, the level (words for a weight of 1) after
    # filling the first few of them is highest where the rest can take their share.
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(F.col("source_size") * cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight) \
        .withColumn("level", F.max("level").over(everything)) \
        .select("source", "source_size",
                F.least(F.col("weight") * F.col("level"), F.col("source_size") * cap).cast("double").alias("target"))


def tilt(sizes: np.ndarray, counts: np.ndarray, target: float, cap: int) -> np.ndarray:
    """Rates min(cap, exp(t * size)) of documents with these sizes (> 0) whose words sum up to ``target``."""
    x = sizes / sizes.mean()
    words = counts * sizes
    low, high, t = -np.inf, np.log(cap) / x.min(), 0.0
    for _ in range(200):
        rates = np.exp(np.minimum(t * x, np.log(cap)))
        excess = words @ rates - target
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (low, t) if excess > 0 else (t, high)
        slope = (words * x * rates)[rates < cap].sum()
        step = t - excess / slope if slope > 0 else high
        if not low < step < high:  # Newton left the interval that holds the solution
            step = (low + high) / 2 if np.isfinite(low) else 2 * t - 1
        t = step
    return rates


def _copies(cells: pd.DataFrame, cap: int) -> pd.DataFrame:
    """Copies of the documents of each size in one source, largest first, passing on what rounding leaves."""
    cells = cells.sort_values("size", ascending=False)
    some = cells["size"].to_numpy() > 0
    rates = np.ones(len(cells))
    if some.any():
        rates[some] = tilt(cells["size"].to_numpy(float)[some], cells.n.to_numpy(float)[some],
                           cells.target.iloc[0], cap)
    total, rest = [], 0.0
    for size, n, rate in zip(cells["size"].tolist(), cells.n.tolist(), rates.tolist()):
        wanted = n * rate + (rest / size if size else 0)
        total.append(min(max(round(wanted), 0), cap * n))
        rest = (wanted - total[-1]) * size
    return cells.assign(copies=total)[["source", "size", "copies"]]


def mix_documents(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size, target, copies``.

    ``sizes`` has the columns ``doc_id, source, size`` (whole numbers, 0 for no words) and
    is read several times, so pass a stored table. The copies of a source sum up to its
    target but for about half of its smallest document. Among documents of the same source
    and size, those with the smallest hashes of ``doc_id`` are taken once more, so reruns
    agree. Each repeated row is a document of its own. An empty table gives no rows.
    """
    targets = source_targets(sizes, weights, cap)
    marked = sizes.select("doc_id", "source", "size", F.xxhash64("doc_id").alias("hash")) \
        .withColumn("slice", F.pmod(F.shiftright("hash", 40), F.lit(SLICES)))
    sliced = marked.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    cells = sliced.groupBy("source", "size").agg(F.sum("n").alias("n"))
    same = F.col("cells.source").eqNullSafe(F.col("targets.source"))
    copies = cells.alias("cells").join(targets.alias("targets"), same) \
        .select("cells.source", "size", "n", "target").groupBy("source") \
        .applyInPandas(lambda x: _copies(x, cap), "source string, size long, copies long")
    # Number the documents of a cell slice by slice, so that no task has to order a whole cell.
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source", "size")
    slices = sliced.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .withColumn("n", F.sum("n").over(whole))
    decided = slices.alias("a").join(copies.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))
                                     & (F.col("a.size") == F.col("b.size"))) \
        .join(targets.alias("c"), F.col("a.source").eqNullSafe(F.col("c.source"))) \
        .select("a.source", "a.size", "slice", "n", "before", "copies", "source_size", "target")
    nth = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("hash", "doc_id"))
    ranked = marked.withColumn("nth", nth)
    one_more = (F.col("before") + F.col("nth") <= F.col("copies") % F.col("n")).cast("long")
    return ranked.alias("r").join(decided.alias("d"), F.col("r.source").eqNullSafe(F.col("d.source"))
                                  & (F.col("r.size") == F.col("d.size")) & (F.col("r.slice") == F.col("d.slice"))) \
        .select("doc_id", "r.source", "r.size", "source_size", "target",
                (F.expr("copies div n") + one_more).alias("copies"))
