"""Connected components of a table of links, by repeated star contraction.

Each pass points every node at the smallest node it knows of, which at least halves
long chains. No pass gathers a node's neighbours: minima are combined before the
shuffle, and a node with very many links is a skewed join that Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import job_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest of all, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else links
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node, component``.

    ``links`` has two integer columns ``a`` and ``b``, in any direction and order; repeated
    links and links of a node to itself change nothing, and links with a null are ignored.
    """
    spark = links.sparkSession
    path = job_dir(spark, "components")
    found = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct()
    last, turn = None, 0
    while True:
        found.write.parquet(f"{path}/{turn}")
        found = spark.read.parquet(f"{path}/{turn}")
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            break
        last, turn = state, turn + 1
        found = _stars(_stars(found, True), False)
    return found.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        found.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
