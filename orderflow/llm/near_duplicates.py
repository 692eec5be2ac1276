"""Finding near-duplicate documents with b-bit MinHash.

A document is the set of its word shingles. 200 minima of that set give 40 band keys,
five minima each, that two documents of similarity 0.8 share at least one of in all but
one of ten million cases. Documents that share a key with another get a signature: two
bits of a hash of each of 1,024 further minima. The share of equal pairs of bits in two
signatures, less those equal by chance, estimates the similarity; pairs that may reach
the threshold are confirmed on their full sets.

Documents with equal sets are one node from the start. Of each bucket of nodes that
share a band key, first every node is compared with one other, the hub. Only nodes that
this leaves outside the hub's component are then compared with all of the bucket, so a
large group of near copies costs about one comparison for each copy, yet no link between
components is missed. Where many nodes of a bucket are outside, as with documents made from
one template, comparing all would take the square of their number. Nodes of such a bucket are
first compared with its most typical one, and then only where their rarest shingles allow the
wanted similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm import text as tx
from orderflow.llm.components import connected_components
from orderflow.llm.first_shingles import first_shingles, meetings
from orderflow.sources.tables import job_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_ROWS = 40, 5
SIGNED = 1024
#: Five standard errors of the similarity that 1,024 pairs of bits estimate at 0.8.
MARGIN = 0.075
#: Nodes outside the hub's component that each node of a bucket is compared with at most.
CROWD = 32


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, with A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = tx.text_buffer(column)
    sets = []
    for lo, hi in tx.chunks(offsets, 1 << 18):  # each byte takes some 60 more while words are hashed
        part = tx.LOWER[data[offsets[lo]:offsets[hi]]]
        start, end, first = tx.find_words(part, offsets[lo:hi + 1] - offsets[lo])
        hashes = tx.hash_words(part, start, end)
        runs = tx.hash_runs(hashes, words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                sets.append(np.unique(runs[a:b - words + 1]))
            else:
                sets.append(tx.hash_runs(hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else hashes[:0])
    return sets


def _minima(sets: list[np.ndarray], count: int, seed: int) -> np.ndarray:
    """``count`` rows with the minimum of each set under one permutation."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(x) for x in sets[:-1]])
    seeds = tx.mix(np.arange(seed, seed + 2 * count, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    out = np.empty((count, len(sets)), np.uint64)
    for i in range(count):
        out[i] = np.minimum.reduceat((flat ^ seeds[i]) * (seeds[count + i] | np.uint64(1)), starts)
    return out


def _groups(sets: list[np.ndarray], most: int = 200_000) -> Iterator[tuple[int, int]]:
    """Ranges of sets with at most ``most`` members in all, or one larger set."""
    first, n = 0, 0
    for i, x in enumerate(sets):
        if n and n + len(x) > most:
            yield first, i
            first, n = i, 0
        n += len(x)
    if sets:
        yield first, len(sets)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles``, two hashes of the whole set and band keys of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            for lo, hi in _groups(sets):
                own = [x if len(x) else np.zeros(1, np.uint64) for x in sets[lo:hi]]
                bands = _bands(_minima(own, BANDS * BAND_ROWS, 1))
                flat = np.concatenate(own)
                starts = np.cumsum([0] + [len(x) for x in own[:-1]])
                total = [np.add.reduceat(tx.mix(flat ^ np.uint64(c)), starts).view(np.int64) for c in (1, 2)]

                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([len(x) for x in sets[lo:hi]], pa.int64()),
                     *map(pa.array, total), _lists(bands)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    """A list of 64-bit integers from the bytes of each row."""
    rows = np.ascontiguousarray(rows).view(np.int64)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _bands(minima: np.ndarray) -> np.ndarray:
    """A row of BANDS keys for each set."""
    keys = np.empty((minima.shape[1], BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(minima.shape[1], band + 1, np.uint64)
        for row in minima[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = tx.mix(key * np.uint64(0xD6E8FEB86659FD93) + row)
        keys[:, band] = key
    return keys


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of packed bits for each set: the lowest bits of its hashed minima, then the second lowest.

    The low bits of a minimum itself depend only on those of the shingle, so two unlike
    shingles would agree under all permutations or under none.
    """
    minima = tx.mix(_minima(sets, SIGNED, 1_000_003))
    low, high = (np.packbits((minima >> np.uint64(i) & np.uint64(1)).astype(np.uint8), axis=0).T for i in (0, 1))
    return np.hstack([low, high])


def similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two signatures: a quarter of unlike minima agree in both bits by chance."""
    half = SIGNED // 64

    def differs(i: int) -> Column:
        return F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))

    apart = sum((F.bit_count(differs(i).bitwiseOR(differs(half + i))) for i in range(half)), F.lit(0))
    return 1 - 4 / 3 * apart / SIGNED


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return pairs.join(a, "a").join(b, "b") \
        .where(100 * shared >= percent * (F.size("set_of_a") + F.size("set_of_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if ``percent`` of the union of their shingle sets is shared.
    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept`` marks that
    document. A null, empty or blank text is linked with nothing, and so is a row without
    an id; both are kept. There is one row for each input row; rows that repeat an id
    share its group. ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are left out.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(sketches(docs, words), "sketches")
    full = every.where("n_shingles > 0 and doc_id is not null")
    alike = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = stored(full.join(alike, ["set_a", "set_b"]).where("doc_id = node")
                   .select("node", "bands").dropDuplicates(["node"]), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("key"))
    hubs = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(hubs, "key").select("key", "node", "hub"), "members")
    compared = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(compared, "doc_id"), words), "sets")

    bits = sets.select(F.col("id").alias("node"), "bits")
    near = percent / 100 - MARGIN

    def hub_links(pairs: DataFrame, name: str) -> DataFrame:
        """Links of nodes to the likeliest of their hubs."""
        to_hub = pairs.where("node != hub").select("node", "hub").distinct().join(bits, "node") \
            .join(bits.select(F.col("node").alias("hub"), F.col("bits").alias("hub_bits")), "hub") \
            .withColumn("like", similarity(F.col("bits"), F.col("hub_bits"))).where(F.col("like") >= near)
        best = to_hub.groupBy("node").agg(F.max_by("hub", F.struct("like", -F.col("hub"))).alias("b"))
        return stored(_confirm(best.select(F.col("node").alias("a"), "b"), sets, percent), name)

    links = hub_links(members, "hub_links")
    groups = connected_components(links)

    group = F.coalesce("component", "node")
    hub_groups = groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_group"))
    placed = stored(members.join(groups, "node", "left").join(bits, "node")
                    .join(hub_groups, "hub", "left")
                    .select("key", "node", "bits", group.alias("group"),
                            (group != F.coalesce("hub_group", "hub")).alias("outside")), "placed")
    crowded = stored(placed.where("outside").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD), "crowded")
    outside = placed.where("outside").join(crowded, "key", "left_anti") \
        .select("key", F.col("node").alias("a"), F.col("bits").alias("bits_a"), F.col("group").alias("group_a"))
    # Two nodes outside meet once, from the smaller one.
    across = outside.join(placed, "key").where(
        (F.col("group") != F.col("group_a")) & (~F.col("outside") | (F.col("a") < F.col("node")))
        & (similarity(F.col("bits_a"), F.col("bits")) >= near)) \
        .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
    if not crowded.isEmpty():
        crowd = stored(placed.join(crowded, "key", "left_semi").select("key", "node"), "crowd")
        held = stored(first_shingles(sets.select(F.col("id").alias("node"), "shingles")
                                     .join(crowd.select("node").distinct(), "node", "left_semi"), percent), "first_shingles")
        # The sooner a set comes to a shingle of many, the fewer it has that are its own.
        typical = held.groupBy("key").agg(F.min_by("node", F.col("pos") / F.col("size")).alias("hub"), F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") > CROWD).select("key", "hub")
        links = links.unionByName(hub_links(held.join(typical, "key"), "typical_links"))
        groups = connected_components(links)
        met = meetings(held.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")), percent, CROWD)
        of_a, of_b = (bits.select(F.col("node").alias(x), F.col("bits").alias(f"bits_{x}")) for x in "ab")
        across = across.unionByName(met.join(of_a, "a").join(of_b, "b").where(similarity(F.col("bits_a"), F.col("bits_b")) >= near)
                                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    across = across.distinct()
    links = links.unionByName(stored(_confirm(across, sets, percent), "cross_links"))
    groups = connected_components(links)

    reached = alike.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("to"))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return every.join(reached, ["set_a", "set_b"], "left") \
        .select("doc_id", "n_shingles", F.when(linked, F.col("to")).otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The full shingle set and the signature of each document, as ``id, shingles, bits``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            for lo, hi in _groups(sets):
                ends = np.cumsum([0] + [len(x) for x in sets[lo:hi]]).astype(np.int32)
                values = pa.array(np.concatenate(sets[lo:hi]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(pa.array(ends), values),
                     _lists(_signatures(sets[lo:hi]))], ["id", "shingles", "bits"])

    return docs.select("doc_id", "text").mapInArrow(build, "id long, shingles array<long>, bits array<long>")
