"""An exact similarity join of documents on their word shingles.

Documents meet in tiles. A tile belongs to one shingle and holds the documents that have it
among their first ones in a common order, rare shingles before frequent ones. Two sets of
the wanted similarity always share a first shingle, so they meet, while a passage that very
many documents quote is last in the order and brings none of them together.

Within a tile, only pairs meet whose sizes and places of the shingle allow the similarity.
Each document has a bitmap of its hashed shingles, sent only for documents that met. Counting
the bits that only one of two bitmaps has bounds their overlap from above, and only pairs
that pass are settled by intersecting the sorted sets.

Only groups are wanted, not pairs. So documents with equal sets are one node from the start,
each node is first compared with the most typical one of its tiles, and then only nodes of
different groups meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import text as tx
from orderflow.llm.components import connected_components
from orderflow.llm.first_shingles import COUNTS, Order, counted, meetings, most_frequent
from orderflow.llm.near_duplicates import shingle_sets
from orderflow.sources.tables import job_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: A bitmap has at least this many bits for each shingle, and its length is a power of two.
BITS_EACH = 4
#: Documents of a tile above which it is split by set size.
TILE = 64
#: Shingles that tiles have are marked in so many numbers of 64 bits. It decides how many rows are shuffled in vain, not what is found.
MARKS = 1 << 18


def _node(x: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int((tx.mix(x).sum(dtype=np.uint64) ^ np.uint64(len(x))).view(np.int64))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few texts at a time, as the sets of a whole batch take much memory. The last column has the texts."""
    for batch in batches:
        _, offsets = tx.text_buffer(batch.column(batch.num_columns - 1))
        for lo, hi in tx.chunks(offsets):
            yield batch.slice(lo, hi - lo)


def _profile(words: int):
    """Size and number of each document's set."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = shingle_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_node(x) if len(x) else None for x in sets], pa.int64())], ["doc_id", "n_shingles", "node"])

    return profile


def _counts(words: int):
    """How many documents have each shingle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from counted(np.concatenate(sets) for batch in _parts(batches) if (sets := shingle_sets(batch.column(0), words)))

    return count


def _signature(words: int, percent: int, frequent: np.ndarray):
    """Bitmap and first shingles of each set. ``frequent`` has what is known of the frequent shingles, rarest first."""
    order = Order(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [x for x in shingle_sets(batch.column(1), words) if len(x)]
            bits, keys = [_bitmap(x).tobytes() for x in sets], [order.first(x, percent) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["node", "size", "bits", "keys"])

    return sign


def _bitmap(x: np.ndarray) -> np.ndarray:
    """The bitmap of a set. Sets of similar size have bitmaps of one length, or one twice as long."""
    marks = np.zeros(max(64, 1 << (BITS_EACH * len(x) - 1).bit_length()), np.uint8)
    marks[(x & np.uint64(len(marks) - 1)).astype(np.int64)] = 1
    return np.packbits(marks).view(np.uint64)


class Bitmaps:
    """The bitmaps of a column, those of each length together."""

    def __init__(self, column: pa.Array):
        data, offsets = tx.text_buffer(column)
        data, offsets = data.view(np.uint64), offsets // 8
        self.words = np.diff(offsets)
        self._at, self._rows = np.zeros(len(self.words), np.int64), {}
        for words in np.unique(self.words).tolist():
            which = np.flatnonzero(self.words == words)
            self._at[which] = np.arange(len(which))
            self._rows[words] = data[offsets[which][:, None] + np.arange(words)]

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The bitmaps of some rows, which all have the same length."""
        return self._rows[int(self.words[rows[0]])][self._at[rows]]


def _similarity_bound(size_a: np.ndarray, a: np.ndarray, size_b: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The greatest similarity in percent that the bitmaps ``a`` and ``b`` of two sets allow."""
    words = min(a.shape[-1], b.shape[-1])
    while max(a.shape[-1], b.shape[-1]) > words:  # the longer ones are folded to the length of the others
        a, b = (x if x.shape[-1] == words else x[..., :x.shape[-1] // 2] | x[..., x.shape[-1] // 2:] for x in (a, b))
    both = np.bitwise_count(a & b).sum(axis=-1, dtype=np.int64)
    only_a, only_b = (np.bitwise_count(x).sum(axis=-1, dtype=np.int64) - both for x in (a, b))
    overlap = np.minimum(size_a - only_a, size_b - only_b)
    return 100 * overlap / (size_a + size_b - overlap)


def _by_length(*lengths: np.ndarray) -> list[np.ndarray]:
    """Rows of equal lengths together."""
    if not len(lengths[0]):
        return []
    _, which = np.unique(np.stack(lengths), axis=1, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(which.ravel()[order])) + 1)


def jaccard_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """The group of similar documents of every row: ``doc_id, n_shingles, component_id``.

    Documents are linked if ``percent`` of the union of their sets of ``words``-word shingles is
    shared, with A-Z in lower case; a text of fewer words is one shingle. ``component_id`` is the
    smallest ``doc_id`` reachable by links, itself included. A null, empty or blank text is linked
    with nothing, and so is a row without an id. Rows that repeat an id each have their own
    group. ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are left out.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "jaccard_join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(docs.mapInArrow(_profile(words), "doc_id long, n_shingles long, node long"), "every")
    frequent = most_frequent(docs.select("text").mapInArrow(_counts(words), COUNTS))

    with_id = docs.where("doc_id is not null")
    nodes = stored(with_id.mapInArrow(_signature(words, percent, frequent), "node long, size long, bits binary, keys array<long>")
                   .dropDuplicates(["node"]), "nodes")
    spread = nodes.select("node", "size", F.posexplode("keys").alias("pos", "key"))
    # The sooner a document comes to a shingle of many, the fewer it has that are its own: the hub is the most typical one.
    typical = F.expr("1000 * pos div size")
    tiles = stored(spread.groupBy("key").agg(F.min_by("node", typical).alias("hub"), F.count(F.lit(1)).alias("n"),
                                             F.bit_xor("node").alias("members"), F.min("pos").alias("at")).where("n > 1")
        .groupBy("n", "members")  # the first of the tiles with the same documents
        .agg(F.min_by("key", "at").alias("key"), F.min_by("hub", "at").alias("hub")).select("key", "hub"), "tiles")
    members = stored(_marked(spread, tiles).join(tiles, "key"), "members")

    signed = nodes.select("node", "size", "bits")
    owners = every.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are links. Only the texts in question are read again."""
        pairs = stored(pairs, f"{name}_asked")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # Stored, so that Spark knows its size and need not shuffle the texts for a short list.
        asked = stored(owners.join(ends, "node"), f"{name}_nodes")
        sets = stored(_sets(docs.join(asked.select("doc_id"), "doc_id", "left_semi"), words)
                      .join(asked, "node", "left_semi").dropDuplicates(["node"]), f"{name}_sets")
        a, b = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        # Merge joins: small as they are when compressed, whole sets are no table to broadcast.
        return stored(pairs.join(a.hint("merge"), "a").join(b.hint("merge"), "b").select("a", "b", "of_a", "of_b")
                      .mapInArrow(_intersect(percent), "a long, b long"), name)

    # Each document with the likeliest of the hubs that its tiles have.
    a, b = (signed.select(*[F.col(x).alias(y) for x, y in zip(signed.columns, (c, f"size_{c}", f"bits_{c}"))]) for c in "ab")

    def bounded(pairs: DataFrame) -> DataFrame:
        return pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "bits_a", "size_b", "bits_b") \
            .mapInArrow(_bounded(percent), "a long, b long, bound double")

    near = bounded(members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    links = confirmed(near.groupBy("a").agg(F.max_by("b", F.struct("bound", "b")).alias("b")), "hub_links")

    # Then the likeliest pair of each two groups that can still be linked, and at last all pairs of groups that are still apart.
    groups = connected_components(links)
    grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    met = stored(bounded(meetings(grouped, percent, TILE)), "met")

    def apart(groups: DataFrame) -> DataFrame:
        """The pairs that met and belong to different groups."""
        of = [groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"]
        placed = met.join(of[0], "a", "left").join(of[1], "b", "left")
        return placed.select("a", "b", "bound", F.coalesce("of_a", "a").alias("group_a"), F.coalesce("of_b", "b").alias("group_b")) \
            .where("group_a != group_b")

    likeliest = stored(apart(groups).groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b"))
                       .agg(F.max_by(F.struct("a", "b"), F.struct("bound", "a", "b")).alias("p")).select("p.*"), "likeliest")
    links = links.unionByName(confirmed(likeliest, "group_links"))
    rest = apart(connected_components(links)).select("a", "b").join(likeliest, ["a", "b"], "left_anti")
    links = links.unionByName(confirmed(rest, "other_links"))

    reached = owners.join(connected_components(links), "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("group"))
    first = reached.groupBy("group").agg(F.min("doc_id").alias("first"))
    ids = reached.join(first, "group").select("node", "first")
    return every.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")) \
        .join(ids, "node", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def _marked(spread: DataFrame, tiles: DataFrame) -> DataFrame:
    """The rows of ``spread`` whose key ``tiles`` may have. Most shingles are found in one document, and these need not be shuffled again."""
    number, bit = F.col("key").bitwiseAND(F.lit(MARKS - 1)), F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int))")
    marks = tiles.groupBy(number.alias("number")).agg(F.bit_or(bit).alias("marks"))
    return spread.join(F.broadcast(marks), (number == F.col("number")) & (F.col("marks").bitwiseAND(bit) != 0), "left_semi")


def _bounded(percent: int):
    """The pairs that can be similar enough, with the greatest similarity that their bitmaps allow."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(i).to_numpy() for i in (2, 4))
            a, b = (Bitmaps(batch.column(i)) for i in (3, 5))
            like = np.zeros(len(batch))
            for rows in _by_length(a.words, b.words):
                like[rows] = _similarity_bound(size_a[rows], a.of(rows), size_b[rows], b.of(rows))
            kept = np.flatnonzero(like >= percent - 1e-9)
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(kept)) for i in (0, 1)), pa.array(like[kept])],
                                             ["a", "b", "bound"])

    return bound


def _intersect(percent: int):
    """The pairs whose sorted sets are similar enough."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, ends_a), (b, ends_b) = ((batch.column(i).flatten().to_numpy(), batch.column(i).offsets.to_numpy()) for i in (2, 3))
            ends_a, ends_b = ends_a - ends_a[0], ends_b - ends_b[0]
            similar = []
            for i in range(len(batch)):
                x, y = a[ends_a[i]:ends_a[i + 1]].view(np.uint64), b[ends_b[i]:ends_b[i + 1]].view(np.uint64)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            kept = pa.array(np.flatnonzero(similar))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(kept) for i in (0, 1)], ["a", "b"])

    return intersect


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The number and the sorted shingles of each document's set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [x for x in shingle_sets(batch.column(0), words) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(x) for x in sets], pa.int64()),
                 pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.select("text").mapInArrow(build, "node long, shingles array<long>")
