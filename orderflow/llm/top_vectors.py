"""Exact search for the vectors with the highest inner products, in three phases.

Vectors are cut into slices, and each slice of a block of candidates ranks them by its
part of the score. First, each query looks at one block only and scores the best few of
every such list in full: the k-th best of these scores is one that k candidates are known
to reach. Second, this safe cutoff goes to every block. Candidates too short to reach it in
any direction are passed over. Of the others, one can only reach it if one of its m parts is
at least an m-th of it, so each list gives just the entries from there on. Third, those
entries' scores are resolved in full and the best k kept.

A task meets a block of queries with many blocks of candidates in turn. It keeps the best k
so far and raises the cutoff with them, so it sends k rows for each query, however many
candidates it saw.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm import text as tx

SLICES = 2
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
# Queries and candidates multiplied at once: their scores should fit the processor's cache.
TILE = (256, 1024)
# Blocks of candidates that a task holds at most, and tasks for each core if there are blocks enough.
BLOCKS_HELD = 16
TASKS_PER_CORE = 4

PACKED = "block long, ids binary, searches binary, cutoffs binary, vectors binary, kind string"
PAIRS = "query_id long, search long, vec_id long, score long"


def _pack(rows: pa.Table) -> pa.Table:
    """One row with a whole block, its numbers in the smallest type that holds them."""
    rows = rows.combine_chunks()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    most = np.abs(vectors).max(initial=0)
    kind = next((k for k in ("int8", "int16", "int32") if most <= np.iinfo(k).max), "float64")
    ids = rows["vec_id"].to_numpy()
    return pa.table({
        "block": rows["block"][:1], "ids": [ids.tobytes()], "searches": [rows["search"].to_numpy().tobytes()],
        "cutoffs": [np.full(len(ids), -np.inf).tobytes()], "vectors": [vectors.astype(kind).tobytes()], "kind": [kind]})


def _unpack(batch: pa.RecordBatch, row: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a packed block."""
    ids, vectors, kind = (batch[f"{prefix}{c}"][row] for c in ("ids", "vectors", "kind"))
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(vectors.as_buffer(), kind.as_py()).reshape(len(ids), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))


def within_reach(queries: np.ndarray, cutoffs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Positions of the vectors long enough to reach the cutoff of some query.

    A product is at most that of both lengths; a little is allowed for rounding.
    """
    lengths, others = _lengths(queries), _lengths(vectors)
    return np.flatnonzero(others * (1 + 1e-9) >= np.min(np.maximum(cutoffs, 0) / np.maximum(lengths, 1e-300), initial=np.inf))


def _comparable(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats of a size that holds every sum of their products exactly."""
    most = _lengths(queries).max(initial=0) * _lengths(vectors).max(initial=0)
    kind = np.float32 if most < 2 ** 24 else np.float64
    return queries.astype(kind), vectors.astype(kind)


def _parts(queries: np.ndarray, vectors: np.ndarray, slices: int, space: np.ndarray | None = None) -> np.ndarray:
    """The part of every score that each slice gives; ``space`` is memory to use again."""
    cuts = np.linspace(0, vectors.shape[1], slices + 1).astype(int)
    shape = (slices, len(queries), len(vectors))
    parts = np.empty(shape, vectors.dtype) if space is None else space[:np.prod(shape)].reshape(shape)
    for part, a, b in zip(parts, cuts, cuts[1:]):
        np.matmul(queries[:, a:b], vectors[:, a:b].T, out=part)
    return parts


def _safe_cutoffs(k: int, slices: int) -> Callable:
    """A function that gives each query of a block the k-th best score among the leaders of one block of candidates."""

    def cutoffs(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        found = np.full(len(ids), -np.inf)
        most = min(k + 1, len(others))  # one more, as the query itself may be among them
        queries, vectors = _comparable(queries, vectors)
        for a in range(0, len(ids), TILE[0]):
            parts = _parts(queries[a:a + TILE[0]], vectors, slices)
            leaders = np.sort(np.concatenate(np.argpartition(parts, -most, axis=2)[:, :, -most:], axis=1), axis=1)
            totals = np.take_along_axis(parts, leaders[None], axis=2).sum(0, dtype=float)
            totals[others[leaders] == ids[a:a + TILE[0], None]] = -np.inf
            totals[:, 1:][leaders[:, 1:] == leaders[:, :-1]] = -np.inf
            if totals.shape[1] >= k:
                found[a:a + TILE[0]] = np.partition(totals, -k, axis=1)[:, -k]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [batch["cutoffs"][row].as_py() if batch["other_ids"][row].as_py() is None
                     else cutoffs(*_unpack(batch, row), *_unpack(batch, row, "other_")).tobytes() for row in range(len(batch))]
            columns = {c: batch[c] for c in ("block", "ids", "searches", "cutoffs", "vectors", "kind")}
            yield pa.RecordBatch.from_pydict(columns | {"cutoffs": pa.array(known, pa.binary())})

    return run


class _Best:
    """The best k candidates so far for each query of a block."""

    def __init__(self, k: int, batch: pa.RecordBatch, row: int) -> None:
        self.k = k
        self.ids, self.queries = _unpack(batch, row)
        self.searches = np.frombuffer(batch["searches"][row].as_buffer(), np.int64)
        self.cutoffs = np.frombuffer(batch["cutoffs"][row].as_buffer(), float).copy()
        self.last = np.full(len(self.ids), np.iinfo(np.int64).max)  # the greatest id that may still come in at the cutoff
        self.found = {}  # for each tile of queries: their positions, candidates and scores

    def meet(self, others: np.ndarray, vectors: np.ndarray, slices: int) -> None:
        near = within_reach(self.queries, self.cutoffs, vectors)
        others, vectors = others[near], vectors[near]
        queries, vectors = _comparable(self.queries, vectors)
        space = np.empty(slices * TILE[0] * TILE[1], vectors.dtype)
        for a in range(0, len(queries), TILE[0]):
            for b in range(0, len(others), TILE[1]):
                self._add(a, _parts(queries[a:a + TILE[0]], vectors[b:b + TILE[1]], slices, space), others[b:b + TILE[1]])

    def _add(self, start: int, parts: np.ndarray, others: np.ndarray) -> None:
        cutoffs = self.cutoffs[start:start + parts.shape[1]]
        # Rounding must not lift a share above its true value.
        least = np.nextafter((cutoffs / len(parts)).astype(parts.dtype), parts.dtype.type(-np.inf))
        high = parts.max(0) >= least[:, None]
        at = np.flatnonzero(high)
        scores = sum(part.ravel().take(at) for part in parts)
        reach = scores >= cutoffs[at // len(others)].astype(parts.dtype)
        at, scores = at[reach], scores[reach].astype(float)
        query, other = at // len(others) + start, others[at % len(others)]
        new = ((scores > self.cutoffs[query]) | (other <= self.last[query])) & (other != self.ids[query])
        if not new.any():
            return
        query, other, scores = query[new], other[new], scores[new]
        if start in self.found:
            query, other, scores = (np.concatenate(x) for x in zip(self.found[start], (query, other, scores)))
        order = np.lexsort((other, -scores, query))
        query, other, scores = query[order], other[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.cutoffs[query[full]], self.last[query[full]] = scores[full], other[full]
        self.found[start] = [x[rank < self.k] for x in (query, other, scores)]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for query, other, scores in self.found.values():
            yield pa.RecordBatch.from_pydict({"query_id": self.ids[query], "search": self.searches[query], "vec_id": other,
                                              "score": scores.astype(np.int64)})


def _search(k: int, slices: int) -> Callable:
    """A function over pairs of blocks that gives the best k of each query for every run of pairs with its block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for row in range(len(batch)):
                if best is None or batch["block"][row].as_py() != block:
                    if best is not None:
                        yield from best.rows()
                    block, best = batch["block"][row].as_py(), _Best(k, batch, row)
                best.meet(*_unpack(batch, row, "other_"), slices)
        if best is not None:
            yield from best.rows()

    return search


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, slices: int = SLICES) -> DataFrame:
    """The k best candidates of each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` (integer) and ``vector`` (array of whole numbers as double,
    all of one length); a query never finds rows with its own id. Ranks start at 1, and ties
    go to the smaller ``vec_id``. A query with fewer candidates gets them all, and one
    without any gets no row. Queries alike in id and vector are one search; each further
    vector under an id is a search of its own, with its own ranks. Every row of ``vectors``
    is a candidate. Rows with a null id or vector take no part. Scores are exact up to 2^53.
    ``vectors`` is read more than once, so pass a stored table or a cheap projection of one.
    """
    known = "vec_id is not null and vector is not null"
    vectors, queries = (tx.only(x, "vec_id", "vector").where(known).withColumn("vec_id", F.col("vec_id").cast("long"))
                        for x in (vectors, queries))
    blocks = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups = min(blocks, max(TASKS_PER_CORE * cores, -(-blocks // BLOCKS_HELD)))

    def packed(df: DataFrame, n: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).alias("block")
        return df.select(place, "vec_id", F.xxhash64("vector").alias("search"), "vector").groupBy("block") \
            .applyInArrow(_pack, PACKED)

    candidates = packed(vectors, blocks).select(
        F.col("block").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ("ids", "vectors", "kind")])
    asked = packed(queries.dropDuplicates(["vec_id", "vector"]), query_blocks)
    asked = asked.join(candidates, F.pmod("block", F.lit(blocks)) == F.col("other"), "left") \
        .mapInArrow(_safe_cutoffs(k, slices), PACKED)
    pairs = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "group") \
        .join(candidates.withColumn("group", F.pmod("other", F.lit(groups)).cast("int")).repartition(groups, "group"), "group")
    order = Window.partitionBy("query_id", "search").orderBy(F.desc("score"), "vec_id")
    return pairs.drop("group", "other").mapInArrow(_search(k, slices), PAIRS) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
