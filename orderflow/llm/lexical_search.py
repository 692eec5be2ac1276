"""Ranking documents by the terms they share with each of a set of items.

The search runs in reverse: not the documents are indexed but the items, which are few.
Their inverted index goes to every task, and the documents stream through it twice: once
to count their terms, once to be scored. Each task keeps a heap of the best documents of
each item, and the heaps are merged at the end. Items are taken in blocks of bounded
size, so neither the index nor the heaps grow with their number.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.terms import LETTERS_AND_DIGITS, find_terms
from orderflow.sources.tables import job_dir

TOP = 10
#: Text of the items that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
#: Scores held at once by a task.
CELLS = 2_000_000
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ItemIndex:
    """An inverted index: the items that hold term ``t`` are ``items[first[t]:first[t + 1]]``."""

    ids: list
    terms: pa.Array
    first: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(texts: list[tuple]) -> ItemIndex:
        """The index of (id, text) rows; the texts under one id are one item."""
        ids = list(dict.fromkeys(x for x, _ in texts))
        number = {x: i for i, x in enumerate(ids)}
        column = pa.array([text for _, text in texts], pa.string())
        found = [(terms, row + lo) for lo, _, terms, row in find_terms(column, LETTERS_AND_DIGITS)]
        coded = pa.chunked_array([x for x, _ in found], pa.large_binary()).combine_chunks().dictionary_encode()
        owner = np.array([number[x] for x, _ in texts], np.int64)[np.concatenate([np.zeros(0, np.int64)] + [r for _, r in found])]
        pairs = np.unique(coded.indices.to_numpy().astype(np.int64) * len(ids) + owner)
        first = np.searchsorted(pairs, np.arange(len(coded.dictionary) + 1) * len(ids))
        return ItemIndex(ids, coded.dictionary, first, pairs % max(len(ids), 1))


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """The number of terms of each document, and which terms of the index it has how often."""
    known = index.terms
    size = max(len(known), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, terms, row in find_terms(batch.column(1), LETTERS_AND_DIGITS):
                at = pc.index_in(terms, value_set=known)
                held = at.is_valid().to_numpy(zero_copy_only=False)
                pairs, n = np.unique(row[held] * size + at.drop_null().to_numpy(), return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(hi - lo + 1) * size).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.bincount(row, minlength=hi - lo)),
                     pa.ListArray.from_arrays(ends, pa.array((pairs % size).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(n))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


def _best(counted: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """The ``top`` documents of each item in each task, as ``item_id, doc_id, score``."""
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weight = np.zeros(len(index.terms), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    first, items, width = index.first, index.items, len(index.ids)
    holders = np.diff(first)

    def score(batch: pa.RecordBatch) -> np.ndarray:
        """A row for each document with its score for each item."""
        terms, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        held = np.diff(batch.column(2).offsets.to_numpy())
        # In Python's integers: the product can exceed 64 bits.
        long = np.array([100 - 90 + 90 * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
        gain = weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(long, held)))
        spread = holders[terms]
        place = np.repeat(first[terms] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
        scores = np.zeros(len(batch) * width, np.int64)
        np.add.at(scores, np.repeat(np.repeat(np.arange(len(batch)) * width, held), spread) + items[place],
                  np.repeat(gain, spread))
        return scores.reshape(-1, width)

    def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(width)]
        enough = np.ones(width, np.int64)  # scores below never enter the heap
        step = max(1, CELLS // width)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                scores = score(part)
                if len(scores) > top:
                    np.maximum(enough, np.partition(scores, -top, axis=0)[-top], out=enough)
                for doc, item in np.argwhere(scores >= enough).tolist():
                    entry = (int(scores[doc, item]), -int(ids[doc]))
                    if len(heaps[item]) < top:
                        heapq.heappush(heaps[item], entry)
                    elif entry > heaps[item][0]:
                        heapq.heapreplace(heaps[item], entry)
                        enough[item] = max(enough[item], heaps[item][0][0])
        rows = [(index.ids[item], None if doc == -NO_ID else -doc, score)
                for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(keep_best, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are left out. A term is a run of letters, digits and characters beyond ASCII. It counts for
    more the fewer documents have it, and the more often a document has it for its length. Only
    documents that share a term with an item are ranked, equal scores by ascending ``doc_id``.
    Null and empty texts have no terms. Rows of ``items`` that repeat an id, null included, are one
    item with the terms of all of them. Rows of ``docs`` that repeat an id are documents of their
    own, and rows without an id come after others with their score.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "lexical_search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        index = ItemIndex.of([tuple(r) for r in own.collect()])
        if len(index.terms):
            count_terms(docs, index).write.parquet(f"{path}/counted/{block}")
            best = best.unionByName(_best(spark.read.parquet(f"{path}/counted/{block}"), index, top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("item_id", "rank", "doc_id", "score")


#: The same ranking of the tables ``documents`` and ``benchmark``, as a DuckDB statement.
RANKED_DOCUMENTS_SQL = """
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
times AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM times, totals GROUP BY term),
wanted AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM benchmark),
scores AS (SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN times USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
    FROM scores WHERE score > 0)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""
