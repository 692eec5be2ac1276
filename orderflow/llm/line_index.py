"""Removing lines that many documents share, with an index that can also forget documents.

The index keeps, as Parquet tables in a shared folder:

* ``references``: one row for each line key and document that holds it;
* ``counts``: for each key the number of its documents and the largest of their ids;
* ``filters``: for each shard of the key space a cuckoo filter of its common keys.

The tables are exact. The filters let a batch of documents skip the exact lookup
for nearly all of its lines. Adding or deleting documents writes a new version of
the tables and updates each filter in place, so a deletion undoes an addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm import text as tx
from orderflow.llm.cuckoo import CuckooFilter
from orderflow.sources.tables import job_dir

MIN_DOCS = 5
MIN_CHARS = 40
REFERENCES_PER_SHARD = 4_000_000

REFERENCE_SCHEMA = "key binary, doc_id long"
FILTER_SCHEMA = "shard int, filter binary"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Hash of a line without white space at its ends and with A-Z in lower case; None if it is short."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct line keys of each document, as rows of (key, doc_id)."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
                found += own
                owner += [doc] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(owner, pa.int64())],
                                             ["key", "doc_id"])

    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return known.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, REFERENCE_SCHEMA)


def _update_filter(key: tuple, old: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after its keys became common, stayed so or ceased to be."""
    added = common.key[common.is_common & ~common.was_common].tolist()
    gone = common.key[~common.is_common & common.was_common].tolist()
    held = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else None
    if held is None or not held.has_room(len(added)):
        held = CuckooFilter.for_keys(2 * int(common.is_common.sum()))
        added, gone = common.key[common.is_common].tolist(), []
    held.discard(gone)
    held.add(added)
    return pd.DataFrame({"shard": [key[0]], "filter": [held.to_bytes()]})


def _test_filter(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    if not len(asked) or not len(held):
        return pd.DataFrame({"key": []})
    keys = asked.key.tolist()
    found = CuckooFilter.from_bytes(held["filter"].iloc[0]).contains(keys)
    return pd.DataFrame({"key": [k for k, x in zip(keys, found) if x]})


@dataclass(frozen=True)
class LineIndex:
    """One version of the index; :meth:`add` and :meth:`delete` return the next one.

    ``min_docs`` documents make a line common, and ``min_chars`` is the length from
    which lines count. Document ids are integers and identify a document: add an id
    once, and delete it before adding a new text for it. Rows that repeat an id within
    one call count as one document; rows with a null id or text have no lines to count.
    """

    spark: SparkSession
    path: str | None = None
    shards: int = 0
    min_docs: int = MIN_DOCS
    min_chars: int = MIN_CHARS

    def table(self, name: str, schema: str) -> DataFrame:
        if self.path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def _references(self) -> DataFrame:
        return self.table("references", REFERENCE_SCHEMA)

    def _counts(self) -> DataFrame:
        return self.table("counts", "key binary, n_docs long, last_doc long")

    def _shard(self, shards: int):
        return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")

    def _next(self, path: str, changed: DataFrame, shards: int) -> "LineIndex":
        """Write the filters that follow from the counts at ``path``; ``changed``: keys counted anew."""
        version = LineIndex(self.spark, path, shards, self.min_docs, self.min_chars)
        was = self._counts().where(F.col("n_docs") >= self.min_docs).select("key", F.lit(True).alias("was"))
        now = version._counts().where(F.col("n_docs") >= self.min_docs).select("key", F.lit(True).alias("now"))
        common = now.join(was, "key", "full").select(
            self._shard(shards), "key", F.coalesce("now", F.lit(False)).alias("is_common"),
            F.coalesce("was", F.lit(False)).alias("was_common"))
        old = self.table("filters", FILTER_SCHEMA) if shards == self.shards else \
            self.spark.createDataFrame([], FILTER_SCHEMA)
        old.groupBy("shard").cogroup(common.groupBy("shard")).applyInPandas(_update_filter, FILTER_SCHEMA) \
            .write.parquet(f"{path}/filters")
        return version

    def add(self, docs: DataFrame, path: str | None = None) -> "LineIndex":
        """The index with the documents of ``docs`` (``doc_id``, ``text``) added."""
        path = path or job_dir(self.spark, "line_index")
        new = line_references(docs, self.min_chars)
        self._references().unionByName(new).write.parquet(f"{path}/references")
        fresh = new if self.path else self.spark.read.parquet(f"{path}/references")
        counted = fresh.groupBy("key", "doc_id").agg(F.lit(1)).groupBy("key").agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if self.path:
            counted = counted.unionByName(self._counts()).groupBy("key").agg(
                F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        counted.write.parquet(f"{path}/counts")
        shards = self.shards or 1 + self.spark.read.parquet(f"{path}/references").count() // REFERENCES_PER_SHARD
        return self._next(path, counted, max(shards, 12))

    def delete(self, doc_ids: DataFrame, path: str | None = None) -> "LineIndex":
        """The index without the documents in the column ``doc_id`` of ``doc_ids``."""
        path = path or job_dir(self.spark, "line_index")
        gone = doc_ids.select(F.col("doc_id").cast("long")).distinct()
        self._references().join(gone, "doc_id", "left_anti").write.parquet(f"{path}/references")
        touched = self._references().join(gone, "doc_id", "left_semi").select("key").distinct()
        left = self.spark.read.parquet(f"{path}/references").join(touched, "key", "left_semi")
        counted = left.groupBy("key", "doc_id").agg(F.lit(1)).groupBy("key").agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self._counts().join(touched, "key", "left_anti").unionByName(counted).write.parquet(f"{path}/counts")
        return self._next(path, counted, self.shards)

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """For each document the keys of its common lines that a document with a larger id keeps."""
        own = line_references(docs, self.min_chars)
        asked = own.groupBy("key").agg(F.lit(1)).select(self._shard(self.shards), "key")
        maybe = asked.groupBy("shard").cogroup(self.table("filters", FILTER_SCHEMA).groupBy("shard")) \
            .applyInPandas(_test_filter, "key binary")
        common = self._counts().where(F.col("n_docs") >= self.min_docs).join(maybe, "key", "left_semi")
        return own.join(common, "key").where(F.col("doc_id") < F.col("last_doc")) \
            .groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with common lines cut from ``text``, except in the largest ``doc_id`` that holds them.

        Added columns: ``n_lines`` (before cutting; one for a null or empty text) and
        ``n_dropped``. They replace columns of the same names; all other columns and
        rows stay, and a null text stays null.
        """
        added = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        schema = tx.with_columns(docs.schema, added)
        names = [f.name for f in schema if f.name not in added.names]
        own = docs.select(F.struct(*[f"`{n}`" for n in names]).alias("row"),
                          F.col("doc_id").cast("long").alias("id"))
        drops = self.repeated_lines(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "id")
        min_chars, at = self.min_chars, names.index("text")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column(0)
                texts = rows.field(at)
                kept, lines, dropped = [], [], []
                for text, drop in zip(texts.cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                    parts = (text or b"").split(b"\n")
                    left = parts
                    if drop:
                        drop = set(drop)
                        left = [x for x in parts if line_key(x, min_chars) not in drop]
                    kept.append(None if text is None else b"\n".join(left))
                    lines.append(len(parts))
                    dropped.append(len(parts) - len(left))
                columns = [rows.field(i) for i in range(len(names))]
                columns[at] = pa.array(kept, pa.binary()).cast(texts.type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()),
                                                  pa.array(dropped, pa.int64())], [*names, *added.names])

        return own.join(drops, "id", "left").select("row", "drop").mapInArrow(cut, schema)
