"""Jobs of (spark, tables_dir) that run one corpus operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    divergence, jaccard_join, lexical_search, licenses, line_index, line_rules, mixing, near_duplicates, packing,
    quality_model, repeated_bytes, repeated_phrases, top_vectors,
)
from orderflow.llm import text as tx
from orderflow.sources.tables import job_dir, read_table


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = line_rules.clean_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *line_rules.VERDICT.names)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and known licence sentences of every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that at least five share, as counts and a hash of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = line_index.LineIndex(spark).add(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    docs = read_table(spark, tables_dir, "documents")
    path = job_dir(spark, "source_mix")
    docs.select("doc_id", "source", tx.count_words(F.col("text")).alias("size")).write.parquet(path)
    mixed = mixing.mix_documents(spark.read.parquet(path))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of the label-free classifier for every document."""
    return quality_model.score_quality(read_table(spark, tables_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without 200-byte strings found twice, as counts and a hash of what is left."""
    left = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without 13-word phrases of earlier ones, as counts and a hash of what is left."""
    left = repeated_phrases.remove_repeated_phrases(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, found by an exact join."""
    return jaccard_join.jaccard_groups(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and by which words."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
