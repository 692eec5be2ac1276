"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and wrote. All but the last return the
columns of the documents table; the last returns token pieces with their places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm import line_rules, mixing, near_duplicates, packing
from orderflow.llm import text as tx
from orderflow.llm.line_index import LineIndex
from orderflow.sources.tables import job_dir, read_table


def _beside_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside one column that holds all others, so that no name can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _restored(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the texts of ``cleaned``; ``n_chars``, if there is one, is counted anew."""
    anew = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        anew["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[anew.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their failing lines. Null and empty texts fail."""
    return _restored(line_rules.clean_documents(_beside_text(docs)).where("kept"), docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the lines that at least five share; the last holder keeps each."""
    index = LineIndex(spark).add(docs.select("doc_id", "text"))
    return _restored(index.clean(_beside_text(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Documents without an id all stay.

    Rows with the id and the text of another are dropped too; rows that share only the id are not.
    """
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    reused = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    left = docs.join(gone, "doc_id", "left_anti")
    return left.join(reused, "doc_id", "left_anti").unionByName(
        left.join(reused, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that each source gives its share of words."""
    path = job_dir(spark, "source_mix")
    key = F.xxhash64("doc_id", "text")
    docs.select(key.alias("doc_id"), "source", tx.count_words(F.col("text")).alias("size")).write.parquet(path)
    copies = mixing.mix_documents(spark.read.parquet(path)).groupBy(F.col("doc_id").alias("key")) \
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")).where("copies > 0")
    # Rows alike in id and text share what all of them take.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    own = F.expr("copies div rows") + (nth <= F.expr("copies % rows")).cast("long")
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(copies, "key") \
        .withColumn("own", own.cast("int")) \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("own")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token piece in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    path = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
