"""Auditing how far the word use of sources differs, language by language.

Each language keeps the terms that enough of its documents have. A first pass over the
texts finds them; they are sorted and compiled into transducers, and a second pass streams
the texts through these to count every kept term by its place in the vocabulary. Places
follow the order of the terms, so they also settle ties.

A transducer has a bounded number of terms. One pass loads a bounded number of them, and a
larger vocabulary takes more passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.terms import LETTERS, find_terms
from orderflow.llm.transducer import Transducer
from orderflow.sources.tables import job_dir

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
#: Terms of a transducer, and transducers that one pass over the texts loads.
MACHINE_TERMS, MACHINES = 100_000, 4
#: Values that the comparison of sources holds at once, and places of its widest block.
CELLS, BLOCK = 4_000_000, 65_536


def _codes(*columns: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
    """The distinct rows of some columns, and the number of each row among them."""
    parts = [c.dictionary_encode() for c in columns]
    code = np.zeros(len(columns[0]), np.int64)
    for part in parts:
        code = code * max(len(part.dictionary), 1) + part.indices.to_numpy()
    _, at, code = np.unique(code, return_index=True, return_inverse=True)
    return [c.take(pa.array(at)) for c in columns], code


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents (``lang, source, text``) of each language each term occurs."""
    for batch in batches:
        for lo, hi, terms, row in find_terms(batch.column(2), LETTERS):
            coded = terms.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            held = np.unique(row * size + coded.indices.to_numpy())
            (langs,), lang = _codes(batch.column(0).slice(lo, hi - lo))
            pairs, n = np.unique(lang[held // size] * size + held % size, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(pairs // size)), coded.dictionary.take(pa.array(pairs % size)).cast(pa.large_string())
                 .cast(pa.string()), pa.array(n)], ["lang", "term", "n"])


def _compile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A transducer for each run of sorted terms, with the first of them."""
    def packed(terms: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(terms[:1], pa.binary()), pa.array([len(terms)], pa.int64()),
             pa.array([pickle.dumps(Transducer.of(terms))], pa.binary())], ["first", "n", "machine"])

    waiting: list[bytes] = []
    for batch in batches:
        waiting += batch.column(0).cast(pa.binary()).to_pylist()
        while len(waiting) >= MACHINE_TERMS:
            yield packed(waiting[:MACHINE_TERMS])
            waiting = waiting[MACHINE_TERMS:]
    if waiting:
        yield packed(waiting)


def _counter(machines: list[tuple[int, bytes]]) -> Callable:
    """Counts the terms that ``machines`` know, by language, source and place in the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [(before, pickle.loads(x).reader()) for before, x in machines]
        for batch in batches:
            for lo, hi, terms, row in find_terms(batch.column(2), LETTERS):
                place = np.full(len(terms), -1, np.int64)
                for before, reader in readers:
                    found = reader.places(terms)
                    place = np.where(found >= 0, found + before, place)
                names, group = _codes(*(batch.column(i).slice(lo, hi - lo) for i in (0, 1)))
                known = np.flatnonzero(place >= 0)
                size = int(place.max(initial=0)) + 1
                pairs, n = np.unique(group[row[known]] * size + place[known], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [*(x.take(pa.array(pairs // size)) for x in names), pa.array(pairs % size), pa.array(n)],
                    ["lang", "source", "place", "n"])

    return count


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, from 1; decimals keep it exact."""
    return (F.expr(f"({UNIT}BD * (cast({n} as decimal(20, 0)) + {SMOOTHING})) "
                   f"div greatest(cast({total} as decimal(28, 0)) + {SMOOTHING} * {terms}, 1)") + 1).cast("long")


def _differences(key: tuple, table: pa.Table) -> pa.Table:
    """Summed differences of each pair of sources over one block of a language's vocabulary.

    A row without a place has a source's share of terms that it doesn't have.
    """
    names = table["source"].combine_chunks().dictionary_encode()
    source, place, share = names.indices.to_numpy(), table["place"], table["share"].to_numpy()
    absent = place.is_null().to_numpy()
    _, column = np.unique(place.drop_null().to_numpy(), return_inverse=True)
    size = len(names.dictionary)
    base = np.zeros(size, np.int64)
    base[source[absent]] = share[absent]
    shares = np.repeat(base[:, None], column.max(initial=-1) + 1, axis=1)
    shares[source[~absent], column] = share[~absent]
    apart = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    a, b = np.divmod(np.arange(size * size), size)
    other = a != b
    return pa.table({"lang": pa.array([key[0].as_py()] * int(other.sum()), pa.string()),
                     "source": names.dictionary.take(pa.array(a[other])),
                     "item": names.dictionary.take(pa.array(b[other])), "value": pa.array(apart[other])})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of each language differs from the others: ``lang, source, part, item, value, rank``.

    A source's share of a term is (count + 5) / (all counts + 5 for each kept term), in billionths.
    Part ``pair`` has every other source of the language, with the differences of their shares
    summed over all kept terms. Part ``term`` has the ``top_terms`` terms whose share is furthest
    above that in the whole language. Ranks go from the greatest value, ties by the item's bytes.
    ``docs`` has ``lang``, ``source`` and ``text``, where null counts as ''; other columns are left
    out. Terms are runs of letters and characters beyond ASCII, kept if at least ``min_docs`` rows
    of the language have them. Repeated rows all count.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "source_divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(docs.mapInArrow(_document_counts, "lang string, term string, n long")
                  .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs), "kept")
    terms = kept.select("term").distinct()
    machines = stored(terms.repartitionByRange(1 + terms.count() // MACHINE_TERMS, "term").sortWithinPartitions("term")
                      .mapInArrow(_compile, "first binary, n long, machine binary"), "machines")

    counted = places = None
    before = 0
    sizes = machines.select("first", "n").orderBy("first").collect()
    for i in range(0, max(len(sizes), 1), MACHINES):
        own = sizes[i:i + MACHINES]
        loaded = {bytes(r.first): r.machine for r in machines.where(F.col("first").isin([r.first for r in own])).collect()}
        count = _counter([(before + sum(r.n for r in own[:k]), loaded[bytes(r.first)]) for k, r in enumerate(own)])
        before += sum(r.n for r in own)
        schema = "lang string, source string, place long, n long"
        part = docs.mapInArrow(count, schema).groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))
        named = kept.select("lang", F.col("term").alias("source"), F.col("term").alias("text")).mapInArrow(count, schema) \
            .select("lang", "place", F.col("source").alias("term"))
        counted = part if counted is None else counted.unionByName(part)
        places = named if places is None else places.unionByName(named)
    places = stored(places, "places")
    counts = stored(counted.join(places, ["lang", "place"]), "counts")

    every = Window.partitionBy("lang")
    groups = docs.select("lang", "source").distinct() \
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .join(places.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left") \
        .na.fill(0, ["total", "terms"]).withColumn("lang_total", F.sum("total").over(every))
    groups = stored(groups.withColumn("sources", F.count(F.lit(1)).over(every)), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))

    in_lang = counts.groupBy("lang", "place").agg(F.sum("n").alias("lang_n"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    above = shares.join(in_lang, ["lang", "place"]) \
        .withColumn("value", F.col("share") - _share("lang_n", "lang_total", "terms")).where("value > 0") \
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    most = groups.agg(F.max("sources")).first()[0] or 1
    width = max(1, min(BLOCK, CELLS // most))
    block = F.expr(f"place div {width}").alias("block")
    blocks = places.select("lang", block).distinct().unionByName(groups.select("lang", F.lit(-1).cast("long").alias("block")).distinct())
    absent = groups.where("sources > 1").select("lang", "source", _share("0", "total", "terms").alias("share")).join(blocks, "lang") \
        .select("lang", "block", "source", F.lit(None).cast("long").alias("place"), "share")
    apart = shares.where("sources > 1").select("lang", block, "source", "place", "share").unionByName(absent) \
        .groupBy("lang", "block").applyInArrow(_differences, "lang string, source string, item string, value long")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return pairs.unionByName(above)


#: The same audit of the table ``documents``, as a DuckDB statement.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (SELECT row_number() OVER () AS nr, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+') AS terms FROM documents),
words AS (SELECT nr, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT nr) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
groups AS (SELECT lang, source, coalesce((SELECT sum(n) FROM counts c WHERE c.lang = d.lang AND c.source = d.source), 0) AS total,
        (SELECT count(*) FROM kept k WHERE k.lang = d.lang) AS v
    FROM (SELECT DISTINCT lang, source FROM docs) d),
shares AS (SELECT g.lang, g.source, k.term, coalesce(n, 0) AS n,
        1 + (1000000000::HUGEINT * (coalesce(n, 0) + 5)) // (total + 5 * v)::HUGEINT AS p
    FROM groups g JOIN kept k ON k.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
whole AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n)::HUGEINT + 5)) //
        (sum(sum(n)) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q
    FROM shares GROUP BY lang, term),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q)::BIGINT AS value
    FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
apart AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM terms UNION ALL SELECT * FROM pairs))
SELECT lang, source, part, item, value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""
