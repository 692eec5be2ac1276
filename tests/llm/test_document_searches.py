"""The exact similarity join, ranked search and the audit of sources. All texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import brute_force as bf
from brute_force import sentence
from comparing import assert_same_rows
from orderflow.llm import jaccard_join, jobs
from orderflow.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from orderflow.llm.first_shingles import first_shingles, meetings
from orderflow.llm.jaccard_join import jaccard_groups
from orderflow.llm.lexical_search import RANKED_DOCUMENTS_SQL, rank_documents
from orderflow.llm.transducer import Transducer


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_join_of_odd_texts(corpus, corpus_rows):
    assert rows(jaccard_groups(corpus)) == Counter(bf.groups(corpus_rows, 5))


@pytest.mark.parametrize("tile", [4096, 7])
def test_join_on_templates_chains_and_large_groups(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)  # a small one cuts each tile into many parts
    rng = random.Random(4)
    template, docs = sentence(rng, 90).split(), []

    def changed(words: list[str], places: int) -> list[str]:
        words = words.copy()
        for _ in range(places):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
        return words

    for i in range(250):  # near copies of one text, some just too far from each other
        docs.append((i, " ".join(changed(template, rng.randrange(1, 5)))))
    for i in range(300, 340):  # neighbours are alike, the ends are not
        template = changed(template, 1)
        docs.append((i, " ".join(template)))
    for i in range(400, 520, 2):  # four shingles and the same with a fifth: similarity is exactly the limit
        words = [f"w{i}x{k}" for k in range(9)]
        docs += [(i, " ".join(words[:8])), (i + 1, " ".join(words))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows(jaccard_groups(df)) == Counter(bf.groups(docs, 5))


@pytest.mark.parametrize("task, columns", [
    (jaccard_join._profile(5), ["doc_id", "text"]), (jaccard_join._counts(5), ["text"]),
    (jaccard_join._signature(5, 80, np.zeros(0, np.uint64)), ["doc_id", "text"])])
def test_a_task_never_holds_the_sets_of_a_whole_batch(task, columns):
    words = np.random.default_rng(1).integers(0, 10**6, (8000, 300)).tolist()
    batch = pa.table({"doc_id": range(8000), "text": [" ".join(map(str, x)) for x in words]}).combine_chunks().to_batches()[0]
    tracemalloc.start()
    try:
        assert sum(len(x) for x in task(iter([batch.select(columns)]))) > 0
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


def test_shingles_of_one_document_are_left_out_before_they_are_shuffled(spark):
    keys = np.random.default_rng(2).integers(-2**63, 2**63, 5000).tolist()
    spread, tiles = (spark.createDataFrame([(x,) for x in own], "key long") for own in (keys, keys[:500]))
    left = {x.key for x in jaccard_join._marked(spread, tiles).collect()}
    assert set(keys[:500]) <= left and len(left) < 520


def test_shingles_rare_in_each_partition_are_known_as_frequent(spark):
    sets = [(i, [*range(10), *range(1000 * (i + 1), 1000 * (i + 1) + 90)]) for i in range(12)]
    parts = spark.createDataFrame(spark.sparkContext.parallelize(sets, 12), "node long, shingles array<long>")
    held = first_shingles(parts, 80)
    assert held.count() == 12 * 21 and held.where("key < 10").isEmpty()


@pytest.mark.parametrize("tile", [1000, 7])
def test_documents_of_one_template_meet_only_if_they_can_be_similar(spark, tile):
    rng = random.Random(6)
    sets = []
    for i in range(240):  # 100 shingles of a template, of which some are changed
        own = set(range(100)) - set(rng.sample(range(100), rng.choice([4, 14, 18, 22])))
        sets.append((i, sorted(own | {1000 * (i + 1) + k for k in range(100 + rng.randrange(5) - len(own))})))
    held = first_shingles(spark.createDataFrame(sets, "node long, shingles array<long>"), 80)
    met = Counter((min(r), max(r)) for r in meetings(held.withColumn("group", held.node), 80, tile).collect())
    shared = {(a, b): len(set(x) & set(y)) / len(set(x) | set(y)) for a, x in sets for b, y in sets if a < b}
    assert {pair for pair, like in shared.items() if like >= 0.8} <= set(met)
    assert not [pair for pair in met if shared[pair] < 0.6] and max(met.values()) == 1


def test_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    for size in (1, 4, 40, 900, 6000):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.concatenate([a[size // 10:], rng.integers(0, 2**63, size // 5).astype(np.uint64)])
        shared = len(np.intersect1d(a, b))
        bound = jaccard_join._similarity_bound(np.array([size]), jaccard_join._bitmap(a)[None], np.array([len(b)]), jaccard_join._bitmap(b)[None])
        assert bound[0] >= 100 * shared / (size + len(b) - shared) - 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranking_and_audit_match_their_statements(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    tables = ("documents", "benchmark")
    assert_same_rows(jobs.ranked_documents(spark, tables_dir), RANKED_DOCUMENTS_SQL, tables_dir, tables)
    assert_same_rows(jobs.source_divergence(spark, tables_dir), SOURCE_DIVERGENCE_SQL, tables_dir, tables)


def test_ranking_ties_repeated_items_and_clashing_columns(spark):
    docs = spark.createDataFrame(
        [(9, "red Fox", 1), (3, "RED fox", 1), (4, "blue fox", 1), (None, "red fox", 1), (5, None, 1), (6, " . ", 1)],
        "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, "red", 0), (1, "blue red", 0), (None, "fox", 0), (2, None, 0), (3, "green", 0)],
                                  "item_id long, text string, rank int")
    found = rank_documents(docs, items, top=3).collect()
    by_item = {k: [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.item_id == k] for k in (1, None, 2, 3)}
    assert by_item == {1: [4, 3, 9], None: [3, 4, 9], 2: [], 3: []}
    assert rank_documents(docs, items.limit(0)).isEmpty()
    assert rank_documents(docs.limit(0), items).isEmpty()


def test_ranking_in_several_blocks_of_items(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, sentence(rng, 30)) for i in range(100)], "doc_id long, text string")
    items = spark.createDataFrame([(i, sentence(rng, 10)) for i in range(20)], "item_id long, text string")
    want = rows(rank_documents(docs, items))
    monkeypatch.setattr("orderflow.llm.lexical_search.BLOCK_BYTES", 500)
    monkeypatch.setattr("orderflow.llm.lexical_search.CELLS", 100)
    assert rows(rank_documents(docs, items)) == want


def test_transducer_numbers_terms_in_order():
    terms = sorted({w.encode() for w in "a ab abc b bé bz été étés tap taps top tops zoé 日本 日本語".split()})
    machine = Transducer.of(terms)
    asked = [*terms, b"", b"ta", b"tapsx", b"x", "日".encode()]
    places = machine.reader().places(pa.array(asked, pa.large_binary()))
    assert places.tolist() == [*range(len(terms)), -1, -1, -1, -1, -1]
    # "tap", "taps", "top" and "tops" share their endings.
    assert len(Transducer.of([b"tap", b"taps", b"top", b"tops"]).accepts) == 5
    assert Transducer.of([]).reader().places(pa.array([b"a"], pa.large_binary())).tolist() == [-1]


def test_audit_with_small_transducers_and_blocks(spark, data_root, monkeypatch):
    tables_dir = os.path.join(data_root, "odd")
    for name, value in (("MACHINE_TERMS", 40), ("MACHINES", 2), ("BLOCK", 30)):
        monkeypatch.setattr(f"orderflow.llm.divergence.{name}", value)
    assert_same_rows(jobs.source_divergence(spark, tables_dir), SOURCE_DIVERGENCE_SQL, tables_dir, ("documents",))


def test_audit_of_languages_without_kept_terms(spark):
    docs = spark.createDataFrame([("x", "b", "one two"), ("x", "a", None), ("x", None, "one"), (None, "a", "")],
                                 "lang string, source string, text string")
    assert rows(source_divergence(docs)) == Counter({
        ("x", "", "pair", "a", 0, 1): 1, ("x", "", "pair", "b", 0, 2): 1, ("x", "a", "pair", "", 0, 1): 1,
        ("x", "a", "pair", "b", 0, 2): 1, ("x", "b", "pair", "", 0, 1): 1, ("x", "b", "pair", "a", 0, 2): 1})
    assert source_divergence(docs.limit(0)).isEmpty()
