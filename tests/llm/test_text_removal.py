"""Line, phrase and byte-string removal against plain statements of the same."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from orderflow.llm import passages, repeated_phrases
from orderflow.llm.cuckoo import CuckooFilter
from orderflow.llm.line_index import LineIndex
from orderflow.llm.repeated_bytes import HashCollision, Suffixes, remove_repeated_bytes
from orderflow.llm.repeated_phrases import remove_repeated_phrases


def text_hash():
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("size", [20, 200])
@pytest.mark.parametrize("hot", [3, 20_000])
def test_repeated_bytes(corpus, corpus_rows, size, hot, monkeypatch):
    monkeypatch.setattr(passages, "HOT_ANCHOR", hot)
    left = remove_repeated_bytes(corpus, size)
    got = left.select("doc_id", "n_bytes", "n_removed", F.size("spans"), F.sha2("kept", 256))
    assert rows(got) == Counter(bf.without_repeated_bytes(corpus_rows, size))
    assert left.where(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
                      != F.col("n_removed")).isEmpty()


@pytest.mark.parametrize("size", [5, 13])
@pytest.mark.parametrize("hot", [3, 20_000])
@pytest.mark.parametrize("block", [4_000, 8 << 20])
def test_repeated_phrases(corpus, corpus_rows, size, hot, block, monkeypatch):
    monkeypatch.setattr(passages, "HOT_ANCHOR", hot)
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_phrases, "PASSAGES", 5 if hot == 3 else 500)
    left = remove_repeated_phrases(corpus, size).select("doc_id", "n_words", "n_removed", text_hash())
    assert rows(left) == Counter(bf.without_repeated_phrases(corpus_rows, size))


def test_no_task_gathers_all_holders_of_a_passage(spark, monkeypatch):
    monkeypatch.setattr(passages, "HOT_ANCHOR", 100)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 100_000)
    rng = random.Random(9)
    shared = bf.sentence(rng, 40)
    texts = [(i, " ".join([*(f"w{rng.random()}" for _ in range(15)), shared, *(f"w{rng.random()}" for _ in range(15))]))
             for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    blocks = 1 + sum(len(t) for _, t in texts) // 100_000
    compare = repeated_phrases._compare

    def bounded(size):
        def check(runs):
            assert max(Counter(runs["gathered_by"].to_pylist()).values()) <= 2 * blocks
            return compare(size)(runs)
        return check

    monkeypatch.setattr(repeated_phrases, "_compare", bounded)
    left = remove_repeated_phrases(docs)
    assert {r.n_removed for r in left.where("doc_id > 0").collect()} == {40}
    assert left.where("doc_id = 0").first().n_removed == 0


def test_texts_are_not_shuffled_to_count_their_anchors(corpus):
    plan = remove_repeated_phrases(corpus)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [x for x in plan.splitlines() if "FlatMapGroupsInArrow" in x]
    assert len(grouped) == 1 and "compare" in grouped[0]


def test_counts_of_anchors_are_shuffled_once(corpus):
    plan = remove_repeated_phrases(corpus)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(key#") == plan.count("MapInArrow count(") > 0
    assert not [x for x in plan.splitlines() if "hashpartitioning(block#" in x and "key#" in x]


def test_equal_hashes_of_unlike_bytes_are_found():
    import numpy as np
    suffixes = Suffixes(np.frombuffer(b"abcdabce", np.uint8))
    suffixes.hashes.sums[:] = 0  # every stretch now has the same hash
    with pytest.raises(HashCollision):
        suffixes.classes(np.zeros(2, np.int64), np.array([0, 4]), np.array([4, 4]))


def test_common_lines(spark, corpus, corpus_rows):
    cleaned = LineIndex(spark).add(corpus).clean(corpus)
    assert cleaned.columns == ["doc_id", "text", "source", "lang", "n_chars", "n_lines", "n_dropped"]
    assert rows(cleaned.select("doc_id", "n_lines", "n_dropped", text_hash())) == Counter(bf.without_common_lines(corpus_rows))


def test_deleting_documents_undoes_adding_them(spark, corpus, corpus_rows):
    known = corpus.where("doc_id is not null")
    first, second = known.where("doc_id % 3 > 0"), known.where("doc_id % 3 = 0")
    index = LineIndex(spark).add(first)
    both = index.add(second)
    everything = [r for r in corpus_rows if r[0] is not None]
    assert rows(both.clean(known).select("doc_id", "n_lines", "n_dropped", text_hash())) == \
        Counter(bf.without_common_lines(everything))
    back = both.delete(second.select("doc_id"))
    assert rows(back.clean(first).select("doc_id", "n_lines", "n_dropped", text_hash())) == \
        Counter(bf.without_common_lines([r for r in everything if r[0] % 3]))


def test_cuckoo_filter_forgets_only_what_is_deleted():
    keys = [i.to_bytes(8, "little") * 2 for i in range(1, 5000)]
    from xxhash import xxh3_128_digest
    keys = [xxh3_128_digest(k) for k in keys]
    held = CuckooFilter.for_keys(len(keys))
    held.add(keys)
    assert held.contains(keys).all()
    held.discard(keys[:2500])
    assert held.contains(keys[2500:]).all()
    assert held.contains(keys[:2500]).mean() < 0.01


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    assert remove_repeated_bytes(none).isEmpty()
    assert remove_repeated_phrases(none).isEmpty()
    assert LineIndex(spark).add(none).clean(none).isEmpty()
    assert LineIndex(spark).add(none).clean(corpus).count() == corpus.count()


def test_other_columns_do_not_clash(spark):
    text = " ".join(f"w{i}" for i in range(80))
    odd = spark.createDataFrame([(1, text, 7, "k", 0), (2, text, 8, "k", 1)],
                                "doc_id long, text string, block int, key string, n_lines int")
    assert [r.n_removed for r in remove_repeated_phrases(odd).orderBy("doc_id").collect()] == [0, 80]
    assert [r.n_removed for r in remove_repeated_bytes(odd).collect()] == [len(text)] * 2
    cleaned = LineIndex(spark, min_docs=2).add(odd).clean(odd).orderBy("doc_id").collect()
    assert [(r.block, r.key, r.n_lines, r.n_dropped) for r in cleaned] == [(7, "k", 1, 1), (8, "k", 1, 0)]
