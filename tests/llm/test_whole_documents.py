"""Quality rules, near duplicates, mixing, packing, vector search, licences and the quality scorer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from brute_force import sentence
from orderflow.llm import jobs
from orderflow.llm import top_vectors as top_vectors_module
from orderflow.llm.licenses import find_licenses
from orderflow.llm.line_rules import clean_documents
from orderflow.llm.mixing import mix_documents
from orderflow.llm import near_duplicates as near_duplicates_module
from orderflow.llm.near_duplicates import near_duplicates
from orderflow.llm.packing import load_tokenizer, pack, plan_sequences
from orderflow.llm.quality_model import fit_accuracies, posterior, score_quality
from orderflow.llm.top_vectors import top_vectors


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_quality_counts(corpus, corpus_rows):
    judged = clean_documents(corpus)
    got = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(got) == Counter((doc, *bf.text_counts(text)) for doc, text in corpus_rows)
    assert judged.where("kept and base_failed").isEmpty()


def test_failing_lines_go_and_prose_stays(spark):
    prose = "The committee met on Tuesday and agreed that the bridge should open again before the winter.\n" \
            "Nobody in the village had expected the repairs to take so long, but the river was high."
    # Invented page furniture around invented prose.
    text = f"Home | News | Sport | Contact\n{prose}\nAll rights reserved"
    junk = "Home | News | Sport | Contact | Help | About | Login\n" * 6
    odd = spark.createDataFrame([(1, text, "x"), (2, junk, "y"), (3, None, "z")], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in clean_documents(odd).collect()}
    assert found[1].kept and found[1].text == prose
    assert not found[2].kept
    assert not found[3].kept and found[3].text is None


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicate_groups(corpus, corpus_rows, words):
    got = near_duplicates(corpus, words=words)
    assert rows(got.select("doc_id", "n_shingles", "component_id")) == Counter(bf.groups(corpus_rows, words))
    assert got.where("kept != (doc_id = component_id)").isEmpty()


def test_chains_and_large_groups_of_near_copies(spark):
    rng = random.Random(2)
    words = sentence(rng, 100).split()
    docs = []
    for i in range(60):  # neighbours are alike, the ends are not
        words = words.copy()
        words[i * 7 % 100] = f"new{i}"
        docs.append((100 - i, " ".join(words)))
    for i in range(300):
        changed = docs[0][1].split()
        changed[rng.randrange(100)] = f"other{i}"
        docs.append((1000 + i, " ".join(changed)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows(near_duplicates(df, words=4).drop("kept")) == Counter(bf.groups(docs, 4))


def test_copies_of_a_template_that_are_no_links_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(3)
    template, asked = sentence(rng, 150).split(), []
    docs = [(1000, " ".join(template))]
    for i in range(300):  # a third is like the template; the rest is nearly, and shares band keys with it
        words, at = template.copy(), rng.randrange(5, 25)
        for place in [at] if i % 3 == 0 else [at, at + 30, at + 60, at + 90, at + 91, at + 92]:
            words[place] = f"new{i}x{place}"
        docs.append((i, " ".join(words)))
    confirm = near_duplicates_module._confirm

    def counted(pairs, sets, percent):
        asked.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates_module, "_confirm", counted)
    monkeypatch.setattr(near_duplicates_module, "CROWD", 4, raising=False)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows(near_duplicates(df, words=4).drop("kept")) == Counter(bf.groups(docs, 4))
    assert sum(asked) < 10 * len(docs)


def test_short_texts_at_the_threshold_are_linked(spark):
    docs = []
    for i in range(0, 600, 2):  # four shingles and the same with a fifth
        words = [f"w{i}x{k}" for k in range(8)]
        docs += [(i, " ".join(words[:7])), (i + 1, " ".join(words))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert rows(near_duplicates(df, words=4).drop("kept")) == Counter(bf.groups(docs, 4))


def test_source_mix(spark, corpus, corpus_rows):
    sizes = corpus.select("doc_id", "source", F.size(F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit("([^\\x20\\x09-\\x0D]+)"))).alias("size"))
    mixed = mix_documents(sizes)
    got = mixed.collect()
    assert len(got) == len(corpus_rows)
    assert rows(mixed) == Counter(map(tuple, got))
    total, taken, least = defaultdict(int), defaultdict(int), {}
    for r in got:
        total[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        least[r.source] = min(r["size"] or 10 ** 9, least.get(r.source, 10 ** 9))
        assert 0 <= r.copies <= 3
    wanted = bf.targets(dict(total))
    for r in got:
        assert r.source_size == total[r.source] and r.target == pytest.approx(wanted[r.source])
    for source in total:
        assert abs(taken[source] - wanted[source]) <= max(least[source], 0.02 * wanted[source])
    assert mix_documents(sizes.limit(0)).isEmpty()


def test_packing_places_every_token_once(spark, corpus, corpus_rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack(corpus, limit=512, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids) <= 512
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for used in sequences.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 512
    ids = {}
    for doc, text in corpus_rows:
        ids.setdefault(doc, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    for doc, wanted in ids.items():
        if len(wanted) == 1:
            own = sorted(pieces[doc], key=lambda r: r.piece)
            assert [x for r in own for x in r.ids] == wanted[0]
            assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
            assert all(r.length == 512 for r in own[1:])
        assert sum(r.length for r in pieces[doc]) == sum(map(len, wanted))
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 512 + 1
    assert pack(corpus.limit(0)).isEmpty()


def test_plans_of_few_sizes_are_best():
    def least(sizes: list[int], limit: int) -> int:
        best = len(sizes)

        def place(i: int, rooms: list[int]) -> None:
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(sizes):
                best = len(rooms)
                return
            for k in range(len(rooms)):
                if rooms[k] >= sizes[i]:
                    place(i + 1, [r - sizes[i] * (j == k) for j, r in enumerate(rooms)])
            place(i + 1, [*rooms, limit - sizes[i]])

        place(0, [])
        return best

    rng = random.Random(1)
    extra = 0
    for _ in range(60):
        sizes = sorted((rng.randrange(1, 21) for _ in range(9)), reverse=True)
        plan = plan_sequences(dict(Counter(sizes)), 20)
        used = {s + (k // each) for _, a, b, each, s, _ in plan for k in range(b - a)}
        extra += len(used) - least(sizes, 20)
    assert extra <= 2


def test_both_encoders_agree(corpus_rows):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    known = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    fast = load_tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rng = random.Random(3)
    marks = "aeéß 日本  \n\t\r'sTLL0123٣½.,-—😀́‍<|endoftext|>"
    texts = [t for _, t in corpus_rows if t] + ["".join(rng.choices(marks, k=200)) for _ in range(300)]
    texts.append("before <|endoftext|> after")
    for text in texts:
        assert fast.encode(text, allowed_special="all") == known.encode(text, add_special_tokens=False).ids


def test_top_vectors(spark):
    rng = np.random.default_rng(4)
    table = rng.integers(-6, 6, (400, 10)).astype(float)  # many ties
    data = [(i, x.tolist()) for i, x in enumerate(table)] + [(None, [1.0] * 10), (1000, None)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<double>")
    scores = table @ table.T
    wanted = []
    for q in range(0, 400, 50):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        wanted += [(q, rank, i, int(scores[q, i])) for rank, i in enumerate(order, 1)]
    assert rows(top_vectors(vectors, vectors.where("vec_id % 50 = 0"))) == Counter(wanted)
    few = vectors.where("vec_id < 3")
    assert top_vectors(few, few.where("vec_id = 0")).count() == 2
    assert top_vectors(few.limit(0), few).isEmpty() and top_vectors(few, few.limit(0)).isEmpty()


def test_repeated_queries_are_searched_once_for_each_vector(spark):
    vectors = spark.createDataFrame([(i, [float(i), float(-i)]) for i in range(9)], "vec_id long, vector array<double>")
    queries = spark.createDataFrame([(0, [1.0, 0.0])] * 3 + [(0, [0.0, 1.0])], vectors.schema)
    up, down = [(0, r, 9 - r, 9 - r) for r in (1, 2, 3)], [(0, r, r, -r) for r in (1, 2, 3)]
    assert rows(top_vectors(vectors, queries, k=3)) == Counter(up + down)


def test_vectors_with_missing_parts_take_no_part(spark, tmp_path):
    bad = [(50, None), (51, [1.0, None]), (52, [float("nan"), 1.0]), (53, [float("inf"), 1.0])]
    good = [(0, [0.5, -0.001]), (1, [0.25, 1.0]), (2, [0.25, 1.0])]
    spark.createDataFrame(bad + good, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r)[:4] for r in jobs.top_inner_products(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 128 * 64 - 256), (0, 2, 2, 128 * 64 - 256)]


def test_licenses(spark):
    apache = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except ' \
             "in compliance\n# with the License.\n"
    docs = [(1, apache), (2, "Some prose.\nReleased under the MIT License.\nMore prose."), (3, None), (4, ""),
            (5, "The license of a driver is not an open-source licence."),
            (6, "you may not use this file except in compliance with the License")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(docs, "doc_id long, text string")
                                              .withColumn("licenses", F.lit(1))).collect()}
    assert {i: r.licenses for i, r in got.items()} == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: []}
    assert got[6].sentence_ids == ["apache-use"] and got[1].n_licenses == 1


def test_license_notices_and_texts(spark):
    bsd = "Copyright (c) 2020 Someone\n\nRedistribution and use in source and binary forms, with or without\nmodification, are " \
          "permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above " \
          "copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must " \
          "reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n" \
          "   and/or other materials provided with the distribution.\n"
    gnu = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General " \
          "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) " \
          "any later version.\n"
    wanted = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "License: BSD-3-Clause": ["BSD-3-Clause"],
        "The code is released under the terms of the GNU Affero General Public License v3.0.": ["AGPL-3.0"],
        "Distributed under the GPLv3.": ["GPL-3.0"],
        "It is available under the GPL.": ["GPL"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Photos are published under a Creative Commons Attribution-ShareAlike 3.0 licence.": ["CC-BY-SA-3.0"],
        "This is not licensed under the MIT License.": [],
        "The study was published under MIT supervision.": [],
        gnu: ["LGPL-2.1"],
        bsd: ["BSD-2-Clause"],
        bsd + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
              "promote products derived from\n   this software without specific prior written permission.\n": ["BSD-3-Clause"],
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted


def test_quality_scorer_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = score_quality(docs).join(labels, "doc_id").select("score", "quality", "kept").toPandas()
    good, bad = judged.score[judged.quality == 1], judged.score[judged.quality == 0]
    above = (good.to_numpy()[:, None] > bad.to_numpy()).mean()
    assert above > 0.9
    assert judged.kept[judged.quality == 1].mean() > 0.97


def test_accuracies_of_labellers_come_from_their_votes():
    rng = np.random.default_rng(1)
    planted = np.array([[0.3, 0.5, 0.6, 0.2, 0.7, 0.4], [0.9, 0.97, 0.8, 0.95, 0.99, 0.85]])
    good = (rng.random(40_000) < 0.7).astype(int)
    voted = rng.random((40_000, 6)) < [0.9, 0.5, 0.05, 0.7, 0.3, 0.8]  # the third hardly ever votes
    patterns, counts = np.unique(np.where(rng.random((40_000, 6)) < planted[good], 1, -1) * voted, axis=0, return_counts=True)
    share, rates = fit_accuracies(patterns, counts.astype(float))
    assert abs(share - 0.7) < 0.02 and np.abs(rates - planted).max() < 0.05
    silent = posterior(np.zeros((1, 6)), share, rates)
    assert silent == pytest.approx([share])


def test_quality_scorer_takes_odd_rows(corpus, corpus_rows):
    judged = score_quality(corpus)
    assert judged.count() == len(corpus_rows)
    assert judged.where("score is null or score < 0 or score > 1").isEmpty()
    assert {r.score for r in judged.join(corpus.where("text = ''").select("doc_id"), "doc_id").collect()} == {0.0}
    assert score_quality(corpus.limit(0)).isEmpty()


def test_cutoffs_found_in_one_block_spare_work_in_others(spark, monkeypatch):
    monkeypatch.setattr(top_vectors_module, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(top_vectors_module, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(8)
    table = np.floor(rng.normal(size=(600, 6)) * 20 ** rng.random((600, 1)) * 5)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id long, vector array<double>")
    scores = table @ table.T
    best = {q: sorted((i for i in range(600) if i != q), key=lambda i: (-scores[q, i], i))[:5] for q in range(0, 600, 50)}
    assert rows(top_vectors(vectors, vectors.where("vec_id % 50 = 0"))) == Counter(
        (q, rank, i, int(scores[q, i])) for q, order in best.items() for rank, i in enumerate(order, 1))
    for q, order in best.items():
        cutoff = np.array([scores[q, order[-1]]])
        near = top_vectors_module.within_reach(table[[q]], cutoff, table)
        assert set(order) <= set(near.tolist()) and len(near) < 300


def test_a_search_sends_k_rows_for_each_query_however_many_blocks_it_meets(spark, monkeypatch):
    monkeypatch.setattr(top_vectors_module, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(top_vectors_module, "TASKS_PER_CORE", 0)
    sent = spark.sparkContext.accumulator(0)
    search = top_vectors_module._search

    def counted(*args):
        def run(batches):
            for batch in search(*args)(batches):
                sent.add(len(batch))
                yield batch
        return run

    monkeypatch.setattr(top_vectors_module, "_search", counted)
    table = np.random.default_rng(2).integers(-9, 9, (320, 8)).astype(float)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id long, vector array<double>")
    assert len(top_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()) == 7 * 5
    assert sent.value == 7 * 5  # 16 blocks of candidates
