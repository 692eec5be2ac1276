"""Very long runs of one character or word neither stall nor break an operator. All texts are made up."""

from __future__ import annotations

import time

from orderflow.llm.licenses import find_licenses
from orderflow.llm.line_rules import clean_documents, line_fault
from orderflow.llm.packing import pack

LONG = {
    1: "Licensed under" + " the" * 5000,
    2: "Licensed under" + " mit or" * 3000 + " the house rules",
    3: "a" + "." * 100_000 + "b. Released under the MIT License.",
    4: "a" + " " * 100_000 + "b.\nReleased under the MIT License.",
    5: "=" * 100_000 + "a " + "word " * 30,
    6: " " * 1_000_000 + "a",
    7: "#\n" * 50_000 + "Released under the MIT License",
}


def test_licenses_in_texts_with_long_runs(spark):
    docs = spark.createDataFrame(list(LONG.items()), "doc_id long, text string")
    find_licenses(docs.limit(1)).collect()
    began = time.time()
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert time.time() - began < 30
    assert found == {1: [], 2: ["MIT"], 3: ["MIT"], 4: ["MIT"], 5: [], 6: [], 7: ["MIT"]}


def test_marks_pile_up_at_the_ends_of_words_only():
    began = time.time()
    assert line_fault("=" * 100_000 + "a " + "some other words follow here. ") is None
    assert line_fault("buy!! now$$$ cheap=== and good") == "punctuation"
    assert time.time() - began < 2


def test_rules_and_packing_of_long_runs(spark):
    docs = spark.createDataFrame(list(LONG.items()), "doc_id long, text string")
    began = time.time()
    assert clean_documents(docs).count() == len(LONG)
    pieces = pack(docs).where("doc_id = 6").collect()
    assert sum(r.length for r in pieces) == 1_000_001
    assert time.time() - began < 60
