"""Small corpora that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import random

import pytest

from brute_force import sentence

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    """Rows of (doc_id, text) with copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(5)
    passage, line = sentence(rng, 60), sentence(rng, 12)
    rows: list[str | None] = []
    for i in range(60):
        lines = [sentence(rng, rng.randrange(3, 30)) for _ in range(rng.randrange(1, 8))]
        if i % 4 == 0:
            lines.insert(rng.randrange(len(lines)), ("  " + line.upper() + "\t") if i % 8 else line)
        if i % 5 == 0:
            lines.insert(rng.randrange(len(lines)), f"{sentence(rng, 4)} {passage} {sentence(rng, 4)}")
        rows.append("\n".join(lines))
    for i in (3, 7, 7, 11):  # copies, and copies with one word changed
        rows.append(rows[i])
        words = rows[i].split(" ")
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    rows += [None, "", " \n\t\n ", "\n", "one", "two words", "two words", "é" * 39 + " ñandú 日本語   x",
             "again and again " * 40, "x" * 5000, "a b\r\nc d\r\n" * 30, "\x00 zero \x00", "# * $ % & | < >" * 5,
             " ".join(sentence(rng, 50) for _ in range(120))]
    found = [(i * 3 % 401 + 1, text) for i, text in enumerate(rows)]
    return found + [found[0], (found[5][0], "other text under an id in use"), (None, rows[2]), (None, None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows, tmp_path_factory):
    """The rows as a stored table with five columns."""
    path = f"{tmp_path_factory.mktemp('corpus')}/documents.parquet"
    sources = ["web", "web", "books", "web", None, "code"]
    spark.createDataFrame([(i, t, sources[k % 6], "en", len(t or "")) for k, (i, t) in enumerate(corpus_rows)], SCHEMA) \
        .repartition(3).write.parquet(path)
    return spark.read.parquet(path)
