"""Cleaning documents line by line, then rejecting those that lost too much.

Each line is judged by itself: symbols where punctuation belongs, navigation
bars and menus, and boilerplate. Failing lines are removed; a document that
loses more than a set share of its text is rejected. Counts over the whole,
unchanged text stand beside the verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderflow.llm import text as tx

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LOST_SHARE = 0.4
MAX_SYMBOL_WORDS = 0.3
MAX_SEPARATORS = 0.15
MENU_WORDS = 4
MAX_STUTTER = 0.3

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

#: Words that end in a pile of marks, such as "now!!" or "price$$$"; dots may pile up.
PILED_MARKS = re.compile(r"[^\w\s.…\"'»”)]{2}(?=\s|$)")
SEPARATORS = frozenset("|>»•·/<«-–—")
SENTENCE_END = (".", "!", "?", "…", ":", ";", '"', "'", "”", "»", ")", "。", "！", "？")
BOILERPLATE = re.compile(
    r"all rights reserved|accept (all )?cookies|use of cookies|privacy policy|terms of (use|service)"
    r"|enable javascript|skip to (main )?content|sign up for our newsletter|©|copyright \(c\)"
    r"|licen[sc]ed? under|under the \S+ licen[sc]e", re.I)

VERDICT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("lost_share", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def line_fault(line: str) -> str | None:
    """The rule that a line breaks: ``punctuation``, ``navigation``, ``boilerplate`` or ``stutter``; else None."""
    words = line.split()
    if not words:
        return None
    if sum(map(eq, words, words[1:])) > MAX_STUTTER * len(words):
        return "stutter"
    if len(PILED_MARKS.findall(line)) > MAX_SYMBOL_WORDS * len(words):
        return "punctuation"
    bars = sum(w in SEPARATORS for w in words)
    if bars > 1 and bars > MAX_SEPARATORS * len(words):
        return "navigation"
    if len(words) < MENU_WORDS and not line.rstrip().endswith(SENTENCE_END):
        return "navigation"
    if len(words) <= 40 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def _clean(text: str) -> tuple[str, float, int]:
    """The text without failing lines, the share of its characters lost, and its repeated lines."""
    lines = text.split("\n")
    filled = [x for x in lines if x.strip(tx.SPACES)]
    faults = {x: line_fault(x) for x in set(filled)}
    total = sum(map(len, filled))
    lost = sum(len(x) for x in filled if faults[x])
    cleaned = "\n".join(x for x in lines if not faults.get(x)) if lost else text
    return cleaned, lost / total if total else 0.0, len(filled) - len(faults)


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, characters in words, symbols and words in repeated windows of each text."""
    start, end, first = tx.find_words(data, offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[offsets[1:]] - total[offsets[:-1]]

    repeated = np.zeros(len(offsets) - 1, np.int64)
    at = tx.run_starts(first, REPEAT_WINDOW)
    if len(at):
        text_of = np.searchsorted(first, at, "right").astype(np.uint64)
        runs = tx.hash_runs(tx.hash_words(data, start, end), REPEAT_WINDOW)[at]
        runs = tx.mix(runs + text_of * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        step = np.zeros(len(start) + 1, np.int64)
        np.add.at(step, at[twice], 1)
        np.add.at(step, at[twice] + REPEAT_WINDOW, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(step[:-1]) > 0)])
        repeated = covered[first[1:]] - covered[first[:-1]]
    return [np.diff(first), per_text(~tx.IS_SPACE[data] & ((data & 0xC0) != 0x80)),
            per_text(SYMBOLS[data]), repeated]


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text cleaned, counts over the original text and a verdict.

    Added columns: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words inside eight-word windows found twice or more in the text), ``base_failed``
    (fewer than 20 words, or over 30% of them repeated), ``lost_share`` (share of the
    characters in failing lines) and ``kept``. They replace columns of the same names.

    A null text stays null, counts as one without words and is rejected; so is an
    empty one. Repeated rows are judged alike, one by one. No rows are dropped here.
    """
    schema = tx.with_columns(docs.schema, VERDICT)
    kept_names = [f.name for f in schema if f.name not in VERDICT.names]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            data, offsets = tx.text_buffer(column)
            for lo, hi in tx.chunks(offsets):
                n_words, chars, symbols, repeated = _count(
                    data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                texts = column.slice(lo, hi - lo).to_pylist()
                cleaned = [_clean(x or "") for x in texts]
                lost = np.array([x[1] for x in cleaned])
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                new = [n_words, chars, symbols, np.array([x[2] for x in cleaned], np.int64), repeated,
                       failed, lost, ~failed & (lost <= MAX_LOST_SHARE)]
                part = batch.slice(lo, hi - lo)
                old = {n: part.column(part.schema.get_field_index(n)) for n in kept_names}
                old[text_col] = pa.array([None if t is None else x[0] for t, x in zip(texts, cleaned)],
                                         column.type)
                yield pa.RecordBatch.from_arrays([*old.values(), *map(pa.array, new)],
                                                 [*old, *VERDICT.names])

    return docs.mapInArrow(judge, schema)
