"""Removing phrases that an earlier document already has, with Aho-Corasick automata.

Passages around word sequences found more than once are gathered in shards. Each shard
compiles its phrases into an automaton that knows the first document of each, streams its
passages through it and reports where a phrase occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.passages import Units, Windows, read_words, repeated_windows
from orderflow.llm.repeated_bytes import covered

PHRASE_WORDS = 13
ANCHOR_WORDS = 4
#: Passages of an automaton, or those of one anchor. Small automata stay in the processor's cache.
PASSAGES = 500


def first_documents(passages: list[bytes], documents: list[int], size: int) -> list[list[int]]:
    """For each phrase of ``size`` words in each passage the smallest document that has it.

    ``documents`` holds the smallest document of each passage.
    """
    numbers: dict[bytes, int] = {}
    texts = [tuple([numbers.setdefault(w, len(numbers)) for w in x.split()]) for x in passages]
    phrases = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for i in sorted(range(len(texts)), key=documents.__getitem__, reverse=True):
        for at in range(len(texts[i]) - size + 1):
            phrases.add_word(texts[i][at:at + size], documents[i])  # an earlier document replaces a later one
    phrases.make_automaton()
    return [[first for _, first in phrases.iter(x)] for x in texts]


def _compare(size: int):
    def compare(runs: pa.Table) -> pa.Table:
        key, at, which = np.unique(runs["key"].to_numpy(), return_index=True, return_inverse=True)
        first = np.full(len(key), np.iinfo(np.int64).max)
        np.minimum.at(first, which, runs["first_doc"].to_numpy())
        n = np.bincount(which, runs["n"].to_numpy(), len(key))
        _, group, members = np.unique(runs["gathered_by"].to_numpy()[at], return_inverse=True, return_counts=True)
        shared = np.flatnonzero((members[group] > 1) | (n > 1))  # others have no phrase in common with any
        shared = shared[np.argsort(group[shared], kind="stable")]
        anchors = np.flatnonzero(np.diff(group[shared], prepend=-1))
        ends = [*anchors[np.unique(anchors // PASSAGES, return_index=True)[1]].tolist(), len(shared)]
        passages = runs["text"].take(pa.array(at[shared])).to_pylist()
        found: list[bytes | None] = [None] * len(key)
        for lo, hi in zip(ends, ends[1:]):  # passages of different anchors have no phrase in common
            own = shared[lo:hi]
            for i, firsts in zip(own.tolist(), first_documents(passages[lo:hi], first[own].tolist(), size)):
                if n[i] > 1 or min(firsts) < first[i]:
                    found[i] = np.array(firsts, "<i8").tobytes()
        some = np.flatnonzero(np.array([x is not None for x in found], bool)[which])
        return pa.table({"block": runs["block"].take(pa.array(some)), "key": runs["key"].take(pa.array(some)),
                         "found": pa.array([found[i] for i in which[some].tolist()], pa.binary())})

    return compare


def remove_repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` without words covered by a ``size``-word phrase that a smaller ``doc_id`` has as well.

    Returns ``doc_id, n_words, n_removed, text`` for each row, with the words that are left
    joined by single spaces. The first document with a phrase keeps it, also where it
    repeats it. A null text has no words. Rows without an id come after all others, and rows
    that repeat an id keep what only they share. Other columns are left out.
    """
    windows = Windows(read_words, size, max(1, size // 3))

    def finish(texts: pa.Table, units: Units, found: Iterator[tuple[int, int, bytes]]) -> pa.Table:
        ids = texts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        rows = list(found)
        first = np.frombuffer(b"".join(x[2] for x in rows), "<i8")
        counts = np.array([len(x[2]) // 8 for x in rows], np.int64)
        lo = np.repeat(np.array([x[0] for x in rows], np.int64) - np.cumsum(counts) + counts, counts) \
            + np.arange(len(first))
        late = lo[first < ids[np.searchsorted(units.first, lo, "right") - 1]] if len(lo) else lo
        gone = covered(len(units.values), late, late + size)
        removed, kept = [], []
        for text, a, b in zip(texts["text"].cast(pa.binary()).to_pylist(), units.first[:-1].tolist(),
                              units.first[1:].tolist()):
            words = (text or b"").split()
            n = int(gone[a:b].sum())
            removed.append(n)
            kept.append(b" ".join(compress(words, ~gone[a:b]) if n else words))
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(np.diff(units.first)),
                         "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return repeated_windows(docs, windows, _compare(size), finish,
                            "doc_id long, n_words long, n_removed long, text string")
