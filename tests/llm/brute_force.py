"""What the corpus operators return, stated in plain Python over small lists of (doc_id, text)."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


NAMES = "river stone garden window market silver orange letter winter Summer bridge engine morning Forest candle".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice(NAMES)}{rng.randrange(40)}" for _ in range(n)) + "."


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def covered(n: int, starts: list[int], size: int) -> list[bool]:
    out = [False] * n
    for at in starts:
        out[at:at + size] = [True] * size
    return out


def text_counts(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and whether that fails."""
    words = words_of(text)
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = sum(covered(len(words), [i for i, w in enumerate(windows) if seen[w] > 1], 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeated, len(words) < 20 or 100 * repeated > 30 * len(words))


def shingles(text: str | None, size: int) -> frozenset:
    words = words_of((text or "").translate(LOWER))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def groups(docs: list[tuple], size: int, percent: int = 80) -> list[tuple]:
    """Rows of (doc_id, set size, smallest linked doc_id), every pair of sets compared."""
    sets = [shingles(text, size) for _, text in docs]
    to = list(range(len(docs)))

    def top(i: int) -> int:
        while to[i] != i:
            i = to[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and docs[i][0] is not None and docs[j][0] is not None \
                    and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                to[top(i)] = top(j)
    least: dict = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            least[top(i)] = min(doc, least.get(top(i), doc))
    return [(doc, len(sets[i]), least.get(top(i)) if doc is not None else None) for i, (doc, _) in enumerate(docs)]


def without_repeated_bytes(docs: list[tuple], size: int) -> list[tuple]:
    """Rows of (doc_id, bytes, bytes removed, runs removed, hash of the rest)."""
    texts = [(text or "").encode() for _, text in docs]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc, _), t in zip(docs, texts):
        gone = covered(len(t), [i for i in range(len(t) - size + 1) if seen[t[i:i + size]] > 1], size)
        runs = sum(x and not y for x, y in zip(gone, [False, *gone]))
        out.append((doc, len(t), sum(gone), runs, sha256(bytes(b for b, g in zip(t, gone) if not g))))
    return out


def without_repeated_phrases(docs: list[tuple], size: int) -> list[tuple]:
    """Rows of (doc_id, words, words removed, hash of the rest)."""
    last = float("inf")
    first: dict = {}
    for doc, text in docs:
        words = words_of(text)
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(first.get(key, last), last if doc is None else doc)
    out = []
    for doc, text in docs:
        words, own = words_of(text), last if doc is None else doc
        gone = covered(len(words), [i for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < own], size)
        out.append((doc, len(words), sum(gone), sha256(" ".join(w for w, g in zip(words, gone) if not g))))
    return out


def without_common_lines(docs: list[tuple], min_docs: int = 5, min_chars: int = 40) -> list[tuple]:
    """Rows of (doc_id, lines, lines dropped, hash of the rest)."""
    def key(line: str) -> str:
        return line.strip(SPACES).translate(LOWER)

    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or doc is None or doc == max(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def targets(sizes: dict, weights: tuple = (1, 2, 3), cap: int = 3) -> dict:
    """Words each source should give, filled up in turn until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        open_ = sum(weigh[s] for s in order if s not in full)
        want = {s: cap * sizes[s] if s in full else rest * weigh[s] / open_ for s in order}
        over = {s for s in order if s not in full and want[s] > cap * sizes[s]}
        if not over:
            return want
        full |= over
