"""A quality classifier that needs no labels.

Simple heuristics vote on every document: good, bad or no opinion. Expectation-maximisation
over the votes of the whole corpus estimates the share of good documents and how often each
heuristic is right on good and on bad ones, from where they overlap, and gives every document
a probability of being good. Those probabilities
then train a linear scorer on hashed features of the text, which also judges documents on
which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import text as tx
from orderflow.sources.tables import job_dir

LABELLERS = ("marks", "case", "stutter", "repetition", "symbols", "sentences")
FEATURES = 2048
TRAINING_ROWS = 8192
WINDOW = 8

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>{}[]\\^~_="]] = True
STOP = np.zeros(256, bool)
STOP[[ord(c) for c in ".!?"]] = True
#: Small letters and digits count as alike, so that features tell the form of a text, not its topic.
SHAPE = np.arange(256, dtype=np.uint64)
SHAPE[97:123], SHAPE[65:91], SHAPE[48:58], SHAPE[128:] = 1, 2, 3, 1


def text_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """For each text the number of words and, for each word, of the traits that the labellers look at."""
    start, end, first = tx.find_words(data, offsets)

    def of(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    words = np.diff(first)
    n = np.maximum(words, 1)
    hashes = tx.hash_words(data, start, end)
    owner = np.repeat(np.arange(len(words)), words)
    again = np.zeros(len(start), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    letters = np.concatenate([[0], np.cumsum(LETTER[data], dtype=np.int64)])
    piled = (letters[end] - letters[np.maximum(end - 2, start)] == 0) if len(start) else again
    at = tx.run_starts(first, WINDOW)
    runs = tx.hash_runs(hashes, WINDOW)[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) \
        if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(runs, kind="stable")
    seen = np.zeros(len(start), bool)
    seen[at[order[1:]]] = runs[order][1:] == runs[order][:-1]
    stops = STOP[data] & np.append(tx.IS_SPACE[data[1:]], True)
    stops[offsets[1:][offsets[1:] > 0] - 1] |= STOP[data[offsets[1:][offsets[1:] > 0] - 1]]
    return {"words": words, "piled": of(piled, first) / n, "again": of(again, first) / n,
            "seen": of(seen, first) / n, "symbols": of(SYMBOL[data], offsets) / n,
            "upper": of(UPPER[data], offsets) / np.maximum(of(LETTER[data], offsets), 1),
            "stops": of(stops, offsets) / n}


def votes(stats: dict[str, np.ndarray]) -> np.ndarray:
    """A column for each labeller: 1 for good, -1 for bad and 0 for no opinion."""
    def vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
        return np.where(bad, -1, np.where(good, 1, 0))

    some = stats["words"] >= 20
    return np.stack([
        vote(stats["piled"] > 0.2, some & (stats["piled"] < 0.05)),
        vote(stats["upper"] > 0.5, some & (stats["upper"] < 0.2)),
        vote(stats["again"] > 0.2, some & (stats["again"] < 0.05)),
        vote(stats["seen"] > 0.25, some & (stats["seen"] < 0.05)),
        vote(stats["symbols"] > 0.3, some & (stats["symbols"] < 0.05)),
        vote(some & (stats["stops"] < 1 / 200), some & (stats["stops"] > 1 / 60) & (stats["stops"] < 1 / 3)),
    ], axis=1).astype(np.int8)


#: How often a labeller is first taken to vote "good", if it votes, on bad and on good documents: a
#: text free of one fault may have another.
FIRST_GUESS = np.array([[0.6], [0.95]])
#: Imagined votes at these rates, so that a labeller that hardly ever votes gets no extreme rate.
GUESSED_VOTES = 5


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """The share of good documents, and how often each labeller that votes says "good" on bad ones and on good ones.

    ``counts`` tells how many documents have each of the vote ``patterns``. The second result has a
    row for bad and one for good documents. Labellers are taken to err independently.
    """
    share, rates = 0.8, np.repeat(FIRST_GUESS, patterns.shape[1], axis=1)
    for _ in range(rounds):
        good = posterior(patterns, share, rates)
        weights = np.stack([1 - good, good]) * counts
        new = (weights @ (patterns > 0) + GUESSED_VOTES * FIRST_GUESS) / (weights @ (patterns != 0) + GUESSED_VOTES)
        new = np.clip(new, 1e-9, 1 - 1e-9)
        moved, rates = np.abs(new - rates).max(), new
        share = float((weights[1].sum() + 1) / (counts.sum() + 2))
        if moved < 1e-7:
            break
    return share, rates


def posterior(patterns: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability of being good for each row of votes."""
    said_good, said_bad = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
    return 1 / (1 + np.exp(-np.log(share / (1 - share)) - (patterns > 0) @ said_good - (patterns < 0) @ said_bad))


def features(data: np.ndarray, offsets: np.ndarray, stats: dict[str, np.ndarray]) -> np.ndarray:
    """A row of hashed features for each text: shares of four-character shapes, and steps of its traits."""
    n = len(offsets) - 1
    rows = np.zeros((n, FEATURES), np.float32)
    if len(data) >= 4:
        shape = SHAPE[data]
        code = ((shape[:-3] * 251 + shape[1:-2]) * 251 + shape[2:-1]) * 251 + shape[3:]
        slot = (tx.mix(code) % np.uint64(FEATURES - 64)).astype(np.int64)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        inside = owner[:-3] == owner[3:]
        rows += np.bincount(owner[:-3][inside] * FEATURES + slot[inside], minlength=n * FEATURES) \
            .reshape(n, FEATURES)
        rows = np.sqrt(rows / np.maximum(rows.sum(1, keepdims=True), 1))
    steps = [np.minimum(stats[x] * 10, 9).astype(int) + 10 * i
             for i, x in enumerate(("piled", "again", "seen", "symbols", "upper"))]
    steps.append(50 + np.minimum(np.log2(stats["words"] + 1), 13).astype(int))
    for step in steps:
        rows[np.arange(n), FEATURES - 64 + step] = 0.5
    return rows


def train(rows: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on probabilities; both classes weigh the same."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weigh = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    w, speed, scale = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    target = (good / max(good.sum(), 1e-9)) / weigh
    for i in range(1, rounds + 1):
        slope = x.T @ (weigh / 2 * (1 / (1 + np.exp(-(x @ w))) - target)).astype(np.float32) + 1e-5 * w
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        w -= 0.1 * speed / (1 - 0.9 ** i) / (np.sqrt(scale / (1 - 0.99 ** i)) + 1e-8)
    return w


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    data, offsets = tx.text_buffer(batch.column(1))
    for lo, hi in tx.chunks(offsets):
        yield batch.column(0).slice(lo, hi - lo), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]


def score_quality(docs: DataFrame, min_score: float = 0.25) -> DataFrame:
    """``doc_id, weak_label, score, kept`` for every document.

    ``weak_label`` is the probability of being good by the votes, ``score`` that by the
    trained scorer. ``kept`` is false only for a score below ``min_score``: by default the scorer
    must hold a text three times as likely to be bad, so one without any vote stays. The accuracies
    come from the votes of all documents; the scorer is fitted on those 8,192 whose ids have
    the smallest hashes. A null or empty text is bad: it scores 0. Repeated rows score
    alike; an empty table gives no rows. Columns besides ``doc_id`` and ``text`` are left out.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "quality_model")
    docs = tx.only(docs, "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in _parts(batch):
                codes = (votes(text_stats(data, offsets)) + 1) @ 3 ** np.arange(len(LABELLERS))
                yield pa.RecordBatch.from_arrays([ids, pa.array(codes, pa.int32())], ["doc_id", "votes"])

    docs.mapInArrow(vote, f"doc_id {id_type}, votes int").write.parquet(path)
    counted = spark.read.parquet(path).groupBy("votes").count().toPandas()  # at most 3^6 rows
    if not len(counted):
        return spark.createDataFrame([], f"doc_id {id_type}, weak_label double, score double, kept boolean")

    def unpack(codes: np.ndarray) -> np.ndarray:
        return codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1

    fitted_votes = fit_accuracies(unpack(counted.votes.to_numpy()), counted["count"].to_numpy(float))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in _parts(batch):
                stats = text_stats(data, offsets)
                rows, good = features(data, offsets, stats), posterior(votes(stats), *fitted_votes)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows]), pa.array(good)],
                                                 ["features", "good"])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("features")  # so that reruns add up in the same order
        rows = np.frombuffer(b"".join(sample.features), np.float32).reshape(-1, FEATURES)
        return pd.DataFrame({"weights": [train(rows, sample.good.to_numpy()).tolist()]})

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).distinct()
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text").limit(TRAINING_ROWS)
    fitted = sample.mapInArrow(describe, "features binary, good double").groupBy() \
        .applyInPandas(fit, "weights array<float>").first()
    weights = np.array(fitted.weights if fitted else np.zeros(FEATURES + 1), np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in _parts(batch):
                stats = text_stats(data, offsets)
                rows = features(data, offsets, stats)
                found = 1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1]).astype(float)))
                found[stats["words"] == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(posterior(votes(stats), *fitted_votes)), pa.array(found), pa.array(found >= min_score)],
                    ["doc_id", "weak_label", "score", "kept"])

    return docs.mapInArrow(score, f"doc_id {id_type}, weak_label double, score double, kept boolean")
