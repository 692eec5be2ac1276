"""Packing documents into training sequences of a fixed number of tokens.

Documents become token pieces no longer than a sequence. How many pieces there are
of each length is all the planner needs: it first closes sequences that provably
belong to a best packing (Martello and Toth's dominance criterion), then places the
rest by best fit, longest first. The plan says which pieces, counted by length, go
where, so its size depends on the sequence length and not on the corpus.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm import text as tx
from orderflow.sources.tables import job_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The byte-level BPE encoder whose ranks lie at ``path``."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def load_patient_tokenizer(path: str):
    """The same encoder, slower but for texts of any kind, from the ``.json`` file beside ``path``."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


def encode_text(text: str, path: str) -> np.ndarray:
    """The token ids of a text, without an end."""
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # it gives up on very long runs of white space
        return np.array(load_patient_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    A document's tokens end with id 0. Only documents of more than ``limit`` tokens are
    cut; their first piece takes what full pieces leave. ``ids_crc32`` is the checksum of
    the piece's ids as little-endian 32-bit integers. A null or empty text is one piece of
    one token. ``part`` and ``nth`` number the pieces of one length within a task.
    ``tokenizer`` is a file of ranks, by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names on each machine. Texts with very long
    white space also need the ``.json`` file of the same name.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        part, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in batches:
            rows, ids = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encode_text(text or "", ranks)
                tokens = np.append(tokens, np.uint32(END_ID)).astype("<u4")
                start, end = 0, len(tokens) % limit or limit
                for piece in range(-(-len(tokens) // limit)):
                    own = tokens[start:end].tobytes()
                    rows.append((doc, piece, start, end - start, zlib.crc32(own), part, seen[end - start]))
                    seen[end - start] += 1
                    if keep_ids:
                        ids.append(tokens[start:end].astype(np.int32))
                    start, end = end, end + limit
            columns = [list(x) for x in zip(*rows)] or [[] for _ in range(7)]
            kinds = [batch.schema.field(0).type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                arrays.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names + ["ids"] * keep_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return tx.only(docs, "doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def _sums(sizes: list[int], most: int) -> int:
    """Bit n is set if two or more of ``sizes``, each used at will, add up to n <= ``most``."""
    mask = (1 << (most + 1)) - 1
    any_sum = 1
    for size in sizes:
        step = size
        while step <= most:
            any_sum |= any_sum << step & mask
            step *= 2
    two = 0
    for size in sizes:
        two |= (any_sum & ~1) << size & mask
    return two


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as rows of (length, first, last, each, sequence, offset).

    Pieces number ``first`` to ``last`` - 1 of that length lie ``each`` to a sequence, side
    by side from ``offset`` on, in sequences from number ``sequence`` on. Every piece of
    ``counts`` (length -> pieces, lengths from 1 to ``limit``) is placed once.
    """
    left = {size: n for size, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, ...]] = []
    sequences = 0

    def place(size: int, n: int, each: int, sequence: int, offset: int) -> None:
        plan.append((size, used[size], used[size] + n, each, sequence, offset))
        used[size] += n
        left[size] -= n
        if not left[size]:
            del left[size]
            sizes.remove(size)

    sizes = sorted(left)
    # A partner dominates every other filling of the room beside a piece if it fills the room, or if
    # no two or more pieces together fill more of the room than it does.
    for size in sorted(left, reverse=True):
        while size in left:
            room = limit - size
            at = bisect_right(sizes, room) - 1
            if at >= 0 and sizes[at] == size and left[size] == 1:
                at -= 1
            if at < 0:
                n = left[size]
                place(size, n, 1, sequences, 0)
            else:
                partner = sizes[at]
                if partner < room and _sums(sizes[:at + 1], room) >> (partner + 1):
                    break
                if partner == size:
                    n = left[size] // 2
                    place(size, 2 * n, 2, sequences, 0)
                else:
                    n = min(left[size], left[partner])
                    place(size, n, 1, sequences, 0)
                    place(partner, n, 1, sequences, size)
            sequences += n
    rooms: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences alike
    for size in sorted(left, reverse=True):
        while size in left:
            at = bisect_left(rooms, (size, 0, 0))
            if at < len(rooms):
                room, first, alike = rooms.pop(at)
            else:
                room, first, alike = limit, sequences, -(-left[size] // (limit // size))
                sequences += alike
            each = min(room // size, left[size])
            full = min(alike, left[size] // each)
            place(size, full * each, each, first, limit - room)
            if room > each * size:
                insort(rooms, (room - each * size, first, full))
            if alike > full:
                insort(rooms, (room, first + full, alike - full))
    return plan


def pack(docs: DataFrame, tokenizer: str | None = None, limit: int = SEQUENCE_TOKENS,
         keep_ids: bool = False) -> DataFrame:
    """Every token piece with the sequence it goes to and its place there, in as few sequences as found.

    Columns: those of :func:`token_pieces` without its two counters, ``sequence_id`` and
    ``offset``. Sequences have no gaps. Rows that repeat a document are packed as
    documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "packing")
    token_pieces(docs, tokenizer, limit, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = by_part.groupBy("length").agg(F.sum("n").alias("n"))  # at most one row for each length
    plan = plan_sequences({r.length: r.n for r in counts.collect()}, limit)
    slots = spark.createDataFrame(plan, "length long, first long, last long, each long, sequence long, at long")
    number = F.col("base") + F.col("nth")
    return pieces.join(bases, ["length", "part"]).withColumn("number", number) \
        .join(F.broadcast(slots), "length").where("number >= first and number < last") \
        .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
                (F.col("sequence") + F.expr("(number - first) div each")).alias("sequence_id"),
                (F.col("at") + F.expr("(number - first) % each") * F.col("length")).alias("offset"))
