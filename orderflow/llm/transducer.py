"""Numbering the terms of a sorted vocabulary with minimal acyclic transducers.

A transducer reads a term byte by byte. Terms share the states of their common beginnings
and endings, and the outputs along a term's path add up to its place in the vocabulary, so
neither the terms nor a hash of them need to be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Transducer:
    """Transitions from ``source`` by ``byte`` to ``target`` that put out ``adds``; state 0 is the start.

    ``accepts`` tells for each state whether a term may end there.
    """

    source: np.ndarray
    byte: np.ndarray
    target: np.ndarray
    adds: np.ndarray
    accepts: np.ndarray

    @staticmethod
    def of(terms: Iterator[bytes]) -> Transducer:
        """The smallest transducer for distinct terms in ascending order."""
        known: dict[tuple, int] = {}  # a finished state's transitions -> its number
        sizes: list[int] = []  # terms that can be completed from each finished state

        def finish(state: list) -> int:
            key = tuple(state)
            if key not in known:
                known[key] = len(sizes)
                sizes.append(state[0] + sum(sizes[to] for to in state[2::2]))
            return known[key]

        # Each open state is [accepts, byte, target, byte, target, ...]; the last target is still open.
        path: list[list] = [[0]]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                done = finish(path.pop())
                path[-1] += [last[len(path) - 1], done]

        for term in terms:
            same = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                same += 1
            close(same)
            path += [[0] for _ in range(len(term) - same)]
            path[-1][0] = 1
            last = term
        close(0)
        finish(path[0])

        count = len(sizes)  # the start was finished last; number the states backwards to make it 0
        rows, accepts = [], np.zeros(count, bool)
        for (accept, *moves), number in known.items():
            accepts[count - 1 - number] = accept
            before = accept
            for byte, to in zip(moves[::2], moves[1::2]):
                rows.append((count - 1 - number, byte, count - 1 - to, before))
                before += sizes[to]
        source, byte, target, adds = np.array(rows, np.int64).reshape(-1, 4).T
        return Transducer(source, byte, target, adds, accepts)

    def reader(self) -> Reader:
        return Reader(self)


class Reader:
    """A transducer laid out as a table of states and the bytes in use, to read many terms at once."""

    def __init__(self, machine: Transducer):
        used = np.unique(machine.byte)
        self.column = np.zeros(256, np.int64)
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        cells = machine.source * self.width + self.column[machine.byte]
        states = len(machine.accepts)
        self.target = np.full(states * self.width, -1, np.int32)
        self.target[cells] = machine.target
        self.adds = np.zeros(states * self.width, np.int32)
        self.adds[cells] = machine.adds
        self.accepts = machine.accepts

    def places(self, terms: pa.LargeBinaryArray) -> np.ndarray:
        """The place of each term in the vocabulary, or -1 if it isn't there."""
        out = np.full(len(terms), -1, np.int64)
        _, ends, data = terms.buffers()
        if not len(terms) or data is None:
            return out
        ends = np.frombuffer(ends, np.int64)[terms.offset:terms.offset + len(terms) + 1]
        data = self.column[np.frombuffer(data, np.uint8)]
        which = np.flatnonzero(ends[1:] > ends[:-1])
        at, end = ends[which], ends[which + 1]
        state, place = np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
        while len(which):
            cell = state * self.width + data[at]
            state, at = self.target[cell].astype(np.int64), at + 1
            place += self.adds[cell]
            done = (at == end) & (state >= 0)
            finished = np.flatnonzero(done)
            finished = finished[self.accepts[state[finished]]]
            out[which[finished]] = place[finished]
            on = np.flatnonzero((state >= 0) & ~done)
            which, at, end, state, place = which[on], at[on], end[on], state[on], place[on]
        return out
