"""A cuckoo filter over 128-bit keys: a compact set that also forgets.

Each key leaves a 16-bit fingerprint in one of two buckets of four slots. A key
that was added is always found; another is found by chance about once in 8,000
times. All operations take many keys at once.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.8
MAX_ROUNDS = 2000


class CuckooFilter:
    """The fingerprints in ``slots``, an array of 2^n buckets by four; 0 marks a free slot."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def for_keys(cls, n: int) -> "CuckooFilter":
        """An empty filter with room for ``n`` keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / (SLOTS * MAX_LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def has_room(self, n: int) -> bool:
        """Whether ``n`` more keys keep the load at which adding still succeeds."""
        return np.count_nonzero(self.slots) + n <= MAX_LOAD * self.slots.size

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        step = (mark.astype(np.uint64) * np.uint64(0x5BD1E995) >> np.uint64(7)).astype(np.int64)
        return bucket ^ (step & (len(self.slots) - 1))

    def _place(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        bucket = (halves[:, 0] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return bucket, (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        bucket, mark = self._place(keys)
        return ((self.slots[bucket] == mark[:, None]).any(1)
                | (self.slots[self._other(bucket, mark)] == mark[:, None]).any(1))

    def add(self, keys: list[bytes]) -> None:
        """Add keys that are not in yet; call :meth:`has_room` first."""
        if not keys:
            return
        bucket, mark = self._place(keys)
        for turn in range(MAX_ROUNDS):
            _, chosen = np.unique(bucket, return_index=True)  # one key for each bucket at a time
            rows = self.slots[bucket[chosen]]
            free = rows == 0
            slot = np.where(free.any(1), free.argmax(1), turn % SLOTS)
            evicted = rows[np.arange(len(rows)), slot]
            self.slots[bucket[chosen], slot] = mark[chosen]
            waiting = np.ones(len(bucket), bool)
            waiting[chosen] = False
            moved = evicted > 0
            bucket = np.concatenate([bucket[waiting], self._other(bucket[chosen][moved], evicted[moved])])
            mark = np.concatenate([mark[waiting], evicted[moved]])
            if not len(bucket):
                return
        raise OverflowError("the cuckoo filter is too full")

    def discard(self, keys: list[bytes]) -> None:
        """Forget keys that were added before."""
        if not keys:
            return
        for home, mark in zip(*self._place(keys)):
            for bucket in (home, int(self._other(np.array([home]), np.array([mark]))[0])):
                at = np.flatnonzero(self.slots[bucket] == mark)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break
