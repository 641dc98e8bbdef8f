"""A cuckoo filter over 64-bit keys, with all keys of a call handled at once."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_ROUNDS = 400


class CuckooFilter:
    """Remembers keys as 16-bit prints, each in one of two buckets of four slots; keys can be taken out again.

    ``holds`` is true for every key that was added and, by chance, for about
    one in 8,000 others. The second bucket follows from the first one and the
    print, so a print can move without its key. 0 marks a free slot.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @staticmethod
    def of(keys: np.ndarray) -> "CuckooFilter":
        """A filter with room to spare that holds ``keys``."""
        buckets = 2 ** int(np.ceil(np.log2(max(len(keys), 1) / (0.8 * SLOTS) + 1)))
        while True:
            made = CuckooFilter(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    @staticmethod
    def load(data: bytes) -> "CuckooFilter":
        return CuckooFilter(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return prints, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 & len(self.slots) - 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._prints(keys)
        here = self.slots[bucket] == prints[:, None]
        there = self.slots[self._other(prints, bucket)] == prints[:, None]
        return here.any(axis=1) | there.any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that are not in yet; false, with the filter unusable, if they do not all fit."""
        prints, bucket = self._prints(keys)
        draw = np.random.default_rng(len(keys))
        for _ in range(_ROUNDS):
            if not len(prints):
                return True
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            turn = np.arange(len(bucket)) - np.repeat(first, np.diff(np.r_[first, len(bucket)]))
            taken = self.slots[bucket] != 0
            room = SLOTS - taken.sum(axis=1)
            fits = turn < room
            free = np.argsort(taken[fits], axis=1, kind="stable")
            self.slots[bucket[fits], free[np.arange(len(free)), turn[fits]]] = prints[fits]
            # In each full bucket one print takes a random slot and the one it ousts moves on; so do all others.
            ousts = ~fits & (turn == room)
            slot = draw.integers(0, SLOTS, ousts.sum())
            ousted = self.slots[bucket[ousts], slot].copy()
            self.slots[bucket[ousts], slot] = prints[ousts]
            prints[ousts] = ousted
            prints, bucket = prints[~fits], bucket[~fits]
            bucket = self._other(prints, bucket)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added; each clears one slot with its print."""
        prints, bucket = self._prints(keys)
        for mark, here, there in zip(prints.tolist(), bucket.tolist(), self._other(prints, bucket).tolist()):
            at = here if mark in self.slots[here] else there
            self.slots[at, np.flatnonzero(self.slots[at] == mark)[0]] = 0
