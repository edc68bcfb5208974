"""A cuckoo filter over 128-bit digests: small, with deletion, and no false negatives."""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
MAX_KICKS = 500


def _spread(value: int) -> int:
    value = (value ^ (value >> 7)) * 0x5BD1E995 & 0xFFFFFFFF
    return value ^ (value >> 15)


class CuckooFilter:
    """Fingerprints of 16 bits, each in one of two buckets that follow from the digest."""

    def __init__(self, expected: int = 1, table: bytes | None = None):
        if table is None:
            buckets = 1 << max(1, int(expected / SLOTS / 0.85)).bit_length()
            self.slots = np.zeros((buckets, SLOTS), dtype="<u2")
        else:
            self.slots = np.frombuffer(table, dtype="<u2").reshape(-1, SLOTS).copy()
        self.mask = len(self.slots) - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, first ^ (_spread(mark) & self.mask)

    def insert(self, digest: bytes) -> None:
        """Add a digest; a full table raises, and :meth:`build` makes a larger one."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return
        chance = random.Random(digest)
        bucket = second
        for _ in range(MAX_KICKS):
            slot = chance.randrange(SLOTS)
            mark, self.slots[bucket, slot] = int(self.slots[bucket, slot]), mark
            bucket ^= _spread(mark) & self.mask
            free = np.flatnonzero(self.slots[bucket] == 0)
            if len(free):
                self.slots[bucket, free[0]] = mark
                return
        raise OverflowError("cuckoo filter is full")

    def delete(self, digest: bytes) -> None:
        """Take out one insertion of a digest that was inserted."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            held = np.flatnonzero(self.slots[bucket] == mark)
            if len(held):
                self.slots[bucket, held[0]] = 0
                return

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.slots[first] or mark in self.slots[second]

    @classmethod
    def build(cls, digests: list[bytes], room: int = 0) -> CuckooFilter:
        expected = len(digests) + room
        while True:
            made = cls(expected)
            try:
                for digest in digests:
                    made.insert(digest)
                return made
            except OverflowError:
                expected *= 2


def contains_all(tables: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, shards: np.ndarray,
                 digests: np.ndarray) -> np.ndarray:
    """Membership of many digests (rows of 16 bytes) in many filters, laid end to end in ``tables``."""
    mark = np.ascontiguousarray(digests[:, :2]).view("<u2").ravel().astype(np.int64)
    mark[mark == 0] = 1
    low = np.zeros((len(digests), 8), dtype=np.uint8)
    low[:, :6] = digests[:, 2:8]
    mask = sizes[shards] - 1
    first = low.view("<i8").ravel() & mask
    spread = ((mark ^ (mark >> 7)) * 0x5BD1E995) & 0xFFFFFFFF
    second = first ^ ((spread ^ (spread >> 15)) & mask)
    base = offsets[shards]
    return ((tables[base + first] == mark[:, None]) | (tables[base + second] == mark[:, None])).any(axis=1)
