"""Hashes of words and of byte windows for many texts at once.

A window's hash is the polynomial sum of its bytes modulo 2**64, taken from
running sums; the multiplier is odd and so has an inverse, which moves every
window to the same origin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 2**64)
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _room(n: int) -> int:
    return max(1 << 16, 1 << int(n).bit_length())


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`sum_hashes` takes the hash of any window."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(MULTIPLIER, _room(len(sums)))[:len(values)],
              out=sums[1:])
    return sums


def sum_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, _room(len(sums)))[starts])


def _word_table() -> bytes:
    """Digits, letters and every byte of a non-ASCII character are kept, A-Z lower-cased, the rest blank."""
    return bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0
                 for b in range(256))


WORD_BYTES = _word_table()


class Words:
    """The words of some texts: their hashes, their places in ``data``, and each text's share of them."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\0".join(texts).translate(WORD_BYTES)
        raw = np.frombuffer(self.data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = raw != 0
        edges = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.hashes = sum_hashes(running_sums(raw), self.starts, self.ends)
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(self.starts, bounds)  # words of text i: bounds[i] to bounds[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; fewer words are one run, none too."""
    if len(words) < size:
        words, size = np.concatenate([words, np.zeros(1, np.uint64)]), len(words) + 1
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = mixed(out * np.uint64(0x100000001B3) + words[i:i + len(out)])
    return out


def chunked(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, in lists of about ``CHUNK_BYTES``; null is empty."""
    size, out = 0, []
    for text in texts:
        out.append((text or "").encode("utf-8"))
        size += len(out[-1])
        if size >= CHUNK_BYTES:
            yield out
            size, out = 0, []
    if out:
        yield out
