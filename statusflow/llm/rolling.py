"""Hashes of any stretch of bytes in constant time, over a batch of texts at once.

Every byte has a random 64-bit code; the hash of a stretch is the sum of its codes times
powers of an odd number, modulo 2**64.  With the sums up to each position kept, a stretch
costs one subtraction, and a multiplication by an inverse power makes it independent of
where it stands.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240607)
CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, with A-Z as a-z.
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse."""
    if len(_powers[sign]) < n:
        base = BASE if sign == 1 else pow(BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps, dtype=np.uint64)
    return _powers[sign][:n]


def mixed(codes: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit codes."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


class Rolling:
    """Stretch hashes of ``data`` (unsigned bytes)."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = CODES) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` up to before ``ends``."""
        return (self.sums[ends] - self.sums[starts]) * powers(len(self.sums), -1)[starts]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` bytes."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * powers(n, -1)


class Words:
    """Words of a batch of texts: ``hashes``, and ``doc``, the text each stands in."""

    def __init__(self, texts: list[str | None], codes: np.ndarray = CODES) -> None:
        encoded = [(text or "").encode() for text in texts]
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        self.ends = np.cumsum([len(x) + 1 for x in encoded])
        blank = np.concatenate([[True], BLANKS[self.data]])
        turns = np.flatnonzero(blank[1:] != blank[:-1])
        self.starts, stops = turns[::2], turns[1::2]
        self.hashes = mixed(Rolling(self.data, codes).of(self.starts, stops))
        self.doc = np.searchsorted(self.ends, self.starts, "right")

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and the text of each; a text with fewer
        words has one run of them all."""
        n = max(0, len(self.hashes) - size + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(size):
            runs = runs * np.uint64(BASE) + self.hashes[i : n + i]
        whole = self.doc[:n] == self.doc[size - 1 : n + size - 1]
        counts = np.bincount(self.doc, minlength=len(self.ends))
        short = np.flatnonzero((counts > 0) & (counts < size))
        firsts = np.searchsorted(self.doc, short)
        few = [self.hashes[a : a + c].tobytes() for a, c in zip(firsts, counts[short])]
        tails = np.array([hash_of_bytes(x) for x in few], np.uint64)
        return (
            np.concatenate([mixed(runs[whole]), tails]),
            np.concatenate([self.doc[:n][whole], short]),
        )


def hash_of_bytes(data: bytes) -> int:
    """Hash of a short string, apart from those of stretches."""
    codes = np.frombuffer(data, np.uint8)
    total = (CODES[codes] * powers(len(codes) + 7)[7:]).sum(dtype=np.uint64)
    return int(mixed(np.array([total ^ np.uint64(len(codes))]))[0])
