"""64-bit hashes of many parts of a sequence at once."""

from __future__ import annotations

import numpy as np

#: An odd multiplier, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Powers:
    """Powers of the base and of its inverse, extended as longer sequences come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            self.up, self.down = (np.full(2 * n + 1024, base, np.uint64) for base in (BASE, INVERSE))
            self.up[0] = self.down[0] = 1
            self.up, self.down = np.cumprod(self.up), np.cumprod(self.down)


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit integers spread over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def parts(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of ``symbols[start:end]``, equal for equal parts wherever they stand."""
    POWERS.reach(len(symbols))
    terms = (symbols.astype(np.uint64) + np.uint64(1)) * POWERS.up[: len(symbols)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts])
