"""Word shingles of whole texts as 64-bit numbers.

Words are runs of characters other than ASCII white space, with A-Z lower-cased
and every other character left as it is.  A text's shingle set holds the
distinct runs of ``width`` consecutive words; a text with fewer words has its
whole word sequence as its only shingle, and a text without words has none.

Words are hashed each time they occur.  That takes less time than looking up
their numbers in a store, and leaves nothing behind in a worker that Spark
keeps for later jobs.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of ``text`` (uint64)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(codes))
    total = np.full(len(codes) - span + 1, span, np.uint64)
    for i in range(span):
        total = _mixed(total + codes[i : len(total) + i] * _ODD[i % len(_ODD)])
    return np.unique(total)
