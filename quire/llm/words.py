"""Words, shingles and MinHash signatures of texts, for use inside tasks.

A word is a maximal run of characters other than space and the control
characters 9 to 13; only the letters A-Z are lower-cased.
"""

from __future__ import annotations

import numpy as np
import xxhash

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 2048


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, in order; empty for null."""
    # bytes.lower touches ASCII letters only; bytes.split splits on exactly
    # the space and control characters that separate words
    words = (text or "").encode("utf-8").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; the whole sequence as
    one run when it is shorter; empty for no words."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    grams = words[:count].copy()
    for k in range(1, size):
        grams = grams * _STEP + words[k : k + count]
    grams ^= grams >> np.uint64(32)
    grams *= _MIX
    grams ^= grams >> np.uint64(29)
    return grams


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``."""
    return np.unique(gram_hashes(word_hashes(text), size))


def minhash(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each row ``(mask, odd multiplier)`` of ``seeds``, the least image of
    the shingles under that mixing of 32-bit values."""
    low = np.full(len(seeds), 0xFFFFFFFF, np.uint32)
    mask, factor = seeds[:, :1], seeds[:, 1:]
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), _CHUNK):
        mixed = (values[None, start : start + _CHUNK] ^ mask) * factor
        np.minimum(low, mixed.min(axis=1), out=low)
    return low


def bin_sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One byte of the least shingle in each of ``bins`` equal ranges of the hash
    space, a power of two; 0 where a range is empty.  ``shingles`` are sorted."""
    sketch = np.zeros(bins, np.uint8)
    at = (shingles >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    sketch[at[first]] = shingles[first] % np.uint64(251) + np.uint64(1)
    return sketch


def minhash_seeds(count: int, seed: int) -> np.ndarray:
    seeds = np.random.default_rng(seed).integers(0, 2**32, (count, 2), dtype=np.uint32)
    seeds[:, 1] |= 1
    return seeds
