"""Plain-Python versions of the hashing tokenizer and TF-IDF, used as
independent references in tests."""

from __future__ import annotations

import math
import re

from quire.functions.text import english_stop_words


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86_32 with signed result."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 2000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    s = re.sub(r"[^a-zA-Z \t\n\x0b\f\r]+", " ", text).lower()
    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    if s != "":
        while parts and parts[-1] == "":
            parts.pop()
    stop = set(english_stop_words())
    return [t for t in parts if t not in stop]


def cosine(a: dict, b: dict) -> float:
    na = math.sqrt(sum(v * v for v in a.values()))
    nb = math.sqrt(sum(v * v for v in b.values()))
    if na * nb == 0:
        return 0.0
    return sum(v * b.get(k, 0.0) for k, v in a.items()) / (na * nb)


def top_k(scores: dict, k: int) -> list:
    """``(name, rounded score)`` of the ``k`` best, ties by name."""
    ranked = sorted(((n, round(s, 6)) for n, s in scores.items()), key=lambda kv: (-kv[1], kv[0]))
    return ranked[:k]
