"""Hashes of word and term numbers in numpy."""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Iterable[str], n: int) -> np.ndarray:
    """The same 32-bit number for the same word in every process."""
    return np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint32, n)


def wide_word_hashes(words: Iterable[str], n: int) -> np.ndarray:
    """As ``word_hashes``, with signed 64-bit numbers, which whole vocabularies share without clashes."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, n).view(np.int64)
