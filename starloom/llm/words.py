"""Hashes of words and of runs of words, as arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

from starloom.llm.remembered import Remembered

_ODD = np.uint64(0x9E3779B97F4A7C15)


_hashes = Remembered(xxhash.xxh64_intdigest)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers, unequal ones never."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int32, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return values ^ (values >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbours; none if there are fewer."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(length):
        runs = mixed(runs + hashes[i:i + count])
    return runs
