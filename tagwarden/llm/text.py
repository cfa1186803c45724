"""Word splitting and hashing of UTF-8 texts inside Python tasks.

Both splitters work on bytes: ``bytes.lower`` changes A-Z only and ``bytes.split``
cuts at the ASCII white space 0x09-0x0D and 0x20 only, whatever else a text holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_NOT_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def space_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but white space."""
    return text.lower().split() if text else []


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NOT_ALNUM).split() if text else []


def values(batch: pa.Array, rows: int = 200) -> Iterator:
    """The Python values of an Arrow array, a few rows at a time: workers are kept and so is their peak memory."""
    for start in range(0, len(batch), rows):
        yield from batch.slice(start, rows).to_pylist()


class WordHashes(dict):
    """64-bit hashes of words, remembering those met lately."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit hashes of ordered pairs of hashes; ``salt`` tells kinds of pairs apart."""
    mixed = (left ^ (left >> np.uint64(29))) * _ODD + right + np.uint64(salt)
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD
