"""Words of texts as bytes, and hashes of word sequences, for operators that compare passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def split_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode().split()


def text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive texts of about ``size`` bytes together, or one that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    bounds = np.flatnonzero(np.diff(ends // size, prepend=0, append=-1)) if len(ends) else []
    for start, end in zip([0, *bounds], [*bounds, len(ends)]):
        if start < end:
            yield slice(start, end)


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes, which depends on the words and their order alone."""
    return span_hashes(words, np.arange(max(0, len(words) - size + 1)), np.arange(size, max(size, len(words) + 1)))


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same hash for the words from each start up to its end."""
    # Sums of word hash times a power of the base; the inverse power takes the position out again.
    powers = np.cumprod(np.full(len(words), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), INVERSE)]))
    found = (sums[ends] - sums[starts]) * back[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in any of the spans."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
