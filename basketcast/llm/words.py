"""Words of many texts at once, as numbers.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F], np.uint64)


@dataclass
class Words:
    """``codes`` numbers the words of all texts by their place in ``distinct``; text i has ``ends[i-1]:ends[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.append(0, self.ends[:-1]).astype(np.int64)[:len(self.ends)]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.ends)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in all tasks."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word, for each text."""
        sums = np.append(0, np.cumsum(values[self.codes]))
        return sums[self.ends] - sums[self.starts]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts (null: empty) into words; ``lower`` makes A-Z small first."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if lower:
        texts = pc.ascii_lower(texts)
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy().astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    empty = np.flatnonzero(pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False))
    real = codes != (empty[0] if len(empty) else -1)
    before = np.append(0, np.cumsum(real))
    return Words(coded.dictionary, codes[real], before[offsets[1:] - offsets[0]])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(values: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring values within each text, and where the shingles of each text end.

    The hash of a shingle stands at the place of its first value; a text of fewer values has none.
    """
    counts = np.maximum(np.diff(ends, prepend=0) - size + 1, 0)
    new_ends = np.cumsum(counts)
    if not len(ends) or not new_ends[-1]:
        return np.zeros(0, np.uint64), new_ends
    whole = np.zeros(len(values) - size + 1, np.uint64)
    for k in range(size):
        whole += values[k:k + len(whole)] * MIXERS[k]
    starts = np.append(0, ends[:-1])
    at = np.repeat(starts - new_ends + counts, counts) + np.arange(new_ends[-1])
    return scramble(whole[at]), new_ends
