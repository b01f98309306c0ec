"""Vectorised word splitting and hashing for batches of texts, using NumPy."""

from collections.abc import Sequence

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes in ``left`` element-wise with the values in ``right``. Order matters."""
    return mix64(left * _HASH_MULTIPLIER + right.astype(np.uint64, copy=False))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` consecutive hashes, doubling the covered span at each step."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each value in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(mix64(self._eight_bytes(self.starts, lengths)), lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            block_counts = (lengths[long_words] - 1) // 8
            indices = np.repeat(long_words, block_counts)
            offsets = 8 * (concat_ranges(block_counts) + 1)
            blocks = self._eight_bytes(
                self.starts[indices] + offsets, lengths[indices] - offsets
            )
            block_hashes = combine_hashes(mix64(blocks), -offsets)
            hashes[long_words] += np.add.reduceat(
                block_hashes, np.cumsum(block_counts) - block_counts
            )
        return hashes

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and prefix hashes for words of at least ``prefix_length`` (<= 8) bytes."""
        indices = np.flatnonzero(self.ends - self.starts >= prefix_length)
        return indices, mix64(
            self._eight_bytes(self.starts[indices], np.array(prefix_length))
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )
