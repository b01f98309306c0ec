"""Order MinHash fingerprints: locality-sensitive hashing for edit distance (Marçais et al., 2019).

Each k-mer of a text is tagged with its occurrence number so that repeats are distinct. For each
hash function, the k-mers with the smallest hashes are selected, sorted by position, and hashed as a
tuple. Two texts match on a tuple only if they share its k-mers *and* have them in the same order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, split, zip_with

from rowtide.llm.columns import text_bytes
from rowtide.llm.words import (
    concat_ranges,
    ngram_hashes,
    mix64,
    combine_hashes,
    run_starts,
)

_SEPARATOR = "-"
_KMERS_PER_BATCH = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch settings: ``tuples`` tuples of ``tuple_size`` k-mers, each ``kmer_size`` code points."""

    kmer_size: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_size, self.tuple_size, self.tuples) < 1:
            raise ValueError("k-mers, tuples and fingerprints need a positive size")


def fingerprint(text: Column, settings: OrderMinHash = OrderMinHash()) -> Column:
    """Return the fingerprint of a whole text: one 32-bit hash per tuple, as hyphen-separated hex.

    The result is deterministic, so identical texts and duplicate rows get the same fingerprint.
    Null is treated as an empty string, and a text shorter than ``kmer_size`` as a single k-mer.
    """
    return fingerprints([text], settings)[0]


def fingerprints(
    texts: Sequence[Column], settings: OrderMinHash = OrderMinHash()
) -> Column:
    """Return an array of each text's :func:`fingerprint`. Duplicates are sketched once per batch."""
    sketcher = _Sketcher(settings)

    def sketch_batch(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        sketches = (
            sketcher.sketch(t.as_py().decode(errors="replace"))
            for t in encoded.dictionary
        )
        hex_sketches = pa.array(
            (s.tobytes().hex(_SEPARATOR, s.itemsize) for s in sketches), pa.string()
        )
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        offsets = np.arange(0, len(encoded) + 1, len(columns))
        return pa.ListArray.from_arrays(offsets, hex_sketches.take(row_major_indices))

    return arrow_udf(sketch_batch, "array<string>")(*map(text_bytes, texts))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuple hashes (0 to 1), or null if either input is null."""
    left_hashes = split(left, _SEPARATOR)
    matches = zip_with(left_hashes, split(right, _SEPARATOR), lambda a, b: a == b)
    return array_size(F.filter(matches, lambda is_match: is_match)) / array_size(
        left_hashes
    )


class _Sketcher:
    def __init__(self, settings: OrderMinHash):
        self._settings = settings
        rng = np.random.default_rng(settings.seed)
        # Multiplying by an odd number permutes the 32-bit integers.
        self._factors = rng.integers(
            0, 2**32, (settings.tuples, 1), np.uint32
        ) | np.uint32(1)
        self._salts = rng.integers(0, 2**64, settings.tuples, np.uint64)

    def sketch(self, text: str) -> np.ndarray:
        """Return one hash per tuple of selected k-mers."""
        kmers = self._kmers(text)
        occurrence_hashes = combine_hashes(kmers, _occurrence_numbers(kmers))
        keys = (occurrence_hashes >> np.uint64(32)).astype(np.uint32)
        positions = np.hstack(
            [
                start + self._least(keys[start : start + _KMERS_PER_BATCH])
                for start in range(0, len(keys), _KMERS_PER_BATCH)
            ]
        )
        if len(keys) > _KMERS_PER_BATCH:
            positions = np.take_along_axis(
                positions, self._least(keys[positions]), axis=1
            )
        tuple_hashes = self._salts
        for next_positions in np.sort(positions, axis=1).T:
            tuple_hashes = combine_hashes(
                tuple_hashes, occurrence_hashes[next_positions]
            )
        return (tuple_hashes >> np.uint64(32)).astype(">u4")

    def _kmers(self, text: str) -> np.ndarray:
        kmer_size = self._settings.kmer_size
        symbols = np.zeros(max(len(text), kmer_size), np.uint64)
        symbols[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        return ngram_hashes(mix64(symbols), kmer_size)

    def _least(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_size`` smallest keys under each permutation."""
        ranks = keys * self._factors
        row_indices = np.arange(len(self._factors))
        positions = []
        for _ in range(min(self._settings.tuple_size, ranks.shape[1])):
            positions.append(ranks.argmin(axis=1))
            ranks[row_indices, positions[-1]] = 2**32 - 1
        return np.stack(positions, axis=1)


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    """Count each k-mer's earlier occurrences. Positions are packed into the low bits to sort once."""
    position_bits = np.uint64(len(kmers).bit_length())
    sorted_keys = np.sort(
        (kmers << position_bits) | np.arange(len(kmers), dtype=np.uint64)
    )
    positions = (sorted_keys & ((np.uint64(1) << position_bits) - np.uint64(1))).view(
        np.int64
    )
    occurrences = np.empty(len(kmers), np.uint64)
    occurrences[positions] = concat_ranges(
        np.diff(run_starts(sorted_keys >> position_bits), append=len(kmers))
    )
    return occurrences
