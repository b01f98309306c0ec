"""Grade documents with an ordinal regression model over hashed text features.

A document's features are the relative frequencies of its words, stems and word shapes (``Aa,``,
``A!``), its length and its duplicate n-gram ratios. The model is fitted on a bounded sample of
rated documents; scoring is a single pass over all documents, without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from rowtide.frames import named
from rowtide.llm.columns import nest_columns, text_bytes, unnest_columns
from rowtide.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from rowtide.llm.tasks import Rows, iter_chunks, map_rows, iter_rows
from rowtide.llm.words import Words, ngram_hashes, combine_hashes, run_starts
from rowtide.storage.scratch import Workspace

_FEATURE_BITS = np.uint64(40)
_LENGTH_CLASSES = 8
_REPEAT_NGRAM_SIZES = (1, 2, 5)
# Approximate stems with byte prefixes so that weights generalise across forms of a word.
_STEM_BYTES = (5, 7)
# Term features saturate at this frequency. Rarer terms count less, limiting noise in long texts.
_FULL_RATE = 0.01
# Scale up ratio features so that the penalty favours them over the many words they correlate with.
_SHARE_SCALE = 3.0

_UPPER, _LOWER, _DIGITS, _MARKS = (
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.digits,
        string.punctuation,
    )
)
_TO_PLAIN = bytes.maketrans(_UPPER + _MARKS, _LOWER + b" " * len(_MARKS))
_TO_SHAPE = bytes.maketrans(
    _UPPER + _DIGITS + _LOWER + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: sorted feature hashes, their non-zero weights and the grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and grade. Blank texts get the lowest grade."""
        rows, features, values = _extract_features(texts)
        indices = np.searchsorted(self.features, features)
        known = np.append(self.features, -1)[indices] == features
        scores = np.bincount(
            rows[known], self.weights[indices[known]] * values[known], len(texts)
        )
        tails = tail_probabilities(scores, self.thresholds)[:, :-1]
        tails[[not text.strip() for text in texts], 1:] = 0
        return tails


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    sample_size: int = 10_000,
    sample_bytes: int = 64 << 20,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model to ``ratings``: an id column and a ``grade`` from 0 (worst) to ``n_grades - 1``.

    Rated documents are sampled in ascending hash order, up to ``sample_size`` documents and
    ``sample_bytes`` of text, skipping any larger than a tenth of ``sample_bytes``. Ratings with a
    null or unknown id or an out-of-range grade are ignored, and an id with several ratings gets the
    lowest. Rows are deduplicated. With no valid ratings, every non-blank text gets the top grade.
    """
    if n_grades < 2:
        raise ValueError("a scale needs at least two grades")
    doc_id = named(id_column).alias("id")
    text = text_bytes(named(text_column))
    texts = docs.select(doc_id, xxhash64(text).alias("digest"), text.alias("text"))
    grades = (
        ratings.select(doc_id, col("grade").cast("int"))
        .filter(col("grade").between(0, n_grades - 1))
        .groupBy("id")
        .agg(F.min("grade").alias("grade"))
    )
    doc_sizes = texts.withColumn("size", length("text")).drop("text").distinct()
    candidates = doc_sizes.filter(col("size").between(1, sample_bytes // 10)).join(
        grades, "id"
    )
    sort_keys = (xxhash64("id"), "digest")
    sampled_ratings = (
        candidates.orderBy(*sort_keys)
        .limit(sample_size)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("total") <= sample_bytes)
    )
    sample = texts.join(broadcast(sampled_ratings), ["id", "digest"])
    examples = sample.select(
        xxhash64("id", "digest").alias("draw"), "grade", "text"
    ).distinct()
    schema = "draw long, grade int, features binary, values binary"
    with Workspace(docs.sparkSession, "quality") as workspace:
        training_data = workspace.store(map_rows(examples, _featurise_rows, schema))
        if training_data.isEmpty():
            return QualityModel(
                np.zeros(0, np.int64), np.zeros(0), np.full(n_grades - 1, -np.inf)
            )
        features, matrix, labels = _collect_training_data(training_data)
    weights, thresholds = fit_cumulative_link(matrix, labels, n_grades, penalty)
    return QualityModel(features[weights != 0], weights[weights != 0], thresholds)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns without dropping any rows.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least
    ``min_probability``. Existing columns with these names are replaced. Scores depend only on the
    full text, so duplicate rows get the same result; null or blank text gets the lowest grade.
    Empty input returns no rows.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(f"the model has no grade {min_grade}")

    def grade_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(iter_rows([pa.record_batch({"text": texts})]))
        tails = np.concatenate(
            [model.tails([text for (text,) in chunk]) for chunk in chunks]
        )
        columns = [tails[:, 1:].sum(axis=1), tails[:, min_grade]]
        return pa.StructArray.from_arrays(columns, ["expected", "tail"])

    base_udf = arrow_udf(grade_batch, "struct<expected: double, tail: double>")
    output_columns = {
        "expected_grade": col("grade.expected"),
        "tail_probability": col("grade.tail"),
        "kept": col("grade.tail") >= min_probability,
    }
    # Prevent pushdown of filters on the result, which would evaluate the UDF twice per text.
    udf = base_udf.asNondeterministic()
    return unnest_columns(
        nest_columns(docs, grade=udf(text_bytes(named(text_column)))), output_columns
    )


def _featurise_rows(rows: Rows) -> Rows:
    for chunk in iter_chunks(rows):
        text_indices, features, values = _extract_features(
            [text for _, _, text in chunk]
        )
        order = np.argsort(text_indices, kind="stable")
        entries = np.split(
            order, np.searchsorted(text_indices[order], np.arange(1, len(chunk)))
        )
        for (key, grade, _), idx in zip(chunk, entries):
            yield key, grade, features[idx].tobytes(), values[idx].astype(
                np.float32
            ).tobytes()


def _collect_training_data(
    examples: DataFrame,
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the distinct features, feature matrix and grades, streaming features by partition."""
    metadata = examples.selectExpr("draw", "grade", "length(values) DIV 4").collect()
    keys, grades, sizes = zip(*sorted(metadata))
    slices = {
        key: slice(end - n, end) for key, n, end in zip(keys, sizes, accumulate(sizes))
    }
    features = np.empty(sum(sizes), np.int64)
    for key, hashes in examples.select("draw", "features").toLocalIterator():
        features[slices[key]] = np.frombuffer(hashes, np.int64)
    features.sort()
    features = features[run_starts(features)]
    # Read the sample again to avoid holding both its hashes and their column indices in memory.
    columns = np.empty(sum(sizes), np.int32)
    values = np.empty(sum(sizes), np.float32)
    for key, _, hashes, row_values in examples.toLocalIterator():
        columns[slices[key]] = np.searchsorted(
            features, np.frombuffer(hashes, np.int64)
        )
        values[slices[key]] = np.frombuffer(row_values, np.float32)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return features, SparseRows(rows, columns, values), np.array(grades)


def _extract_features(texts: Sequence[bytes]) -> SparseRows:
    """Build a sparse feature matrix with one row per text and feature hashes as column indices."""
    words = Words([text.translate(_TO_PLAIN) for text in texts])
    text_indices = words.owners()
    hashes = words.hashes()
    all_rows = np.arange(len(texts))
    lengths = np.diff(words.bounds)
    parts = [_word_shape_features(texts)]
    for word_selector, term_hashes in (
        (slice(None), hashes),
        *map(words.stems, _STEM_BYTES),
    ):
        rows, features, counts = _count_hashes(text_indices[word_selector], term_hashes)
        parts.append(
            (
                rows,
                features,
                np.sqrt(np.minimum(counts / lengths[rows] / _FULL_RATE, 1)),
            )
        )

    # Document-level features use the lowest columns, where hash collisions are very unlikely.
    length_buckets = np.minimum(
        np.log2(lengths + 1).astype(np.int64), _LENGTH_CLASSES - 1
    )
    parts.append((all_rows, length_buckets, np.full(len(texts), _SHARE_SCALE)))
    for size in _REPEAT_NGRAM_SIZES:
        ngrams = ngram_hashes(hashes, size)
        valid_starts = np.flatnonzero(
            text_indices[: len(ngrams)] == text_indices[size - 1 :]
        )
        rows, _, counts = _count_hashes(
            text_indices[valid_starts], ngrams[valid_starts]
        )
        duplicate_ratios = np.bincount(rows, counts - 1, len(texts)) / np.maximum(
            lengths, 1
        )
        nonzero_rows = np.flatnonzero(duplicate_ratios)
        column = np.full(len(nonzero_rows), _LENGTH_CLASSES + size)
        parts.append(
            (nonzero_rows, column, _SHARE_SCALE * duplicate_ratios[nonzero_rows])
        )
    return SparseRows(*map(np.concatenate, zip(*parts)))


def _word_shape_features(texts: Sequence[bytes]) -> SparseRows:
    """Return scaled square roots of word shape frequencies, collapsing character class runs."""
    char_classes = (
        np.frombuffer(text.translate(_TO_SHAPE), np.uint8) for text in texts
    )
    shapes = Words([codes[run_starts(codes)].tobytes() for codes in char_classes])
    hashes = shapes.hashes()
    rows, features, counts = _count_hashes(
        shapes.owners(), combine_hashes(hashes, hashes)
    )
    return SparseRows(
        rows, features, _SHARE_SCALE * np.sqrt(counts / np.diff(shapes.bounds)[rows])
    )


def _count_hashes(text_indices: np.ndarray, hashes: np.ndarray) -> SparseRows:
    """Count the occurrences of each hash in each text."""
    high_bits = text_indices.astype(np.uint64) << _FEATURE_BITS
    keys = np.sort(high_bits | (hashes >> (np.uint64(64) - _FEATURE_BITS))).view(
        np.int64
    )
    starts = run_starts(keys)
    bits = int(_FEATURE_BITS)
    distinct_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    return SparseRows(distinct_keys >> bits, distinct_keys & (2**bits - 1), counts)
