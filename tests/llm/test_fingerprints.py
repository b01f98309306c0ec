"""Test that fingerprints estimate Order MinHash similarity: shared k-mers in the same order."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col

from rowtide.llm.fingerprints import OrderMinHash, fingerprint, fingerprint_similarity
from tests.helpers import collect_rows
from tests.llm.helpers import create_df, generate_prose


def compute_similarities(spark, pairs, settings=OrderMinHash()):
    fingerprint_columns = (
        fingerprint(col(name), settings).alias(name) for name in "ab"
    )
    fingerprints_df = create_df(spark, pairs, "a string, b string").select(
        *fingerprint_columns
    )
    return [
        value
        for (value,) in collect_rows(
            fingerprints_df.select(fingerprint_similarity(col("a"), col("b")))
        )
    ]


def exact_similarity(left, right, kmer_size):
    """Return the probability that two random k-mers appear in both texts in the same order.

    Repeated k-mers are distinguished by their occurrence number.
    """

    def index_kmers(text):
        counts, positions = Counter(), {}
        for position in range(len(text) - kmer_size + 1):
            counts[kmer := text[position : position + kmer_size]] += 1
            positions[kmer, counts[kmer]] = position
        return positions

    a, b = index_kmers(left), index_kmers(right)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant_pairs / comb(len(a.keys() | b.keys()), 2)


def test_estimate_approximates_exact_similarity(spark):
    rng = random.Random(2)
    text = generate_prose(1, 70)
    edited = [
        "".join("#" if rng.random() < rate else c for c in text)
        for rate in (0.01, 0.05)
    ]
    half = len(text) // 2
    others = [
        *edited,
        text[half:] + text[:half],
        text + text,
        text[:half],
        generate_prose(2, 70),
    ]
    pairs = [(text, other) for other in others] + [("ab" * 50, "ab" * 100)]
    actual = compute_similarities(spark, pairs, OrderMinHash(kmer_size=5, tuples=2000))
    assert actual == pytest.approx(
        [exact_similarity(*pair, 5) for pair in pairs], abs=0.04
    )


def test_similarity_reflects_full_content_and_order_of_long_texts(spark):
    head, tail, other = (generate_prose(seed, 60_000) for seed in range(3))
    pairs = [
        (head + tail, text)
        for text in (head + tail + ".", tail + head, head + other, other)
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [1, 0.6, 0.2, 0.03], abs=0.15
    )


def test_handles_null_short_and_equal_texts(spark):
    equal = [(None, ""), (None, None), ("é😀", "é😀"), ("é😀", "é😀")]
    unequal = [("", "\0"), ("a", "b"), ("ab", "ba"), ("a" * 8, "a" * 9)]
    assert compute_similarities(spark, equal + unequal) == [1] * 4 + [0] * 4
    assert compute_similarities(spark, []) == []
