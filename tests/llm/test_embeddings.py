"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest

from rowtide.llm import embeddings
from rowtide.llm.embeddings import ProjectionPasses, find_near_duplicate_vectors
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import create_df, connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
HIGH_RECALL_PASSES = ProjectionPasses(miss_rate=1e-6, window=40, block_size=48)


@pytest.mark.parametrize(
    "settings",
    [
        ProjectionPasses(),
        HIGH_RECALL_PASSES,
        replace(HIGH_RECALL_PASSES, sample_size=0),
    ],
)
def test_matches_brute_force_when_cluster_exceeds_window(spark, settings):
    rng = np.random.default_rng(1)
    borderline = rng.normal(np.repeat(rng.normal(size=(60, 24)), 5, axis=0), 0.33)
    cluster = rng.normal(rng.normal(size=24), rng.exponential(0.12, (250, 1)))
    vectors = rng.permutation([*borderline, *cluster, *borderline[:30], *cluster[:5]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in labels.items()
    ]
    df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_same_rows(find_near_duplicate_vectors(df, settings), expected)


def test_pairs_without_shared_prefix_are_counted_once(spark):
    # With two passes, many similar pairs never share a prefix. The window covers all vectors, so
    # each of those pairs is a candidate twice.
    settings = ProjectionPasses(threshold=0.3, miss_rate=0.2, window=200, block_size=48)
    vectors = np.random.default_rng(3).normal(size=(120, 24))
    assert settings.passes(len(vectors)) == 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = list(
        enumerate(((unit_vectors @ unit_vectors.T >= 0.3).sum(axis=1) - 1).tolist())
    )
    result_df = find_near_duplicate_vectors(
        create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), settings
    )
    assert_same_rows(result_df.select("vec_id", "n_links"), expected)


def test_dense_cluster_scales_linearly(spark, monkeypatch):
    cluster = np.random.default_rng(2).normal(np.ones(24), 0.02, (4000, 24))
    original_tiles, row_counts = embeddings._tiles, []

    def spy_on_tiles(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    result_df = find_near_duplicate_vectors(
        create_df(spark, enumerate(cluster.tolist()), VECTOR_SCHEMA), HIGH_RECALL_PASSES
    )
    assert collect_rows(result_df.select("n_links", "component_id").distinct()) == [
        (3999, 0)
    ]
    assert sum(row_counts) < 8 * len(cluster) * HIGH_RECALL_PASSES.passes(len(cluster))


def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    cases = [(n, vector, 0, n) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1e300, 0.0], 3, 20),
        (21, [1e-300, -0.0], 3, 20),
        (22, [1.0, 0.1], 3, 20),
        (22, [1.0, 0.1], 3, 20),
        (23, [-1.0, 0.0], 0, 23),
        (24, [1.0, 0.0, 0.0], 0, 24),
        (25, [1.0] * 5000, 1, 25),
        (26, [2.0] * 5000, 1, 25),
        (None, [1.0, 0.1], 0, None),
    ]
    df = create_df(
        spark,
        [(*case[:2], "x", 1) for case in cases],
        f"{VECTOR_SCHEMA}, id string, kept int",
    )
    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in cases
    ]
    assert_same_rows(find_near_duplicate_vectors(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)))
        == []
    )
