"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest

from rowtide.llm import minhash
from rowtide.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import create_df, connected_components, generate_words


def brute_force_clusters(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[n : n + shingle_size]) for n in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    cluster_ids = connected_components(shingles, edges)
    return [
        (key, len(shingles[key]), cluster_ids[key], cluster_ids[key] == key)
        for key, _ in docs
    ]


def make_near_duplicate_docs():
    """Build edited copies around the similarity threshold, a transitive chain and a large cluster."""
    rng, texts = random.Random(1), []
    for seed in range(12):
        for _ in range(8):
            variant = generate_words(seed, 60)
            for position in rng.sample(range(60), rng.randint(0, 4)):
                variant[position] = f"edit{rng.random()}"
            texts.append(variant)
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 9)
    ]
    texts += [
        [*generate_words("crowd", 50), *generate_words(f"own {n}", n % 12)]
        for n in range(80)
    ]
    rng.shuffle(texts)
    return [(3 * n - 50, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "settings", [MinHash(), MinHash(shingle_words=2, block_shingles=1200)]
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, settings):
    docs = make_near_duplicate_docs()
    expected = brute_force_clusters(docs, settings.shingle_words)
    assert 12 < sum(row[-1] for row in expected) < len(docs) - 50
    assert_same_rows(find_near_duplicates(create_df(spark, docs), settings), expected)


def test_large_cluster_merges_in_linear_work_when_hub_is_not_a_member(
    spark, monkeypatch
):
    shared_words = generate_words("crowd", 60)
    tile_row_counts = []
    original_map_groups = minhash.map_groups
    texts = [
        shared_words + generate_words("hub", 25),
        *([*shared_words, f"own{n}"] for n in range(600)),
    ]

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(minhash, "map_groups", spy_map_groups)
    docs_df = create_df(spark, enumerate(map(" ".join, texts)))
    clusters_df = find_near_duplicates(docs_df, MinHash(block_shingles=6000))
    assert collect_rows(
        clusters_df.filter("kept").select("doc_id").orderBy("doc_id")
    ) == [(0,), (1,)]
    assert sum(tile_row_counts) < 4 * len(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_doc = generate_words("long", 150_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "one\n",
        "É",
        "é",
        "a b c d e f",
        "A b c d e",
        "a b c d",
    ]
    texts += [
        "x y x y x y",
        "y x y",
        *map(" ".join, (long_doc, long_doc[9000:], long_doc[:70_000])),
    ]
    docs = [*enumerate(texts), (4, "one\n")]
    clusters_df = find_near_duplicates(
        create_df(spark, [*docs, (None, "one")]), MinHash(shingle_words=2)
    )
    expected = brute_force_clusters(docs, 2)
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        7,
        9,
        10,
        10,
        12,
        12,
        14,
        3,
    ]
    assert_same_rows(clusters_df, [*expected, (None, 1, None, True)])


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    schema = "doc_id long, text string, kept string, id int, row int"
    first_row = (1, "a b", "x", 7, 8)
    other_rows = [(3, None, None, 0, 0), (None, "a b", "z", 1, 1)]
    docs_df = create_df(
        spark, [first_row, first_row, (2, "A b", "y", 1, 1), *other_rows], schema
    )
    assert_same_rows(drop_near_duplicates(docs_df), [first_row, *other_rows])


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(find_near_duplicates(create_df(spark, []))) == []
