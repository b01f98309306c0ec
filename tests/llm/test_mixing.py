"""Test quota allocation against a recursive reference, and sampling against a sequential epoch scan."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from rowtide.llm.mixing import Level, Recipe, allocate_leaf_quotas, mix_corpus
from tests.brute_force.feeds import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import create_df

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens long"


def collect_quotas(spark, supply, recipe):
    leaves_df = create_df(spark, supply.items(), "leaf array<string>, supply long")
    return {
        tuple(leaf): quota
        for leaf, _, quota in collect_rows(allocate_leaf_quotas(leaves_df, recipe))
    }


def expected_quotas(budget, capacities, levels, depth=0):
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children = group_by(capacities, lambda leaf: leaf[depth])
    child_capacities = {
        name: sum(map(capacities.get, leaves)) for name, leaves in children.items()
    }
    weights, shares = {
        name: levels[depth].weights.get(name, 1) for name in children
    }, {}
    while weights:
        rate = (budget - sum(shares.values())) / sum(weights.values())
        capped = {
            name: child_capacities[name]
            for name in weights
            if child_capacities[name] < rate * weights[name]
        }
        shares |= capped or {name: rate * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in shares
        }
    quotas = {}
    for name, leaves in children.items():
        leaf_capacities = {leaf: capacities[leaf] for leaf in leaves}
        quotas |= expected_quotas(shares[name], leaf_capacities, levels, depth + 1)
    return quotas


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    supply = {
        ("web", "en"): 10,
        ("web", "de"): 1000,
        ("books", "en"): 900,
        ("books", "de"): 900,
    }
    supply |= {("code", "en"): 40, ("spam", "en"): 5000}
    levels = [Level("domain", {"spam": 0}), Level("lang", {"books/en": 3})]
    assert collect_quotas(spark, supply, Recipe(levels, tokens=1000)) == {
        ("web", "en"): 10,
        ("web", "de"): 470,
        ("books", "en"): 360,
        ("books", "de"): 120,
        ("code", "en"): 40,
    }


@pytest.mark.parametrize("share", [0.3, 1.5, 4.0])
def test_quotas_match_recursive_reference(spark, share):
    rng = random.Random(share)
    leaves = [
        (d, lang, s) for d in "abc" for lang in ("en", "de", None) for s in "wxyz"
    ]
    supply = {
        leaf: int(rng.lognormvariate(8, 2)) + 1 for leaf in rng.sample(leaves, 25)
    }
    levels = [
        Level("d", {"a": 5, "b": 0.5}),
        Level("l", {"en": 4}),
        Level("s", {"z": 2.5}),
    ]
    capacities = {leaf: 2 * tokens for leaf, tokens in supply.items()}
    expected = expected_quotas(share * sum(supply.values()), capacities, levels)
    actual = collect_quotas(spark, supply, Recipe(levels, share=share, max_epochs=2))
    assert actual == pytest.approx(expected, abs=0.51)


def test_selects_prefix_of_seeded_epoch_order_per_leaf(spark):
    rng = random.Random(7)
    rows = [(n, "big" if n % 10 else "small", rng.randrange(100)) for n in range(1000)]
    docs_df = create_df(spark, rows, TOKEN_COUNT_SCHEMA)
    recipe = Recipe([Level("source")], 24_000, None, 5, seed=9)
    ordered_df = docs_df.selectExpr("*", "explode(sequence(0L, 4L)) AS epoch").orderBy(
        "epoch", expr("xxhash64(xxhash64(9, doc_id), epoch)")
    )
    expected, cumulative_tokens = [], Counter()
    for row in collect_rows(ordered_df):
        if cumulative_tokens[row[1]] + row[2] / 2 <= 12_000:
            expected.append(row)
        cumulative_tokens[row[1]] += row[2]
    assert {(row[1], row[3]) for row in expected} == {
        ("big", 0),
        *(("small", n) for n in range(3)),
    }
    assert_same_rows(
        mix_corpus(docs_df.repartition(3), col("tokens"), recipe), expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "a", 5)] * 2 + [
        (None, "a", 10**12),
        (2, None, 3),
        (3, "a", None),
        (4, "a", -1),
    ]
    schema = f"{TOKEN_COUNT_SCHEMA}, epoch string, leaf int"
    docs_df = create_df(
        spark, [(*row, "old", 7) for row in (*rows, (5, "no tokens", 0))], schema
    )
    mixed_df = mix_corpus(
        docs_df, col("tokens"), Recipe([Level("source")], share=9, max_epochs=2)
    )
    assert_same_rows(mixed_df, [(*row, epoch, 7) for row in rows for epoch in (0, 1)])


def test_empty_input_returns_no_rows(spark):
    recipe = Recipe([Level("source")], tokens=10)
    assert (
        collect_rows(
            mix_corpus(create_df(spark, [], TOKEN_COUNT_SCHEMA), col("tokens"), recipe)
        )
        == []
    )
