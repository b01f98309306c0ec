"""Tests that skew-resistant operators spread hot keys across tasks and match naive results."""

import random
from functools import partial
from itertools import groupby, pairwise
from statistics import fmean, median

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from rowtide.frames import lookup_join
from rowtide.operators import distributions, number_runs
from rowtide.operators.graphs import resolve_chains, find_connected_components
from rowtide.operators.ordered import numeric_order_window
from rowtide.storage.scratch import Workspace
from tests.brute_force.shop import resolve_chain
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


def create_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


@pytest.mark.parametrize("slice_bits", [0, 4, 40])
def test_sliced_window_matches_native_window(spark, slice_bits):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([*["hot"] * 3, "cold", None, f"lone{n}"]),
            n,
            rng.choice([None, -2, 9]),
        )
        for n in rng.sample(range(-400, 400), 300)
    ]
    df = create_df(spark, rows, "key", "n", "value")
    value = col("value")
    window = numeric_order_window(["key"], "n", slice_bits)
    annotate = partial(
        window.annotate,
        df,
        previous={"a": value},
        following={"b": value},
        sum_before={"c": value},
        max_before={"d": value * col("n")},
        total={"e": value},
    )
    ordered_window = Window.partitionBy("key").orderBy("n")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        lag(value).over(ordered_window),
        lead(value).over(ordered_window),
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value * col("n")).over(preceding_window),
        F.sum(value).over(Window.partitionBy("key")),
    )
    expected = collect_rows(expected_df)
    assert_same_rows(annotate(), expected)
    assert_same_rows(
        annotate(where="a < b"), [row for row in expected if row[3:5] == (-2, 9)]
    )
    assert_same_rows(
        window.with_max_before(df.dropna(subset="key"), "d", value * col("n")),
        [(*row[:3], row[6]) for row in expected if row[0] is not None],
    )


@pytest.mark.parametrize("slice_bits", [0, 2, 5, 40])
def test_runs_are_found_across_slices(spark, slice_bits):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"lone{n}"]),
            n,
            rng.choice([None, None, 1, 1, 2]),
        )
        for n in rng.sample(range(-400, 400), 600)
    ]
    expected = []
    for key in {key for key, _, _ in rows}:
        sorted_rows = sorted(row[1:] for row in rows if row[0] == key)
        starts = [next(run) for _, run in groupby(sorted_rows, lambda row: row[1])]
        expected += [
            (key, *start, *prev_start)
            for prev_start, start in pairwise([(None, None), *starts])
        ]
    df = create_df(spark, rows, "key", "n", "value")
    value = col("value")
    window = numeric_order_window(["key"], "n", slice_bits)
    assert_same_rows(
        window.run_starts(df, value, {"a": col("n"), "b": value}), expected
    )


def test_hot_key_is_distributed_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(40_000).withColumn("key", col("id") * 0)
    window = numeric_order_window(["key"], "id", 8)
    for result in (
        window.annotate(df, previous={"out": col("id")}),
        window.annotate(df, sum_before={"out": lit(1)}),
        window.with_row_number(df, "out"),
        window.run_starts(df, col("id"), previous={"out": col("id")}),
    ):
        partition_counts = result.groupBy(spark_partition_id()).agg(F.count("out"))
        assert max(count for _, count in collect_rows(partition_counts)) < 16_000


def test_lookup_join_against_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(90_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key", "id")
    key_counts = df.groupBy("key").count()
    result = lookup_join(df, key_counts, ["key"]).agg(F.sum("count"), F.max("id"))
    assert collect_rows(result) == [(30_000**2 + 60_000, 89_999)]
    assert "skew=true" in get_executed_plan(result)


def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark):
    numbers = [-5, 0, 1, 17, 2**40]
    df = create_df(spark, [(key, n) for key in "ab" for n in numbers], "key", "n")
    expected = [
        (key, n, row_number)
        for key in "ab"
        for row_number, n in enumerate(numbers, start=1)
    ]
    assert_same_rows(
        numeric_order_window(["key"], "n", 2).with_row_number(df, "place"), expected
    )


def test_ranges_and_gaps_across_bitmap_word_boundaries(spark):
    max_long = 2**63 - 1
    numbers = [-2, -1, 0, 63, 64, 64, *range(127, 400), 401, max_long - 1, max_long]
    df = create_df(spark, [("k", n) for n in numbers], "key", "n")
    ranges = [
        (-2, 0, None),
        (63, 64, 62),
        (127, 399, 62),
        (401, 401, 1),
        (max_long - 1, max_long, max_long - 403),
    ]
    gaps = [
        (1, 62, 62),
        (65, 126, 62),
        (400, 400, 1),
        (402, max_long - 2, max_long - 403),
    ]
    assert_same_rows(
        number_runs.find_consecutive_ranges(df, ["key"], "n").drop("key"), ranges
    )
    assert_same_rows(number_runs.find_gaps(df, ["key"], "n").drop("key"), gaps)


@pytest.mark.parametrize("size", [1, 2, 100, 101])
def test_quantiles_are_exact(spark, size):
    values = sorted(random.Random(size).choices(range(-40, 40), k=size))
    df = create_df(spark, [("k", value) for value in values], "key", "v")
    counts = df.groupBy("key", "v").agg(F.count("*").alias("frequency"))
    summary = distributions.with_ranks(counts, ["key"], "v", 3).agg(
        distributions.nearest_rank_percentile("v", 95),
        distributions.median("v"),
        distributions.mean("v"),
    )
    rank = -(-95 * size // 100)
    assert_same_rows(
        summary, [(values[rank - 1], float(median(values)), fmean(values))]
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    links = {n: n + 1 for n in range(70)}
    links |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 105: 3}
    resolved_df = resolve_chains(
        create_df(spark, links.items(), "node", "next"), Workspace(spark, "chains")
    )
    assert_same_rows(
        resolved_df,
        [(node, links[node], *resolve_chain(links, node)) for node in links],
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 260)]
    edges = [(max(edge), min(edge)) for edge in [*zip(path, path[1:]), *star]]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 500]
    ]
    with Workspace(spark, "stars") as workspace:
        assert_same_rows(
            find_connected_components(
                create_df(spark, edges, "high", "low"), workspace
            ),
            expected,
        )
    assert not workspace.location.exists()
