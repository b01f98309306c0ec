"""Tests that sketches and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from rowtide.operators import routing, sketches
from rowtide.plans import audits, inputs
from rowtide.plans.routing import sample_row_histories
from tests.brute_force.audits import CHANGE_FEEDS, lag_of
from tests.brute_force.feeds import group_by
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(params=["hostile", "large_sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_keyed_records(tables, *feeds):
    return [r for r in tables.records(*feeds) if r.key is not None]


def assert_key_count_estimate(records, record_count, estimate):
    exact_count = len({r.key for r in records})
    assert record_count == len(records)
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_changed_rows_per_day_and_overall(spark, tables):
    records = get_keyed_records(tables, *CHANGE_FEEDS)
    expected_groups = group_by(records, lambda r: (r.topic, r.time.date()))
    expected_groups |= group_by(records, lambda r: (r.topic, None))
    rows = collect_rows(audits.approx_changed_rows(spark, tables.folder))
    assert_same_rows([row[:2] for row in rows], expected_groups)
    for row in rows:
        assert_key_count_estimate(expected_groups[row[:2]], *row[2:])


def test_daily_sketches_estimate_changed_rows_over_date_range(spark, tables):
    start_date = date(2025, 1, 1)
    end_date = date(2025, 1, 2)
    daily_sketches = sketches.build_daily_key_sketches(
        inputs.read_raw_records(spark, tables.folder, "job_feed")
    )
    [(_, *counts)] = collect_rows(
        sketches.estimate_changed_rows_between(daily_sketches, start_date, end_date)
    )
    in_range = [
        r
        for r in get_keyed_records(tables, "job_feed")
        if start_date <= r.time.date() <= end_date
    ]
    assert_key_count_estimate(in_range, *counts)


def test_quantile_estimates_are_within_rank_tolerance(spark, tables):
    by_topic = group_by(tables.changes(*CHANGE_FEEDS), lambda c: c.topic)
    metrics = {"value_bytes": lambda c: len(c.value), "lag_ms": lag_of}
    rows = collect_rows(audits.approx_record_quantiles(spark, tables.folder))
    keys = [
        (topic, name, pct)
        for topic in by_topic
        for name in metrics
        for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], keys)
    for topic, name, pct, n, estimate in rows:
        values = sorted(map(metrics[name], by_topic[topic]))
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * n / 100 <= max_rank + tolerance


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, tables):
    reported = group_by(
        collect_rows(audits.approx_hot_keys(spark, tables.folder)), lambda row: row[0]
    )
    for topic, records in group_by(
        get_keyed_records(tables, *CHANGE_FEEDS), lambda r: r.topic
    ).items():
        exact_counts, n = Counter(r.key_text for r in records), len(records)
        hot_keys = {key for key, count in exact_counts.items() if count >= 0.01 * n}
        assert hot_keys <= {row[1] for row in reported[topic]}
        for _, key, total, estimate in reported[topic]:
            assert total == n and exact_counts[key] >= 0.005 * n
            assert abs(estimate - exact_counts[key]) <= 0.005 * n


def test_sample_contains_full_history_for_ten_percent_of_keys(spark, tables):
    records = {r.place: r for r in get_keyed_records(tables, "job_feed")}
    rows = collect_rows(sample_row_histories(spark, tables.folder))
    sampled_keys = {records[row[:2]].key for row in rows}
    all_keys = {r.key for r in records.values()}
    assert_same_rows(
        rows,
        [(*r.place, r.key_text) for r in records.values() if r.key in sampled_keys],
    )
    assert (
        abs(len(sampled_keys) - len(all_keys) / 10)
        <= 1.5 * math.sqrt(len(all_keys)) + 1
    )

    partition_df = inputs.read_raw_records(spark, tables.folder, "job_feed").filter(
        "record_partition = 1"
    )
    resampled_keys = {
        key
        for (key,) in collect_rows(
            routing.sample_keys(partition_df, 10).select("record_key")
        )
    }
    assert (
        resampled_keys
        == {r.key for r in records.values() if r.partition == 1} & sampled_keys
    )
