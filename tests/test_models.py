"""Tests that evaluate models on held-out data and injected anomalies."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col

from rowtide.models import spec_advice, traffic
from rowtide.models.jobs import DurationModel, FailureModel, extract_new_jobs
from rowtide.plans import inputs, insights
from rowtide.specs import Field, load_specs
from tests.brute_force.feeds import (
    get_current_state,
    group_changes_by_key,
    hour_of,
    job_row,
    utc,
)
from tests.helpers import (
    START,
    assert_same_rows,
    envelope,
    record,
    create_records_df,
    collect_rows,
)


def first_inserts(tables):
    inserts = group_changes_by_key(c for c in tables.changes("job_feed") if c.op == "c")
    return [
        (key, history[0].field("dag_id", "text")) for key, history in inserts.items()
    ]


def test_failure_model_auc_and_calibration_on_held_out_jobs(spark, large_sample):
    rows = collect_rows(insights.predict_job_failure(spark, large_sample.folder))
    assert_same_rows([row[:2] for row in rows], first_inserts(large_sample))
    changes = group_changes_by_key(large_sample.changes("job_feed"))
    failed = []
    succeeded = []
    for key, _, probability in rows:
        states = {c.field("state", "text") for c in changes[key]}
        if states & {"failed", "success"}:
            (failed if "failed" in states else succeeded).append(probability)
    succeeded.sort()
    mean_rank = (
        fmean(bisect_left(succeeded, p) + bisect_right(succeeded, p) for p in failed)
        / 2
    )
    assert mean_rank / len(succeeded) >= 0.7
    assert (
        abs(fmean(failed + succeeded) - len(failed) / len(failed + succeeded)) <= 0.03
    )


def test_duration_model_beats_median_baseline_on_held_out_jobs(spark, large_sample):
    past_durations = []
    for rows in group_changes_by_key(
        large_sample.rows("job_archive"), lambda row: row["id"]
    ).values():
        starts, ends = (
            [row[n] for row in rows if row[n]] for n in ("start_date", "end_date")
        )
        if starts and ends and max(ends) > min(starts):
            past_durations.append((max(ends) - min(starts)).total_seconds())
    rows = collect_rows(insights.predict_job_duration(spark, large_sample.folder))
    jobs = {
        key: job_row(c.after)
        for key, c in get_current_state(large_sample.changes("job_feed")).items()
    }
    pairs = [
        (predicted, (jobs[key][5] - jobs[key][4]).total_seconds())
        for key, _, predicted in rows
        if key in jobs and jobs[key][4] and jobs[key][5] and jobs[key][5] > jobs[key][4]
    ]
    baseline = median(past_durations)
    error = fmean(abs(math.log(predicted / actual)) for predicted, actual in pairs)
    assert error <= 0.6 * fmean(abs(math.log(baseline / actual)) for _, actual in pairs)


@pytest.mark.parametrize("history", ["true", "state = 'failed'", "false"])
@pytest.mark.parametrize("kind, upper", [(FailureModel, 1), (DurationModel, math.inf)])
def test_saved_model_scores_all_jobs_for_any_training_set(
    spark, hostile, tmp_path, kind, upper, history
):
    archive = inputs.table(spark, hostile.folder, "job_archive").filter(history)
    kind.train(archive).save(str(tmp_path / "model"))
    jobs = extract_new_jobs(inputs.records(spark, hostile.folder, "job_feed"))
    rows = collect_rows(kind.load(str(tmp_path / "model")).score(jobs))
    assert_same_rows([row[:2] for row in rows], first_inserts(hostile))
    assert all(0 < row[-1] < upper for row in rows)


def test_next_day_forecast_beats_mean_baseline(spark, large_sample):
    day = utc(2025, 1, 4)
    records = large_sample.records("job_feed", "shop_feed")
    actual = Counter((r.topic, hour_of(r.time)) for r in records)
    rows = collect_rows(insights.forecast_feed_volume(spark, large_sample.folder))
    history = Counter(
        r.topic for r in records if day - timedelta(days=6) <= r.time < day
    )
    error = sum(abs(row[3] - actual[row[:2]]) for row in rows)
    assert error <= 0.6 * sum(
        abs(history[row[0]] / 144 - actual[row[:2]]) for row in rows
    )


def test_forecast_covers_every_topic_and_ignores_future_records(spark, hostile):
    day = utc(2025, 1, 3)
    history = Counter(r.topic for r in hostile.records("shop_feed") if r.time < day)
    inactive_topic_df = create_records_df(
        spark, [record(0, None, topic="old", time=utc(1970, 1, 1))]
    )
    records = inputs.read_raw_records(spark, hostile.folder, "shop_feed").unionByName(
        inactive_topic_df
    )
    rows = collect_rows(traffic.forecast_volume(records, day.date()))
    hours = [day + timedelta(hours=n) for n in range(24)]
    expected = [
        (topic, hour, n) for topic, n in {**history, "old": 1}.items() for hour in hours
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row[3] < math.inf for row in rows)
    training_df = records.filter(col("record_time") < day)
    assert_same_rows(traffic.forecast_volume(training_df, date(2025, 1, 3)), rows)


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark):
    injected = {30: "outage", 61: "burst", 85: "mass_delete", 110: "high_lag"}
    rng, records = random.Random(2), []
    for hour in range(6 * 24):
        anomaly = injected.get(hour)
        baseline = rng.gauss(50 + 25 * math.sin(hour * math.tau / 24), 5)
        for _ in range(int(baseline * {"outage": 0, "burst": 6}.get(anomaly, 1))):
            op = (
                "d"
                if rng.random() < (0.8 if anomaly == "mass_delete" else 0.02)
                else "u"
            )
            lag = rng.randrange(200, 400) * (1000 if anomaly == "high_lag" else 1)
            change = envelope(
                op, len(records), {"id": 1}, commit=hour * 3_600_000 - lag
            )
            records.append(
                record(len(records), change, time=START + timedelta(hours=hour))
            )
    anomalies_df = traffic.detect_anomalies(create_records_df(spark, records)).select(
        "hour_start", "finding"
    )
    assert_same_rows(
        anomalies_df,
        [(START + timedelta(hours=n), anomaly) for n, anomaly in injected.items()],
    )


def make_constant_rate_records(hours, per_hour=20):
    times = [START + timedelta(hours=hour) for hour in hours for _ in range(per_hour)]
    return [record(n, None, time=time) for n, time in enumerate(times)]


def test_forecast_learns_hourly_pattern_from_old_records(spark):
    records = create_records_df(
        spark, make_constant_rate_records([day * 24 + 9 for day in range(-60, -40)])
    )
    rows = collect_rows(traffic.forecast_volume(records, START.date()))
    forecast = {hour.hour: value for _, hour, _, value in rows}
    assert forecast[9] > forecast[8] > forecast[20] == 0


def test_long_gap_is_reported_as_single_outage(spark):
    gap_end_hour = 72 + 29 * 24
    records = create_records_df(
        spark,
        make_constant_rate_records(
            [*range(72), *range(gap_end_hour, gap_end_hour + 72)]
        ),
    )
    anomalies_df = traffic.detect_anomalies(records).select(
        "hour_start", "hour_end", "finding", "expected"
    )
    start, end = (START + timedelta(hours=hour) for hour in (72, gap_end_hour))
    assert collect_rows(anomalies_df) == [(start, end, "outage", 29 * 24 * 20)]


def test_detects_high_lag_from_single_change(spark):
    lags = [3_000_000 if hour == 30 else 300 for hour in range(72)]
    records = [
        record(
            n,
            envelope("u", n, {}, commit=n * 3_600_000 - lag),
            time=START + timedelta(hours=n),
        )
        for n, lag in enumerate(lags)
    ]
    anomalies_df = traffic.detect_anomalies(create_records_df(spark, records)).select(
        "hour_start", "finding"
    )
    assert collect_rows(anomalies_df) == [(START + timedelta(hours=30), "high_lag")]


@pytest.mark.parametrize(
    "path, added_since",
    [
        ("shop.orders", ["channel"]),
        ("shop.payments", ["memo"]),
        ("shop.orderdetails", []),
    ],
)
def test_infers_held_out_spec(spark, large_sample, path, added_since):
    declared = {spec.path: spec for spec in inputs.specs(spark, large_sample.folder)}
    # Expect bigint: observed values can't prove that a column will stay within 32 bits.
    held_out = declared.pop(path).retyped(lineNo="bigint", quantity="bigint")
    records = inputs.records(spark, large_sample.folder, "shop_feed")
    fields = spec_advice.suggest_fields(records, list(declared.values()))
    suggested = {
        spec.path: spec for spec in load_specs(spec_advice.to_spec_table(fields))
    }
    assert suggested.keys() == {path, "shop.orders_old", "shop_test.orders"}
    assert suggested[path] == replace(
        held_out, fields=(*held_out.fields, *map(Field, added_since))
    )
    assert suggested["shop_test.orders"].time_field == "placedAt"


@pytest.mark.parametrize("as_key", [dict, lambda row: {"schema": {}, "payload": row}])
def test_infers_primary_and_foreign_keys_without_specs(spark, as_key):
    teams = [("hub.hr.teams", as_key({"team_id": n}), {"team_id": n}) for n in range(5)]
    staff = [
        ("hub.hr.staff", None, {"team_id": n % 5, "badge_no": 700 + n, "floor": n % 3})
        for n in range(40)
    ]
    records = [
        record(n, envelope("c", n, row), key, topic)
        for n, (topic, key, row) in enumerate(teams + staff)
    ]
    fields = spec_advice.suggest_fields(create_records_df(spark, records), [])
    assert_same_rows(
        fields.select("table_path", "field_name", "key_no", "refers_to"),
        [
            ("hr.teams", "team_id", 1, None),
            ("hr.staff", "team_id", None, "hr.teams"),
            ("hr.staff", "badge_no", 1, None),
            ("hr.staff", "floor", None, None),
        ],
    )


def test_spec_suggestions_and_anomaly_detection_handle_hostile_data(spark, hostile):
    suggested = collect_rows(insights.suggest_table_specs(spark, hostile.folder))
    assert {row[0] for row in suggested} == {"shop", "shop_eu.customers"}
    alerts = collect_rows(insights.detect_feed_anomalies(spark, hostile.folder))
    assert alerts and all(None not in row and math.isfinite(row[-1]) for row in alerts)
