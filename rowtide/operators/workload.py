"""Scheduler workload metrics, computed from the replicated or landed job table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, unix_micros, when

from rowtide.functions.times import utc_day
from rowtide.operators import distributions
from rowtide.operators.ordered import numeric_order_window

_MICROS_PER_SECOND = 1e6
# Bucket widths: about 17 seconds for durations and about a minute for a host's timeline.
_DURATION_SLICE_BITS = 24
_TIMELINE_SLICE_BITS = 26


def compute_run_statistics(jobs_df: DataFrame) -> DataFrame:
    """Aggregate runs, outcomes and durations by DAG and UTC start day. Expects one row per job."""
    group_keys = ("dag_id", "start_day")
    duration_micros = unix_micros("end_date") - unix_micros("start_date")
    count_exprs = {
        "run_count": count("*"),
        "success_count": count_if(col("state") == "success"),
        "failed_count": count_if(col("state") == "failed"),
        "open_count": count_if(col("end_date").isNull()),
    }
    histogram_df = (
        jobs_df.withColumn("start_day", utc_day(col("start_date")))
        .withColumn("micros", when(duration_micros >= 0, duration_micros))
        .groupBy(*group_keys, "micros")
        .agg(
            count("micros").alias("frequency"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    return (
        distributions.with_ranks(
            histogram_df, group_keys, "micros", _DURATION_SLICE_BITS
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            (distributions.mean("micros") / _MICROS_PER_SECOND).alias("mean_seconds"),
            (distributions.median("micros") / _MICROS_PER_SECOND).alias(
                "median_seconds"
            ),
            (F.max("micros") / _MICROS_PER_SECOND).alias("max_seconds"),
        )
    )


def compute_peak_concurrency(versions_df: DataFrame) -> DataFrame:
    """Compute each host's peak job concurrency, the time of its first peak and its total busy time.

    A job occupies a host from its earliest start (inclusive) to its latest end or heartbeat on that
    host (exclusive). Concurrency is a running sum over those start and end events.
    """
    intervals_df = (
        versions_df.dropna(subset=["id", "hostname"])
        .groupBy("id", "hostname")
        .agg(
            unix_micros(F.min("start_date")).alias("since"),
            unix_micros(F.max(greatest("end_date", "latest_heartbeat"))).alias("until"),
        )
        .filter("since < until")
    )
    deltas_df = (
        intervals_df.selectExpr(
            "hostname", "stack(2, since, 1, until, -1) AS (instant, step)"
        )
        .groupBy("hostname", "instant")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step > 0)").alias("started"))
    )
    timeline_df = numeric_order_window(
        ["hostname"], "instant", _TIMELINE_SLICE_BITS
    ).annotate(
        deltas_df,
        sum_before={"running": col("step")},
        following={"until": col("instant")},
    )
    return (
        timeline_df.withColumn("running", F.expr("running + step"))
        .groupBy("hostname")
        .agg(
            F.sum("started").alias("job_count"),
            F.max("running").alias("peak_jobs"),
            F.expr("timestamp_micros(min_by(instant, (-running, instant)))").alias(
                "peak_time"
            ),
            F.expr("sum(until - instant) FILTER (WHERE running > 0)").alias(
                "busy_micros"
            ),
        )
    )
