"""Volume forecasting and anomaly detection based on each topic's daily seasonality.

Records are first aggregated by topic and hour, so later steps scale with the time range rather than
the record volume. Estimates rely on medians, which are robust to snapshots, outages and bulk
statements in the history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile_approx,
    pmod,
    posexplode,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from rowtide.frames import union_all
from rowtide.functions.times import HOUR_SECONDS, period_number
from rowtide.operators.changes import (
    NO_FIELDS,
    is_delete,
    lag_millis,
    with_change_columns,
)
from rowtide.storage.scratch import Workspace

# Traffic drifts, so forecast weights decay with a half-life of two weeks.
_DAILY_DECAY = 0.5 ** (1 / 14)
# Each hour of the day is smoothed with its two adjacent hours, using 1-2-1 weights.
_SMOOTHING_HOUR_OFFSETS = (-1, 0, 0, 1)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the spread of the logarithm of hourly median lag. The spread is widened for hours
# with too few changes to give a stable median.
_MIN_LOG_LAG_SPREAD = 0.25
_STEADY_CHANGES = 5


def _arrival_hour() -> Column:
    return period_number(col("record_time"), HOUR_SECONDS).alias("hour_no")


def _explode_smoothing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Emit one row per smoothing offset, with the ``hour_of_day`` it contributes to."""
    shifted = hourly_counts.withColumn(
        "shift", explode(lit(list(_SMOOTHING_HOUR_OFFSETS)))
    )
    return shifted.withColumn("hour_of_day", expr("pmod(hour_no + shift, 24)"))


def forecast_volume(records: DataFrame, day: date) -> DataFrame:
    """Forecast each topic's hourly record count for a UTC day.

    Uses all records before that day; ``history_records`` is their count. The forecast is an
    exponentially weighted mean over all days since the topic's first record. Empty hours count as
    0, and volume above the normal range for that hour of the day is damped to its square root.
    """
    cutoff_hour = (day - date(1970, 1, 1)).days * 24
    history = records.filter(
        col("record_time") < timestamp_seconds(lit(cutoff_hour * HOUR_SECONDS))
    )
    topic_window = Window.partitionBy("topic")
    hourly_counts = (
        history.groupBy("topic", _arrival_hour())
        .count()
        .withColumns(
            {
                "history_records": F.sum("count").over(topic_window),
                "start": F.min("hour_no").over(topic_window),
            }
        )
    )
    median_count = median("count").over(Window.partitionBy("topic", "hour_of_day"))
    capped_count = least(col("count"), median_count + 2 * sqrt(median_count))
    weight = F.pow(_DAILY_DECAY, floor((cutoff_hour - 1 - col("hour_no")) / 24))
    # The weights of all days covering this hour, with or without records, form a geometric series.
    latest_same_hour = cutoff_hour - 24 + pmod("hour_no", lit(24))
    num_days = floor((latest_same_hour - col("start")) / 24) + 1
    total_weight = (
        len(_SMOOTHING_HOUR_OFFSETS)
        * (1 - F.pow(_DAILY_DECAY, num_days))
        / (1 - _DAILY_DECAY)
    )
    contribution = (
        (capped_count + sqrt(col("count") - capped_count)) * weight / total_weight
    )
    hourly_sums = (
        expr(f"sum(IF(hour_of_day = {hour}, part, 0))") for hour in range(24)
    )
    return (
        _explode_smoothing_hours(hourly_counts)
        .withColumn("part", contribution)
        .groupBy("topic", "history_records")
        .agg(array(*hourly_sums).alias("day"))
        .select("*", posexplode("day").alias("hour_of_day", "forecast_records"))
        .withColumn("forecast_hour", _hour_start(col("hour_of_day") + cutoff_hour))
        .select("topic", "forecast_hour", "history_records", "forecast_records")
    )


def _hour_start(hour_no: Column) -> Column:
    return timestamp_seconds(hour_no.cast("bigint") * HOUR_SECONDS)


def _aggregate_hourly_traffic(records: DataFrame) -> DataFrame:
    """Compute the record count, delete count and median lag per topic and non-empty hour."""
    is_log_change = col("is_change") & (col("op") != "r")
    lag = when(is_log_change, greatest(lag_millis(), lit(0)))
    return (
        with_change_columns(records, NO_FIELDS)
        .groupBy("topic", _arrival_hour())
        .agg(
            count("*").alias("records"),
            count_if(col("is_change") & is_delete()).alias("deletes"),
            percentile_approx(lag, 0.5).alias("lag"),
            count(lag).alias("lagged"),
        )
    )


def _build_traffic_periods(hourly_traffic: DataFrame) -> DataFrame:
    """Return non-empty hours and the gaps between them, each with its ``usual_records`` baseline.

    Each topic is covered from its first record to the last record of any topic. A gap contributes
    at most one sample per hour of the day, so even a gap of years can't dominate the baseline.
    """
    last_hour = hourly_traffic.agg(F.max("hour_no")).first()[0] or 0
    hour_window = Window.partitionBy("topic").orderBy("hour_no")
    gaps = (
        hourly_traffic.withColumn(
            "next", lead("hour_no", 1, last_hour + 1).over(hour_window)
        )
        .selectExpr("topic", "hour_no + 1 AS hour_no", "next - hour_no - 1 AS hours")
        .withColumn("records", lit(0))
        .filter("hours > 0")
    )
    periods = union_all([hourly_traffic.withColumn("hours", lit(1)), gaps])
    hourly_counts = periods.withColumn("first_hour", col("hour_no")).withColumn(
        "hour_no", expr("explode(sequence(hour_no, hour_no + least(hours, 24) - 1))")
    )
    baseline = (
        _explode_smoothing_hours(hourly_counts)
        .groupBy("topic", "hour_of_day")
        .agg(median("records").alias("usual"))
    )
    occurrences = expr("ceil((first_hour + hours - hour_no) / 24)")
    return (
        hourly_counts.withColumn("hour_of_day", expr("pmod(hour_no, 24)"))
        .join(baseline, ["topic", "hour_of_day"])
        .groupBy("topic", "first_hour", "hours", "records", "deletes", "lag", "lagged")
        .agg(F.sum(col("usual") * occurrences).alias("usual_records"))
    )


def detect_anomalies(records: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Find the arrival hours, and gaps of any length, in which a topic deviated from its baseline.

    ``finding`` is outage or burst (records), mass_delete (deletes) or high_lag (median milliseconds
    from commit to publication), from ``hour_start`` (inclusive) to ``hour_end`` (exclusive).
    ``score`` is the absolute robust z-score of ``observed`` against ``expected``, scaled per topic.
    Only findings that score at least ``threshold`` are returned.
    """
    with Workspace(records.sparkSession, "anomalies") as workspace:
        return workspace.result(
            _classify_anomalies(
                _build_traffic_periods(
                    workspace.store(_aggregate_hourly_traffic(records))
                ),
                threshold,
            )
        )


def _classify_anomalies(periods: DataFrame, threshold: float) -> DataFrame:
    topic_window = Window.partitionBy("topic")
    # Weight hours equally so that a single mass delete can't dominate the baseline ratio.
    delete_ratio = avg(try_divide("deletes", "records")).over(topic_window)
    metrics = (
        periods.withColumn("usual_deletes", delete_ratio * col("records"))
        .withColumn("usual_lag", median("lag").over(topic_window))
        .selectExpr(
            "topic",
            "first_hour",
            "hours",
            "lagged",
            """stack(3, 'records', double(records), usual_records,
                        'deletes', double(deletes), usual_deletes,
                        'lag', double(lag), usual_lag) AS (measure, observed, expected)""",
        )
        .dropna(subset=["observed", "expected"])
    )
    # The Anscombe transform gives counts of any size unit variance; lags are compared by log ratio.
    deviation = expr("""IF(measure = 'lag', log1p(observed) - log1p(expected),
                             2 * (sqrt(observed + 3 / 8) - sqrt(expected + 3 / 8)))""")
    mad = median(F.abs("deviation")).over(Window.partitionBy("topic", "measure"))
    small_sample_factor = sqrt(
        greatest(try_divide(lit(_STEADY_CHANGES), "lagged"), lit(1))
    )
    lag_spread = small_sample_factor * greatest(
        _MAD_TO_SIGMA * mad, lit(_MIN_LOG_LAG_SPREAD)
    )
    count_spread = greatest(_MAD_TO_SIGMA * mad, lit(1))
    spread = when(col("measure") == "lag", lag_spread).otherwise(count_spread)
    finding = expr(
        """CASE WHEN measure = 'records' THEN IF(deviation > 0, 'burst', 'outage')
                             WHEN deviation > 0 THEN IF(measure = 'lag', 'high_lag', 'mass_delete')
                        END"""
    )
    return (
        metrics.withColumn("deviation", deviation)
        .withColumn("score", F.abs("deviation") / spread)
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull() & (col("score") >= threshold))
        .withColumn("hour_start", _hour_start(col("first_hour")))
        .withColumn("hour_end", _hour_start(col("first_hour") + col("hours")))
        .select(
            "topic",
            "hour_start",
            "hour_end",
            "finding",
            "observed",
            "expected",
            "score",
        )
    )
