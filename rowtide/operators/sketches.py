"""Approximate aggregates from fixed-size, mergeable sketches, which avoid shuffling the records."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    xxhash64,
)

from rowtide.functions.times import utc_day
from rowtide.operators.changes import NO_FIELDS, decode_changes, lag_millis
from rowtide.operators.envelopes import key_text

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in about 8 kB.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# A frequent-items sketch of this size is off by at most 0.05 percent of a topic's records.
_MAX_TRACKED_KEYS = 10_000


def build_daily_key_sketches(records: DataFrame) -> DataFrame:
    """Count keyed records and build an HLL sketch of their keys, per topic and UTC arrival day."""
    return (
        records.filter(col("record_key").isNotNull())
        .groupBy("topic", utc_day(col("record_time")).alias("record_day"))
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(xxhash64("record_key"), _HLL_BITS).alias("key_sketch"),
        )
    )


def estimate_changed_rows_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct rows that changed, per topic and day."""
    estimate = hll_sketch_estimate("key_sketch").alias("approx_rows")
    return sketches.select("topic", "record_day", "record_count", estimate)


def estimate_changed_rows_between(
    sketches: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Merge daily sketches to estimate distinct changed rows per topic over an inclusive range."""
    if start_date is not None:
        sketches = sketches.filter(col("record_day") >= start_date)
    if end_date is not None:
        sketches = sketches.filter(col("record_day") <= end_date)
    return sketches.groupBy("topic").agg(
        F.sum("record_count").alias("record_count"),
        hll_sketch_estimate(hll_union_agg("key_sketch")).alias("approx_rows"),
    )


def estimate_record_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of record size and delivery lag for each topic."""
    measures = ["value_bytes", "lag_ms"]
    probabilities = [percentile / 100 for percentile in percentiles]
    records_with_size = records.withColumn(
        "value_bytes", octet_length("record_value").cast("bigint")
    )
    quantiles = (
        decode_changes(records_with_size, NO_FIELDS)
        .withColumn("lag_ms", lag_millis())
        .groupBy("topic")
        .agg(
            count("*").alias("change_count"),
            *(
                percentile_approx(m, probabilities, _QUANTILE_ACCURACY).alias(m)
                for m in measures
            ),
        )
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        quantiles.unpivot(["topic", "change_count"], measures, "measure", "estimates")
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("topic", "measure", "pct", "change_count", "estimate")
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of their topic's keyed records.

    Keys below half the threshold are never reported; keys in between may be false positives.
    """
    if min_share * _MAX_TRACKED_KEYS < 20:
        raise ValueError(f"the sketch cannot resolve a share of {min_share}")
    num_candidates = math.ceil(2 / min_share)
    return (
        records.filter(col("record_key").isNotNull())
        .select("topic", key_text().alias("key_text"))
        .groupBy("topic")
        .agg(
            count("*").alias("topic_records"),
            expr(
                f"approx_top_k(key_text, {num_candidates}, {_MAX_TRACKED_KEYS})"
            ).alias("top"),
        )
        .select("*", inline("top").alias("key_text", "approx_count"))
        .filter(col("approx_count") >= 0.75 * min_share * col("topic_records"))
        .select("topic", "key_text", "topic_records", "approx_count")
    )
