"""Feed delivery audits: volume, gaps, duplicates, ordering and lag."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from rowtide.frames import semi_join, as_struct, union_all
from rowtide.functions.times import utc_hour
from rowtide.operators import distributions, number_runs
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    DEDUP_KEYS,
    LOG_ORDER,
    NO_FIELDS,
    POSITION_COLUMNS,
    decode_changes,
    deduplicate_changes,
    lag_millis,
    keyless_read_id,
    with_change_columns,
)
from rowtide.operators.envelopes import key_text, value_text
from rowtide.operators.ordered import offset_order_window
from rowtide.storage.scratch import Workspace

_PARTITION_KEYS = ("topic", "record_partition")
_GTID_PATTERN = r"\A[^:]+:\d{1,18}\z"
_LAG_SLICE_BITS = 12


def topic_summary(records: DataFrame) -> DataFrame:
    """Return record counts, offset range, time range and size per topic and partition."""
    return records.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("record_count"),
        count_if(col("record_value").isNull()).alias("tombstone_count"),
        count_if(col("record_key").isNull()).alias("keyless_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
        coalesce(F.sum(octet_length("record_value")), lit(0)).alias("value_bytes"),
    )


def to_readable_records(records: DataFrame) -> DataFrame:
    """Decode keys and values as text and add ``replay_no``, a 1-based row number per partition."""
    decoded = records.select(
        *_PARTITION_KEYS,
        "record_offset",
        "record_time",
        key_text().alias("key_text"),
        value_text().alias("value_text"),
    )
    return (
        offset_order_window(_PARTITION_KEYS)
        .with_row_number(decoded, "replay_no")
        .select(
            *_PARTITION_KEYS,
            "record_offset",
            "replay_no",
            "record_time",
            "key_text",
            "value_text",
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges within each partition."""
    return number_runs.find_gaps(records, _PARTITION_KEYS, "record_offset")


def find_transaction_ranges(records: DataFrame) -> DataFrame:
    """Return the ranges of consecutive global transaction IDs (GTIDs) received from each origin."""
    gtid = col("source")["gtid"]
    txn_numbers = (
        decode_changes(records, NO_FIELDS)
        .filter(gtid.rlike(_GTID_PATTERN))
        .select(
            substring_index(gtid, ":", 1).alias("origin"),
            substring_index(gtid, ":", -1).try_cast("bigint").alias("number"),
        )
    )
    return number_runs.find_consecutive_ranges(
        txn_numbers, ["origin"], "number"
    ).selectExpr(
        "origin",
        "range_start",
        "range_end",
        "range_end - range_start + 1 AS txn_count",
        "missing_before",
    )


def _union_feed_changes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    labelled_feeds = (
        records.withColumn("feed", lit(name)) for name, records in feeds.items()
    )
    return decode_changes(union_all(labelled_feeds), NO_FIELDS)


def audit_delivery_order(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate, late and stale changes per feed, topic and partition.

    A distinct change is late if a change with a higher log position arrived earlier in its partition.
    It is stale if that change has the same key, so applying in arrival order would overwrite newer data.
    """
    partition_keys = ("feed", *_PARTITION_KEYS)
    dedup_keys = (*DEDUP_KEYS, "lone_read", "feed")
    # Within a partition, only the first occurrence of a change can make another change late.
    arrivals = (
        _union_feed_changes(feeds)
        .withColumn("lone_read", keyless_read_id())
        .groupBy(*dedup_keys, "record_partition")
        .agg(F.min("record_offset").alias("record_offset"), count("*").alias("copies"))
        .withColumn(
            "home", F.min("record_partition").over(Window.partitionBy(*dedup_keys))
        )
        .select(
            *partition_keys,
            "record_offset",
            "record_key",
            "copies",
            as_struct(POSITION_COLUMNS).alias("position"),
            expr("record_partition = home AS is_first"),
        )
    )
    with Workspace(arrivals.sparkSession, "delivery-order") as workspace:
        return workspace.result(
            _count_delivery_issues(workspace, workspace.store(arrivals), partition_keys)
        )


def _count_delivery_issues(
    workspace: Workspace, arrivals: DataFrame, partition_keys: tuple[str, ...]
) -> DataFrame:
    position = col("position")
    is_out_of_order = "is_first AND newest > position"
    with_max_position = offset_order_window(partition_keys).with_max_before(
        arrivals, "newest", position
    )
    row_keys = (*partition_keys, "record_key")
    late = workspace.store(
        with_max_position.filter(is_out_of_order)
        .groupBy(*row_keys)
        .agg(count("*").alias("late"))
    )
    # Only a late change can be stale, so limit the window to the few keys that have one.
    candidates = semi_join(arrivals, late.select(*row_keys).dropna())
    stale = offset_order_window(row_keys).annotate(
        candidates, max_before={"newest": position}
    )
    stale = stale.filter(is_out_of_order).select(*partition_keys, lit(1).alias("stale"))
    return (
        union_all([arrivals, late, stale])
        .groupBy(*partition_keys)
        .agg(
            F.sum("copies").alias("change_count"),
            (F.sum("copies") - count_if("is_first")).alias("repeat_count"),
            coalesce(F.sum("late"), lit(0)).alias("late_count"),
            count("stale").alias("stale_count"),
        )
    )


def compute_capture_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact quantiles of commit-to-topic lag per topic and commit hour."""
    log_changes = _union_feed_changes(feeds).filter("op <> 'r'")
    lags = log_changes.select(*CHANGE_COLUMNS, "feed", lag_millis().alias("lag"))
    keys = ("topic", "commit_hour")
    counts = (
        deduplicate_changes(lags, within=["feed"])
        .withColumn("commit_hour", utc_hour(col("commit_time")))
        .groupBy(*keys, "lag")
        .agg(count("*").alias("frequency"))
    )
    return (
        distributions.with_ranks(counts, keys, "lag", _LAG_SLICE_BITS)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("change_count"),
            *(
                distributions.nearest_rank_percentile("lag", pct).alias(f"p{pct}_ms")
                for pct in (50, 95, 99)
            ),
            F.max("lag").alias("max_ms"),
            distributions.mean("lag").alias("mean_ms"),
        )
    )


def find_compaction_hazards(records: DataFrame) -> DataFrame:
    """Find keys that topic compaction would leave in an incorrect state.

    Compaction retains the last record by offset, but a row's state is its last change in log order.
    ``hazard`` is lost_row (the row exists, but the retained record is a delete or not a change),
    revived_row (the row is deleted, but the retained record has it) or stale_row (an older version).
    """
    change = when(
        col("is_change"), struct(as_struct(POSITION_COLUMNS).alias("position"), "op")
    )
    hazard = expr("""
        CASE WHEN truth.op = 'd' THEN IF(survivor.op <> 'd', 'revived_row', NULL)
             WHEN truth IS NULL THEN NULL
             WHEN survivor IS NULL OR survivor.op = 'd' THEN 'lost_row'
             WHEN survivor.position < truth.position THEN 'stale_row'
        END""")
    return (
        with_change_columns(records.filter("record_key IS NOT NULL"), NO_FIELDS)
        .groupBy("record_key", *_PARTITION_KEYS)
        .agg(
            max_by(change, "record_offset").alias("survivor"),
            max_by(change, when(col("is_change"), as_struct(LOG_ORDER))).alias("truth"),
            F.max("record_offset").alias("survivor_offset"),
        )
        .withColumns({"key_text": key_text(), "hazard": hazard})
        .select(*_PARTITION_KEYS, "survivor_offset", "key_text", "hazard")
        .filter("hazard IS NOT NULL")
    )


def normalize_statement(statement: Column) -> Column:
    """Replace SQL literals with ``?``, collapse whitespace and lowercase ASCII letters."""
    normalized = regexp_replace(statement, r"(?:'[^']*+')++", "?")
    normalized = regexp_replace(normalized, r"(?<![A-Za-z_0-9])[0-9]++", "?")
    normalized = trim(regexp_replace(normalized, r"[ \t\r\n]++", " "))
    return translate(normalized, ascii_uppercase, ascii_lowercase)


def summarize_statements(records: DataFrame) -> DataFrame:
    """Count statements and their row changes, grouped by topic and :func:`normalize_statement`."""
    normalized = normalize_statement(col("source")["query"]).alias("shape")
    changes = deduplicate_changes(
        decode_changes(records, NO_FIELDS).select(*CHANGE_COLUMNS, normalized)
    )
    statements = changes.filter("shape IS NOT NULL").groupBy(
        "topic", "shape", "log_file", "log_pos"
    )
    return (
        statements.count()
        .groupBy("topic", "shape")
        .agg(
            count("*").alias("statement_count"),
            F.sum("count").alias("change_count"),
            F.max("count").alias("max_changes"),
        )
    )
