"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.audits`."""

from rowtide.catalog import JOB
from rowtide.plans.sql_terms import (
    LOG_ORDER,
    POSITION_COLUMNS,
    changes,
    select_distinct_changes,
    select_keyed_changes,
    records,
)

TOPIC_SUMMARY_SQL = f"""
    SELECT topic, record_partition, count(*) AS record_count,
           count(*) - count(record_value) AS tombstone_count,
           count(*) - count(record_key) AS keyless_count,
           min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           min(record_time) AS first_time, max(record_time) AS last_time,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
    FROM {records("job_feed", "shop_feed", "txn_feed", "ddl_feed")}
    GROUP BY topic, record_partition"""

REPLAY_TOPIC_SQL = f"""
    SELECT record_partition, record_offset,
           row_number() OVER (PARTITION BY record_partition ORDER BY record_offset) AS replay_no,
           record_time, key_text, value_text
    FROM {records("shop_feed")} WHERE topic = 'hub.shop.orders'"""

OFFSET_GAPS_SQL = f"""
    SELECT topic, record_partition,
           1 + lag(record_offset) OVER (
               PARTITION BY topic, record_partition ORDER BY record_offset) AS gap_start,
           record_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing_count
    FROM {records("job_feed", "shop_feed", "txn_feed")} QUALIFY missing_count > 0"""

BROKEN_CHANGE_CHAINS_SQL = f"""
    SELECT record_partition, record_offset, id, op,
           CASE WHEN op = 'c' AND lag(op) OVER history <> 'd' THEN 'row_exists'
                WHEN op IN ('c', 'r') THEN NULL
                WHEN lag(op, 1, 'd') OVER history = 'd' THEN 'no_prior_row'
                WHEN (coalesce(old_row, '{{}}')->>{JOB.columns})
                     IS DISTINCT FROM lag(new_row->>{JOB.columns}) OVER history
                THEN 'before_mismatch' END AS problem,
           commit_time, lag(commit_time) OVER history AS previous_commit
    FROM {select_keyed_changes(select_distinct_changes("job_feed"))}
    WINDOW history AS (PARTITION BY id ORDER BY {LOG_ORDER}) QUALIFY problem IS NOT NULL"""

DELIVERY_ORDER_REPORT_SQL = f"""
    WITH ranked AS (
        SELECT feed, topic, record_partition, record_offset, record_key,
               rank() OVER (ORDER BY {POSITION_COLUMNS}) AS place,
               (op = 'r' AND record_key IS NULL) OR 1 = row_number() OVER (
                   PARTITION BY feed, topic, record_key, op, {POSITION_COLUMNS}
                   ORDER BY {LOG_ORDER}) AS is_first
        FROM {changes("job_feed", "shop_feed")}),
    judged AS (
        SELECT *,
               place < max(place) OVER (
                   PARTITION BY feed, topic, record_partition ORDER BY record_offset) AS is_late,
               place < max(place) OVER (
                   PARTITION BY feed, topic, record_partition, record_key ORDER BY record_offset
               ) AND record_key IS NOT NULL AS is_stale
        FROM ranked)
    SELECT feed, topic, record_partition, count(*) AS change_count,
           count(*) FILTER (NOT is_first) AS repeat_count,
           count(*) FILTER (is_first AND is_late) AS late_count,
           count(*) FILTER (is_first AND is_stale) AS stale_count
    FROM judged GROUP BY feed, topic, record_partition"""

CAPTURED_TRANSACTION_RANGES_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT split_part(origin->>'gtid', ':', 1) AS server,
                        TRY_CAST(split_part(origin->>'gtid', ':', 2) AS BIGINT) AS number
        FROM {changes("job_feed", "shop_feed")}
        WHERE regexp_full_match(origin->>'gtid', '[^:]+:[0-9]{{1,18}}')),
    islands AS (
        SELECT *, number - row_number() OVER (PARTITION BY server ORDER BY number) AS island
        FROM seen)
    SELECT server AS origin, min(number) AS range_start, max(number) AS range_end,
           count(*) AS txn_count,
           min(number) - 1 - lag(max(number)) OVER (
               PARTITION BY server ORDER BY island) AS missing_before
    FROM islands GROUP BY server, island"""

CAPTURE_LAG_BY_HOUR_SQL = f"""
    WITH hours AS (
        SELECT topic, date_trunc('hour', commit_time) AS commit_hour, count(*) AS n,
               list_sort(list(floor(epoch_us(record_time) / 1000)::BIGINT
                              - epoch_ms(commit_time))) AS lags
        FROM {select_distinct_changes("job_feed", "shop_feed")} WHERE op <> 'r'
        GROUP BY topic, commit_hour)
    SELECT topic, commit_hour, n AS change_count,
           lags[(50 * n + 99) // 100] AS p50_ms, lags[(95 * n + 99) // 100] AS p95_ms,
           lags[(99 * n + 99) // 100] AS p99_ms, lags[n] AS max_ms,
           list_sum(lags)::DOUBLE / n AS mean_ms
    FROM hours"""
