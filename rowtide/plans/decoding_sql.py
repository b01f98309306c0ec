"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.decoding`."""

from rowtide.catalog import LANDED_JOB, ORDERS
from rowtide.plans.sql_terms import (
    changes,
    select_envelopes,
    hourly_partition_columns,
    read,
    typed,
)

HOURLY_JOB_LOG_SQL = f"""
    SELECT *, {hourly_partition_columns("start_date")}
    FROM (SELECT {typed("new_row", LANDED_JOB)} FROM {select_envelopes("job_feed")})"""

PARSE_ENVELOPES_SQL = f"""
    SELECT record_partition, record_offset,
           CASE WHEN record_value IS NULL THEN 'tombstone' WHEN message IS NULL THEN 'malformed'
                WHEN json_type(message->'payload') = 'OBJECT' THEN 'wrapped'
                ELSE 'bare' END AS form,
           op, {read("envelope->>'ts_ms'", "bigint")} AS ts_ms,
           len(json_keys(old_row))::INTEGER AS before_fields,
           len(json_keys(new_row))::INTEGER AS after_fields,
           len(json_keys(origin))::INTEGER AS source_fields,
           len(json_keys(txn))::INTEGER AS transaction_fields,
           CASE WHEN message IS NULL THEN value_text END AS corrupt_text
    FROM {select_envelopes("job_feed")}"""

BEFORE_IMAGES_SQL = f"""
    SELECT record_partition, record_offset, op, {typed("old_row", LANDED_JOB)}
    FROM {select_envelopes("job_feed")} WHERE old_row IS NOT NULL"""

CHANGE_METADATA_SQL = f"""
    SELECT topic, record_partition, record_offset, op,
           {read("envelope->>'ts_ms'", "epoch_millis")} AS capture_time, commit_time,
           origin->>'db' AS db_name, origin->>'table' AS tbl_name,
           (origin->>'snapshot') IS NOT DISTINCT FROM 'true' AS is_snapshot,
           origin->>'gtid' AS gtid, log_file, log_pos, log_row, origin->>'query' AS sql_text,
           txn->>'id' AS txn_id, {read("txn->>'total_order'", "bigint")} AS txn_order
    FROM {changes("shop_feed")}"""

APPLY_DECLARED_SCHEMA_SQL = f"""
    SELECT record_partition, record_offset, {typed("new_row", ORDERS)}
    FROM {select_envelopes("shop_feed")} WHERE topic = 'hub.shop.orders'"""

OBSERVED_SCHEMA_HISTORY_SQL = f"""
    WITH taken AS (
        SELECT topic, commit_time, new_row,
               min(commit_time) OVER (PARTITION BY topic) AS earliest,
               max(commit_time) OVER (PARTITION BY topic) AS latest
        FROM {changes("job_feed", "shop_feed")} WHERE op <> 'd')
    SELECT topic, member.key AS field_name,
           min(commit_time) AS first_seen, max(commit_time) AS last_seen,
           count(*) AS seen_count, count(*) FILTER (member.type = 'NULL') AS null_count,
           first_seen > min(earliest) AS was_added, last_seen < max(latest) AS was_dropped
    FROM taken, json_each(new_row) AS member GROUP BY topic, field_name"""
