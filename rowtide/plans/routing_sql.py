"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.routing`."""

from rowtide.plans.routing import INCLUDED_DATABASES, INCLUDED_TABLES
from rowtide.plans.sql_terms import select_envelopes, records

INCLUDE_DATABASES_SQL = f"""
    SELECT topic, record_partition, record_offset,
           split_part(topic, '.', 1) AS server_name, split_part(topic, '.', 2) AS db_name,
           substr(table_path, strpos(table_path, '.') + 1) AS tbl_name
    FROM {records("shop_feed")}
    WHERE contains(table_path, '.')
      AND regexp_full_match(db_name, '{"|".join(INCLUDED_DATABASES)}')"""

INCLUDE_TABLES_SQL = f"""
    SELECT topic, record_partition, record_offset, table_path FROM {records("shop_feed")}
    WHERE regexp_full_match(table_path, '{"|".join(INCLUDED_TABLES)}')"""

DROP_TOMBSTONES_SQL = f"""
    SELECT record_partition, record_offset, key_text,
           octet_length(record_value)::INTEGER AS value_bytes, op
    FROM {select_envelopes("job_feed")} WHERE record_value IS NOT NULL"""

COMPACT_JOB_TOPIC_SQL = f"""
    SELECT record_partition, record_offset, record_time, key_text, value_text,
           count(*) OVER same_key - 1 AS replaced_count
    FROM {records("job_feed")} WHERE record_key IS NOT NULL
    WINDOW same_key AS (PARTITION BY record_partition, record_key)
    QUALIFY record_offset = max(record_offset) OVER same_key AND record_value IS NOT NULL"""
