"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.landing`."""

from rowtide.catalog import LANDED_JOB
from rowtide.plans import decoding_sql
from rowtide.plans.sql_terms import POSITION_COLUMNS, changes, select_envelopes, typed

# Landing preserves the rows exactly in both formats, so both jobs reuse the decoding query.
LAND_JOB_CHANGES_SQL = decoding_sql.HOURLY_JOB_LOG_SQL
LAND_JOB_CHANGES_CSV_SQL = decoding_sql.HOURLY_JOB_LOG_SQL

QUARANTINE_BAD_RECORDS_SQL = f"""
    SELECT record_partition, record_offset,
           CASE WHEN message IS NULL THEN 'malformed'
                WHEN NOT is_change THEN 'not_a_change'
                WHEN id IS NULL THEN 'bad_id'
                WHEN list_count([start_date, end_date, latest_heartbeat])
                     < list_count(image->>['start_date', 'end_date', 'latest_heartbeat'])
                THEN 'bad_time' END AS reason,
           key_text, value_text
    FROM (SELECT *, {typed("image", LANDED_JOB)} FROM {select_envelopes("job_feed")})
    WHERE record_value IS NOT NULL AND reason IS NOT NULL"""

STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT DISTINCT op, {POSITION_COLUMNS}, commit_time, {typed("image")} FROM {changes("job_feed")}"""
