"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.upkeep`."""

from rowtide.plans.sql_terms import (
    JOB_COLUMNS,
    changes,
    select_current_rows,
    select_envelopes,
    hourly_partition_columns,
    select_jobs,
    typed,
)

LATE_FOLDER_WRITES_SQL = f"""
    SELECT start_hour, count(*) AS row_count,
           count(*) FILTER (record_time >= start_hour + INTERVAL 1 HOUR) AS late_rows,
           count(*) FILTER (record_time >= start_hour + INTERVAL 25 HOUR) AS day_late_rows,
           count(DISTINCT date_trunc('hour', record_time)) AS write_hours,
           min(record_time) AS first_write, max(record_time) AS last_write
    FROM (SELECT record_time, {typed("new_row")}, date_trunc('hour', start_date) AS start_hour
          FROM {select_envelopes("job_feed")})
    WHERE start_hour IS NOT NULL GROUP BY start_hour"""

PURGE_DELETED_JOBS_SQL = f"""
    WITH feed AS {changes("job_feed")},
    stored AS (SELECT {typed("new_row")} FROM feed WHERE op <> 'd')
    SELECT date_trunc('hour', stored.start_date) AS start_hour, count(*) AS rows_before,
           count(stored.id) - count(alive.id) AS rows_erased,
           rows_before - rows_erased AS rows_after
    FROM stored LEFT JOIN {select_current_rows("feed")} AS alive ON stored.id = alive.id GROUP BY start_hour"""

REFILE_LANDED_ROWS_SQL = f"""
    WITH filed AS (
        SELECT dir_year, dir_month, dir_day, dir_hour, {hourly_partition_columns("start_date")},
               count(*) OVER (PARTITION BY date_trunc('hour', start_date)) AS folder_size
        FROM {select_jobs("job_archive")})
    SELECT * EXCLUDE (folder_size), count(*) AS moved_rows, max(folder_size) AS rows_after
    FROM filed
    WHERE [dir_year, dir_month, dir_day, dir_hour] IS DISTINCT FROM ["year", "month", "day", "hour"]
    GROUP BY ALL"""

READ_LANDED_HOURS_SQL = f"""
    WITH wanted AS (
        SELECT {hourly_partition_columns("start")} FROM generate_series(
            TIMESTAMP '2024-12-22 18:00:00', TIMESTAMP '2024-12-23 11:00:00', INTERVAL 1 HOUR
        ) AS hours(start))
    SELECT {JOB_COLUMNS}, wanted.* FROM {select_jobs("job_archive")} JOIN wanted
        ON dir_year = "year" AND dir_month = "month" AND dir_day = "day" AND dir_hour = "hour"
"""
