"""DuckDB SQL equivalents of the jobs in :mod:`rowtide.plans.replication`."""

from rowtide.catalog import JOB, ORDER_LINES, PRODUCTS
from rowtide.plans.sql_terms import (
    JOB_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
    changes,
    select_current_rows,
    select_distinct_changes,
    select_jobs,
    select_keyed_changes,
    typed,
)

_JOB_CHANGES = changes("job_feed")
_SINCE_OLD_DUMP = "commit_time >= TIMESTAMP '2024-12-31 03:30:00'"
_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN ours.{name} IS DISTINCT FROM theirs.{name} THEN '{name}' END"
    for name in JOB.value_columns
)

JOB_CURRENT_STATE_SQL = (
    f"SELECT {JOB_COLUMNS}, op, commit_time FROM {select_current_rows(_JOB_CHANGES)}"
)

JOBS_AS_OF_TIME_SQL = f"""
    SELECT {JOB_COLUMNS}, commit_time
    FROM {select_current_rows(_JOB_CHANGES, JOB, "commit_time <= TIMESTAMP '2025-01-02 02:30:00'")}"""

MERGE_CHANGES_INTO_DUMP_SQL = f"""
    SELECT {JOB_COLUMNS}, 'feed' AS origin FROM {select_current_rows(_JOB_CHANGES, JOB, _SINCE_OLD_DUMP)}
    UNION ALL
    SELECT {JOB_COLUMNS}, 'dump' FROM {select_jobs("job_dump_old")}
    WHERE id NOT IN (SELECT id FROM {select_keyed_changes(_JOB_CHANGES, JOB, _SINCE_OLD_DUMP)})"""

NET_CHANGES_PER_DAY_SQL = f"""
    SELECT commit_time::DATE AS commit_day, {JOB_COLUMNS},
           CASE WHEN first_value(op) OVER of_day IN ('u', 'd') THEN if(op = 'd', 'd', 'u')
                WHEN op <> 'd' THEN 'c' END AS net_op,
           row_number() OVER of_day AS change_count
    FROM {select_keyed_changes(select_distinct_changes("job_feed"))}
    WINDOW of_day AS (PARTITION BY id, commit_time::DATE ORDER BY {LOG_ORDER})
    QUALIFY lead(op) OVER of_day IS NULL AND net_op IS NOT NULL"""

RECONCILE_FEED_WITH_DUMP_SQL = f"""
    SELECT coalesce(ours.id, theirs.id) AS id,
           CASE WHEN ours.id IS NULL THEN 'missing' WHEN theirs.id IS NULL THEN 'extra'
                ELSE 'different' END AS finding,
           CASE WHEN finding = 'different' THEN concat_ws(',', {_COLUMN_DIFF_EXPRS}) END
               AS differing_fields,
           ours.commit_time AS replica_commit
    FROM {select_current_rows(_JOB_CHANGES, JOB, "commit_time < TIMESTAMP '2025-01-03 03:30:00'")} AS ours
    FULL JOIN {select_jobs("job_dump_new")} AS theirs ON ours.id = theirs.id
    WHERE differing_fields IS DISTINCT FROM ''"""

LATEST_LANDED_VERSIONS_SQL = f"""
    SELECT {JOB_COLUMNS}, sum(count(*)) OVER (PARTITION BY id)::BIGINT AS row_count,
           count(*) OVER (PARTITION BY id) AS version_count
    FROM {select_jobs("job_archive")} WHERE id IS NOT NULL GROUP BY {JOB_COLUMNS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY latest_heartbeat DESC, end_date DESC, state DESC, dag_id DESC, job_type DESC,
                 start_date DESC, executor_class DESC, hostname DESC, unixname DESC)"""

JOB_STATE_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT id, op, state, hostname, commit_time, row_number() OVER history AS place,
               op = 'd' OR lag(op, 1, 'd') OVER history = 'd'
                   OR state IS DISTINCT FROM lag(state) OVER history
                   OR hostname IS DISTINCT FROM lag(hostname) OVER history AS is_boundary,
               count(*) OVER (PARTITION BY id) AS size
        FROM {select_keyed_changes(select_distinct_changes("job_feed"))}
        WINDOW history AS (PARTITION BY id ORDER BY {LOG_ORDER}))
    SELECT id, (count(*) FILTER (op <> 'd') OVER along)::INTEGER AS version_no, state, hostname,
           commit_time AS valid_from, lead(commit_time) OVER along AS valid_to,
           lead(if(op = 'd', 'delete', 'change')) OVER along AS ended_by,
           coalesce(lead(place) OVER along, size + 1) - place AS change_count
    FROM marked WHERE is_boundary
    WINDOW along AS (PARTITION BY id ORDER BY place) QUALIFY op <> 'd'"""

CHANGED_COLUMNS_SQL = f"""
    SELECT topic, record_partition, record_offset, field_name, key_text, commit_time,
           old_row->>field_name AS old_text, new_row->>field_name AS new_text
    FROM (SELECT *, unnest(list_distinct(json_keys(old_row) || json_keys(new_row))) AS field_name
          FROM {select_distinct_changes("shop_feed")} WHERE op = 'u' AND old_row IS NOT NULL)
    WHERE old_text IS DISTINCT FROM new_text"""

ORDER_LINES_PRICE_AS_OF_SQL = f"""
    WITH lines AS (
        SELECT record_partition, record_offset, commit_time, ({POSITION_COLUMNS}) AS place,
               {typed("image", ORDER_LINES)}
        FROM {select_distinct_changes("shop_feed")} WHERE topic = 'hub.shop.orderdetails' AND op = 'c'),
    prices AS (
        SELECT product_id, ({POSITION_COLUMNS}) AS place, row_number() OVER (ORDER BY {LOG_ORDER}) AS n,
               if(op = 'd', NULL, list_price) AS list_price,
               if(op = 'd', NULL, commit_time) AS price_commit
        FROM {select_keyed_changes(changes("shop_feed"), PRODUCTS, "topic = 'hub.shop.products'")})
    SELECT record_partition, record_offset, order_id, lines.product_id, commit_time, unit_price,
           list_price, price_commit
    FROM lines
    LEFT JOIN prices ON lines.product_id = prices.product_id AND prices.place < lines.place
    QUALIFY 1 = row_number() OVER (PARTITION BY record_partition, record_offset ORDER BY n DESC)"""
