"""DuckDB SQL for the final output tables of the jobs in :mod:`rowtide.plans.streams`."""

from rowtide.catalog import CUSTOMERS, JOB, ORDER_LINES, ORDERS, PAYMENTS
from rowtide.plans.sql_terms import (
    JOB_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
    changes,
    select_current_rows,
    select_distinct_changes,
    select_envelopes,
    select_keyed_changes,
    read,
    typed,
)

STREAM_UPSERT_JOBS_SQL = f"SELECT {JOB_COLUMNS}, {POSITION_COLUMNS} FROM {select_current_rows(changes('job_feed'))}"

STREAM_CHANGE_RATES_SQL = f"""
    SELECT topic, date_trunc('hour', commit_time) AS window_start,
           count(*) FILTER (op = 'c') AS insert_count, count(*) FILTER (op = 'u') AS update_count,
           count(*) FILTER (op = 'd') AS delete_count, count(*) FILTER (op = 'r') AS read_count
    FROM {changes("shop_feed")} GROUP BY topic, window_start"""

STREAM_FAILURE_WINDOWS_SQL = f"""
    WITH finishes AS (
        SELECT new_row->>'hostname' AS hostname, new_row->>'state' AS state,
               time_bucket(INTERVAL 15 MINUTE, commit_time)
                   - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM {select_distinct_changes("job_feed")}
        WHERE op = 'u' AND state IN ('success', 'failed')
          AND state IS DISTINCT FROM (old_row->>'state'))
    SELECT hostname, window_start, count(*) AS finish_count,
           count(*) FILTER (state = 'failed') AS failed_count,
           failed_count / finish_count AS failure_rate
    FROM finishes GROUP BY hostname, window_start HAVING failed_count > 0"""

STREAM_HEARTBEAT_SESSIONS_SQL = f"""
    WITH beats AS (
        SELECT id, latest_heartbeat AS beat, count(end_date) > 0 AS has_end,
               beat - lag(beat) OVER (PARTITION BY id ORDER BY beat) > INTERVAL 300 SECOND AS opens
        FROM {select_keyed_changes(changes("job_feed"), JOB, "op <> 'd'")}
        WHERE beat IS NOT NULL GROUP BY id, beat),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY beat) AS session_no
        FROM beats)
    SELECT id, min(beat) AS session_start, max(beat) AS session_end,
           count(*) AS heartbeat_count, bool_or(has_end) AS saw_end
    FROM numbered GROUP BY id, session_no"""

STREAM_CUSTOMER_HISTORY_SQL = f"""
    SELECT customer_number, (count(*) FILTER (op <> 'd') OVER history)::INTEGER AS version_no,
           display_name, country, credit_cap, tier, commit_time AS valid_from,
           lead(commit_time) OVER history AS valid_to, valid_to IS NULL AS is_current
    FROM {select_keyed_changes(select_distinct_changes("shop_feed"), CUSTOMERS, "topic = 'hub.shop.customers'")}
    WINDOW history AS (PARTITION BY customer_number ORDER BY {LOG_ORDER}) QUALIFY op <> 'd'"""

STREAM_ORDER_TOTALS_SQL = f"""
    WITH shop AS {changes("shop_feed")}
    SELECT o.order_id, o.status, o.customer_number, c.country, count(l.line_no) AS line_count,
           coalesce(sum(l.quantity * l.unit_price::DECIMAL(28,2)), 0)::DECIMAL(38,2) AS order_total
    FROM {select_current_rows("shop", ORDERS, "topic = 'hub.shop.orders'")} AS o
    LEFT JOIN {select_current_rows("shop", CUSTOMERS, "topic = 'hub.shop.customers'")} AS c
        ON o.customer_number = c.customer_number
    LEFT JOIN {select_current_rows("shop", ORDER_LINES, "topic = 'hub.shop.orderdetails'")} AS l
        ON o.order_id = l.order_id
    GROUP BY ALL"""

STREAM_ORDERS_WITH_PAYMENTS_SQL = f"""
    WITH inserts AS (
        SELECT topic, commit_time, {typed("image", PAYMENTS)}
        FROM {changes("shop_feed")} WHERE op = 'c'),
    placed AS (
        SELECT DISTINCT order_id, commit_time AS order_commit
        FROM inserts WHERE topic = 'hub.shop.orders' AND order_id IS NOT NULL),
    paid AS (
        SELECT DISTINCT order_id, payment_id, commit_time AS payment_commit, amount
        FROM inserts WHERE topic = 'hub.shop.payments')
    SELECT placed.order_id, order_commit, payment_id, payment_commit, amount,
           epoch_ms(payment_commit) - epoch_ms(order_commit) AS wait_ms
    FROM placed LEFT JOIN paid ON placed.order_id = paid.order_id
        AND payment_commit BETWEEN order_commit AND order_commit + INTERVAL 24 HOUR"""

STREAM_COMPLETE_TRANSACTIONS_SQL = f"""
    WITH evidence AS (
        SELECT txn->>'id' AS txn_id, topic, {read("txn->>'total_order'", "bigint")} AS place
        FROM {changes("shop_feed")}
        UNION ALL BY NAME
        SELECT message->>'id' AS txn_id,
               if((message->>'status') = 'END',
                  {read("message->>'event_count'", "bigint")}, NULL) AS announced
        FROM {select_envelopes("txn_feed")} WHERE (message->>'status') IN ('BEGIN', 'END'))
    SELECT txn_id,
           CASE WHEN max(announced) IS NULL THEN 'open'
                WHEN count(DISTINCT place) >= max(announced) THEN 'complete'
                ELSE 'incomplete' END AS status,
           max(announced) AS expected_count, count(DISTINCT place) AS seen_count,
           count(DISTINCT topic) AS topic_count
    FROM evidence WHERE txn_id IS NOT NULL GROUP BY txn_id"""
