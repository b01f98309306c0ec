"""Release changes downstream only when their whole source transaction has arrived."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    when,
    xxhash64,
)

from rowtide.frames import (
    cached,
    first_per_key,
    semi_join,
    anti_join,
    run_concurrently,
    union_all,
)
from rowtide.functions.json_text import parse_object
from rowtide.functions.typed_text import parse_as
from rowtide.operators.changes import (
    DEDUP_KEYS,
    DELIVERY_COLUMNS,
    KEYLESS_READ_ID_SCHEMA,
    NO_FIELDS,
    POSITION_COLUMNS,
    decode_changes,
    keyless_read_id,
)
from rowtide.operators.envelopes import value_text
from rowtide.sources.records import RECORD_COLUMNS, RECORD_SCHEMA
from rowtide.storage.batches import BatchTable, KeyedTable, ZoneSpec, counter_zone
from rowtide.storage.scratch import staged
from rowtide.streaming.runner import MergeJob, StreamTarget

_TXN_POSITION_COLUMNS = ("txn_id", "txn_order")
_DEDUP_KEY = (*DEDUP_KEYS, "lone_read", *_TXN_POSITION_COLUMNS)
_ZONE_BITS = 16


def union_with_transaction_markers(records: DataFrame, markers: DataFrame) -> DataFrame:
    """Union change records and transaction markers as input for :class:`TransactionGate`."""
    return records.withColumn("is_marker", lit(False)).unionByName(
        markers.withColumn("is_marker", lit(True))
    )


class TransactionGate(MergeJob):
    """Buffer a transaction's changes until the event count in its END marker is reached.

    The deduplicated changes are then appended to ``released`` in one commit, as the original
    records plus ``txn_id`` and ``txn_order``. A transaction is open until its END marker arrives,
    then complete or incomplete. Markers and changes may arrive in any order, on any topic and
    arbitrarily late.

    Counts are updated incrementally, and buffered changes are read once, when their transaction
    completes. Only transactions with changes in earlier batches are checked for redeliveries. Each
    batch is joined against the exceptional cases: its duplicates and pending transactions. These
    are materialized first so that Spark knows their size and, when they are small, can broadcast
    them instead of shuffling the batch.
    """

    def __init__(self, spark: SparkSession, target: StreamTarget):
        super().__init__(spark, target)
        zone = counter_zone("txn_id", _ZONE_BITS)
        txn_record_schema = f"{RECORD_SCHEMA}, txn_id string, txn_order bigint"
        change_id_schema = f"op string, log_file string, log_pos bigint, log_row bigint, {KEYLESS_READ_ID_SCHEMA}"
        self.released = BatchTable(
            spark, self.table_path("released"), txn_record_schema
        )
        self._held = KeyedTable(
            spark,
            self.table_path("held"),
            f"{txn_record_schema}, {change_id_schema}",
            _DEDUP_KEY,
            zone=zone,
        )
        # Rows with a null op track a transaction's distinct txn_order values and topics. Very large
        # transactions span multiple zones, so their batches don't scan their earlier changes.
        order_bucket = coalesce("txn_order", lit(0)).bitwiseAND(-1 << _ZONE_BITS)
        self._seen = BatchTable(
            spark,
            self.table_path("seen"),
            f"txn_id string, txn_order bigint, topic string, record_key binary, {change_id_schema}",
            ZoneSpec(zone.place.bitwiseXOR(order_bucket), _ZONE_BITS),
        )
        self._progress = KeyedTable(
            spark,
            self.table_path("progress"),
            """txn_id string, status string, expected_count bigint, seen_count bigint,
               topic_count bigint""",
            keys=["txn_id"],
            zone=zone,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        marker = parse_object(
            value_text(), "status string, id string, event_count string"
        )
        expected_count = when(
            col("status") == "END", parse_as(col("event_count"), "bigint")
        )
        markers = (
            records.filter("is_marker")
            .select(inline_outer(array(marker)))
            .filter("status IN ('BEGIN', 'END')")
            .select(col("id").alias("txn_id"), expected_count.alias("expected_count"))
        )
        transaction = col("transaction")
        changes = decode_changes(
            records.filter("NOT is_marker"), NO_FIELDS, ["transaction"]
        ).select(
            *RECORD_COLUMNS,
            transaction["id"].alias("txn_id"),
            parse_as(transaction["total_order"], "bigint").alias("txn_order"),
            "op",
            *POSITION_COLUMNS,
            keyless_read_id().alias("lone_read"),
        )
        return union_all([changes, markers]).filter("txn_id IS NOT NULL")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with staged(_deduplicate_batch(batch)) as deduplicated:
            changes = deduplicated.filter("op IS NOT NULL")
            txn_ids = deduplicated.select("txn_id").distinct()
            with (
                staged(
                    self._progress.lookup(txn_ids, before=batch_id)
                ) as prior_progress,
                staged(
                    _find_candidate_duplicate_positions(changes, prior_progress)
                ) as positions,
                staged(self._seen.lookup(positions, before=batch_id)) as seen_rows,
            ):
                new_tracking_rows = anti_join(_build_tracking_rows(changes), seen_rows)
                partial_counts = union_all(
                    [
                        deduplicated["txn_id", "expected_count"],
                        _compute_count_increments(new_tracking_rows),
                        prior_progress,
                    ]
                )

                def update_progress_and_release() -> None:
                    self._progress.append(
                        _aggregate_transaction_status(partial_counts), batch_id
                    )
                    self._release(
                        anti_join(changes, seen_rows), prior_progress, batch_id
                    )

                append_seen = partial(self._seen.append, new_tracking_rows, batch_id)
                run_concurrently(
                    batch.sparkSession, (update_progress_and_release, append_seen)
                )

    def _release(
        self, new_changes: DataFrame, prior_progress: DataFrame, batch_id: int
    ) -> None:
        """Release the changes of complete transactions and buffer the remaining new changes."""
        is_pending = col("status") != "complete"
        with staged(
            self._progress.batch(batch_id).filter(is_pending).select("txn_id")
        ) as pending_txns:
            completed_txns = anti_join(
                prior_progress.filter(is_pending).select("txn_id"), pending_txns
            )
            with staged(
                self._held.lookup(completed_txns, before=batch_id)
            ) as ready_changes:
                to_release = union_all(
                    [anti_join(new_changes, pending_txns), ready_changes]
                )
                buffer_deletes = ready_changes[_DEDUP_KEY].withColumn(
                    "was_held", lit(True)
                )
                buffer_updates = union_all(
                    [semi_join(new_changes, pending_txns), buffer_deletes]
                )
                writes = (
                    partial(
                        self.released.append,
                        to_release[self.released.schema.names],
                        batch_id,
                    ),
                    partial(
                        self._held.append,
                        buffer_updates,
                        batch_id,
                        buffer_updates.was_held,
                    ),
                )
                run_concurrently(new_changes.sparkSession, writes)

    def held(self) -> DataFrame:
        """Return the buffered changes whose transactions are not yet complete."""
        return self._held.read().select(*self.released.schema.names)

    def read(self) -> DataFrame:
        """Return the ``status`` and counts of every transaction seen so far."""
        return self._progress.read()


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    # Spark sorts by a prefix of the first grouping key. Markers have no log_pos, so hash txn_id.
    with_sort_key = batch.withColumn("lead", coalesce("log_pos", xxhash64("txn_id")))
    return first_per_key(
        with_sort_key, ("lead", *_DEDUP_KEY, "expected_count"), DELIVERY_COLUMNS
    ).drop("lead")


def _find_candidate_duplicate_positions(
    changes: DataFrame, prior_progress: DataFrame
) -> DataFrame:
    """Return the positions where earlier batches may have stored tracking rows for ``changes``.

    See :func:`_build_tracking_rows`. Topic rows have a null ``txn_order``. So do changes with
    neither an order nor a topic, which are not reflected in any count.
    """
    started_txns = prior_progress.filter("seen_count + topic_count > 0").select(
        "txn_id"
    )
    uncounted = changes.filter("txn_order IS NULL AND topic IS NULL")[
        _TXN_POSITION_COLUMNS
    ]
    return union_all(
        [
            semi_join(changes[_TXN_POSITION_COLUMNS], started_txns),
            started_txns,
            uncounted,
        ]
    ).distinct()


def _build_tracking_rows(changes: DataFrame) -> DataFrame:
    """Return one row per deduplicated change and per distinct order or topic of a transaction."""
    orders_and_topics = union_all(
        [changes[_TXN_POSITION_COLUMNS].dropna(), changes["txn_id", "topic"]]
    )
    return union_all([changes[_DEDUP_KEY], orders_and_topics.distinct()])


def _compute_count_increments(new_tracking_rows: DataFrame) -> DataFrame:
    return new_tracking_rows.filter("op IS NULL").selectExpr(
        "txn_id",
        "bigint(txn_order IS NOT NULL) AS seen_count",
        "bigint(topic IS NOT NULL) AS topic_count",
    )


def _aggregate_transaction_status(partial_counts: DataFrame) -> DataFrame:
    counts = partial_counts.groupBy("txn_id").agg(
        F.max("expected_count").alias("expected_count"),
        coalesce(F.sum("seen_count"), lit(0)).alias("seen_count"),
        coalesce(F.sum("topic_count"), lit(0)).alias("topic_count"),
    )
    status = expr("""CASE WHEN expected_count IS NULL THEN 'open'
                            WHEN seen_count >= expected_count THEN 'complete'
                            ELSE 'incomplete' END""")
    return counts.withColumn("status", status)
