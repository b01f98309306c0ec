"""Incrementally maintained materialized views that join the shop's change streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, unix_millis

from rowtide.catalog import CUSTOMERS, ORDER_LINES, ORDERS, PAYMENTS, shop_topic
from rowtide.frames import cached, lookup_join, run_concurrently, union_all
from rowtide.functions.times import HOUR_SECONDS, period_number
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    decode_changes,
    decode_typed_changes,
)
from rowtide.storage.batches import BatchTable, KeyedTable, id_zone
from rowtide.storage.replica import Replica
from rowtide.storage.scratch import staged
from rowtide.streaming.runner import MergeJob, StreamTarget

_ORDER_TOTAL = "CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2))"


class OrderTotals(MergeJob):
    """Maintains one row per current order, with its customer's country and the sum of its lines.

    The three tables are replicated, and each batch recomputes only the orders that it affects:
    those that changed, those with a changed line, and those whose customer's country changed. The
    last group is looked up in an index of every order ever associated with each customer.
    """

    TOPICS = tuple(map(shop_topic, (ORDERS, ORDER_LINES, CUSTOMERS)))

    def __init__(self, spark: SparkSession, target: StreamTarget):
        super().__init__(spark, target)
        self._replicas = (
            Replica(
                spark,
                self.table_path("orders"),
                ORDERS.narrowed("status", "customerNumber"),
            ),
            Replica(
                spark,
                self.table_path("lines"),
                ORDER_LINES.narrowed("quantity", "unitPrice"),
            ),
            Replica(spark, self.table_path("customers"), CUSTOMERS.narrowed("country")),
        )
        self._owners = KeyedTable(
            spark,
            self.table_path("owners"),
            "customer_number bigint, order_id bigint",
            keys=["customer_number", "order_id"],
            zone=id_zone("customer_number"),
        )
        self._view = KeyedTable(
            spark,
            self.table_path("totals"),
            """order_id bigint, status string, customer_number bigint, country string,
               line_count bigint, order_total decimal(38,2)""",
            keys=["order_id"],
            zone=id_zone("order_id"),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        fields = tuple(
            dict.fromkeys(f for replica in self._replicas for f in replica.spec.fields)
        )
        return decode_changes(records, fields).select(*CHANGE_COLUMNS, "image")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def get_typed_changes(replica: Replica) -> DataFrame:
            topic_changes = batch.filter(col("topic") == shop_topic(replica.spec))
            return topic_changes.select(*CHANGE_COLUMNS, *replica.spec.typed("image"))

        with cached(batch):
            index_rows = (
                get_typed_changes(self._replicas[0])[self._owners.keys]
                .dropna()
                .distinct()
            )
            writes = [
                partial(table.merge, get_typed_changes(table), batch_id)
                for table in self._replicas
            ]
            writes.append(partial(self._owners.append, index_rows, batch_id))
            run_concurrently(batch.sparkSession, writes)
        orders, lines, customers = self._replicas
        country_changes = customers.effects(batch_id).filter(
            "NOT old.country <=> new.country"
        )
        with cached(country_changes[customers.keys]) as changed_customer_keys:
            customer_orders = self._owners.lookup(
                changed_customer_keys, before=batch_id
            )
            sources = (orders.batch(batch_id), lines.batch(batch_id), customer_orders)
            with staged(
                union_all(df.select("order_id") for df in sources).distinct()
            ) as affected_ids:
                self._view.append(
                    self._totals(affected_ids), batch_id, deletes=col("op").isNull()
                )

    def _totals(self, order_ids: DataFrame) -> DataFrame:
        """Compute the view rows for the given orders; ``op`` is null for those that don't exist."""
        orders, lines, customers = self._replicas
        current_orders = orders.lookup(order_ids)
        countries = customers.lookup(current_orders[customers.keys].distinct())[
            customers.spec.columns
        ]
        totals = (
            union_all([order_ids, lines.lookup(order_ids)])
            .groupBy("order_id")
            .agg(
                count("line_no").alias("line_count"),
                expr(_ORDER_TOTAL).alias("order_total"),
            )
        )
        return lookup_join(
            totals.join(current_orders, "order_id", "left"), countries, customers.keys
        )

    def read(self) -> DataFrame:
        """Return the view as of the last batch."""
        return self._view.read()


class OrderPayments(MergeJob):
    """Matches newly inserted orders with payments committed up to ``within_hours`` after them.

    Either side may arrive first, with any delay: new orders are joined to all stored payments and
    new payments to orders from earlier batches, so each match is found and written exactly once.
    """

    TOPICS = tuple(map(shop_topic, (ORDERS, PAYMENTS)))
    _ORDER = "order_id bigint, order_commit timestamp"
    _PAYMENT = "payment_id bigint, payment_commit timestamp, amount decimal(18,2)"

    def __init__(
        self, spark: SparkSession, target: StreamTarget, within_hours: int = 24
    ):
        super().__init__(spark, target)
        self._within_seconds = within_hours * HOUR_SECONDS
        schemas = {
            "orders": self._ORDER,
            "payments": f"order_id bigint, {self._PAYMENT}",
            "matches": f"{self._ORDER}, {self._PAYMENT}, wait_ms bigint",
        }
        self._orders, self._payments, self.matches = (
            BatchTable(spark, self.table_path(name), schema, id_zone("order_id"))
            for name, schema in schemas.items()
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        inserts = decode_typed_changes(records, PAYMENTS).filter(
            "op = 'c' AND order_id IS NOT NULL"
        )
        return inserts.select("topic", "commit_time", *PAYMENTS.columns)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def append_new_rows(table: BatchTable, topic: str, time_column: str) -> None:
            topic_rows = batch.filter(col("topic") == topic).withColumnRenamed(
                "commit_time", time_column
            )
            table.append_unseen(
                topic_rows.select(*table.schema.names).distinct(), batch_id
            )

        join_sides = zip(
            (self._orders, self._payments),
            self.TOPICS,
            ("order_commit", "payment_commit"),
        )
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                [partial(append_new_rows, *side) for side in join_sides],
            )
        orders = self._orders.batch(batch_id)
        payments = self._payments.batch(batch_id)
        all_payments = self._payments.lookup(orders.select("order_id").distinct())
        earlier_orders = self._orders.lookup(
            payments.select("order_id").distinct(), batch_id
        )
        new_matches = self._match(orders, all_payments).unionByName(
            self._match(earlier_orders, payments)
        )
        self.matches.append(new_matches, batch_id)

    def _match(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Join on order ID and time bucket, so a hot key is compared only with nearby payments."""
        order_bucket = period_number(col("order_commit"), self._within_seconds)
        payment_bucket = period_number(col("payment_commit"), self._within_seconds)
        return (
            orders.withColumn("period", explode(array(order_bucket, order_bucket + 1)))
            .join(payments.withColumn("period", payment_bucket), ["order_id", "period"])
            .withColumn(
                "wait_ms", unix_millis("payment_commit") - unix_millis("order_commit")
            )
            .filter(col("wait_ms").between(0, self._within_seconds * 1000))
            .drop("period")
        )

    def read(self) -> DataFrame:
        """Return one row per match, plus one with null payment columns per unmatched order."""
        matches = self.matches.read()
        join_keys = ["order_id", "order_commit"]
        unmatched = self._orders.read().join(
            matches.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return union_all([matches, unmatched])
