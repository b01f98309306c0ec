"""Jobs that analyze relationships between the shop's rows and transactions."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import CUSTOMERS, EMPLOYEES, shop_topic
from rowtide.operators import links
from rowtide.operators.changes import decode_typed_changes
from rowtide.operators.replicas import get_current_rows
from rowtide.plans import inputs


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current rows whose declared foreign keys reference a deleted or missing parent row."""
    records_df = inputs.records(spark, data_dir, "shop_feed")
    return links.find_orphans(records_df, inputs.specs(spark, data_dir))


def follow_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve primary key changes, mapping each old customer number to the latest one."""
    records_df = inputs.feed(spark, data_dir, "shop_feed").replay(
        spark, [shop_topic(CUSTOMERS)]
    )
    return links.resolve_key_changes(records_df, CUSTOMERS).selectExpr(
        "node AS old_number",
        "next AS next_number",
        "last AS final_number",
        "int(hops) AS hops",
    )


def transaction_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into groups that share no row, so they can be replayed independently."""
    return links.find_conflict_groups(inputs.records(spark, data_dir, "shop_feed"))


def employee_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current employee's top manager and depth, flagging broken chains and cycles."""
    records_df = inputs.feed(spark, data_dir, "shop_feed").replay(
        spark, [shop_topic(EMPLOYEES)]
    )
    employees_df = get_current_rows(
        decode_typed_changes(records_df, EMPLOYEES), EMPLOYEES
    )
    return links.resolve_hierarchy(employees_df, "employee_id", "manager_id")
