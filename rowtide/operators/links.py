"""Relationships between rows and transactions: foreign keys, key changes and conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    transform,
)

from rowtide.frames import last_per_key, local_frame, lookup_join, semi_join, named
from rowtide.functions.typed_text import parse_as
from rowtide.operators.changes import (
    LOG_ORDER,
    NO_FIELDS,
    POSITION_COLUMNS,
    decode_changes,
    has_key,
    is_delete,
    decode_typed_changes,
)
from rowtide.operators.envelopes import key_text
from rowtide.operators.graphs import resolve_chains, find_connected_components
from rowtide.operators.routing import with_table_path
from rowtide.specs import TableSpec
from rowtide.storage.scratch import Workspace

_RELATIONSHIP_SCHEMA = """table_path string, key_field string,
    foreign_keys array<struct<field_name string, parent_table string>>"""


def _get_table_relationships(specs: Sequence[TableSpec]) -> list[dict]:
    """Return the foreign keys and referenced key field of each child or parent table."""
    single_column_keys = {
        spec.path: spec.key_fields[0] for spec in specs if len(spec.key_fields) == 1
    }
    foreign_keys = {
        spec.path: [
            (f.name, f.refers_to)
            for f in spec.fields
            if f.refers_to in single_column_keys
        ]
        for spec in specs
    }
    parents = {
        parent for references in foreign_keys.values() for _, parent in references
    }
    return [
        {
            "table_path": path,
            "key_field": single_column_keys[path] if path in parents else None,
            "foreign_keys": references,
        }
        for path, references in foreign_keys.items()
        if references or path in parents
    ]


def find_orphans(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Find current rows whose declared foreign key matches no current row in the parent table.

    ``cause`` is deleted if the feed contains a delete for that parent, otherwise never_seen.
    """
    relationships = local_frame(
        records.sparkSession, _get_table_relationships(specs), _RELATIONSHIP_SCHEMA
    )
    image = col("image")
    references = transform(
        "foreign_keys",
        lambda fk: fk.withField(
            "parent_id", parse_as(image[fk["field_name"]], "bigint")
        ),
    )
    changes = decode_changes(
        with_table_path(records).join(broadcast(relationships), "table_path")
    )
    changes_with_refs = changes.select(
        "topic",
        "record_key",
        "table_path",
        "op",
        *LOG_ORDER,
        parse_as(image[col("key_field")], "bigint").alias("own_id"),
        references.alias("pointers"),
    )
    with Workspace(records.sparkSession, "orphans") as workspace:
        return workspace.result(
            _find_dangling_references(workspace.store(changes_with_refs))
        )


def _find_dangling_references(changes: DataFrame) -> DataFrame:
    keyed_changes = changes.filter("record_key IS NOT NULL")
    current_rows = last_per_key(
        keyed_changes, ["record_key", "topic"], LOG_ORDER
    ).filter(~is_delete())
    parents = (
        current_rows.unionByName(changes.filter(is_delete()))
        .filter("own_id IS NOT NULL")
        .groupBy(expr("table_path AS parent_table"), expr("own_id AS parent_id"))
        .agg(bool_and(is_delete()).alias("is_gone"))
    )
    children = current_rows.select(
        "topic", key_text().alias("key_text"), inline("pointers")
    )
    return (
        lookup_join(
            children.filter("parent_id IS NOT NULL"),
            parents,
            ["parent_table", "parent_id"],
        )
        .filter("is_gone IS NOT false")
        .selectExpr(
            "topic",
            "key_text",
            "field_name",
            "parent_table",
            "parent_id",
            "IF(is_gone, 'deleted', 'never_seen') AS cause",
        )
    )


def resolve_key_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Resolve single-column key changes to ``node``, ``next``, ``last`` and ``hops`` per old key.

    A key change is logged as a delete and an insert at the same position. If an old key has several,
    the latest is used, with ties broken by the largest new key.
    """
    [key_column] = spec.key_columns
    key_events = (
        decode_typed_changes(records, spec.narrowed())
        .filter(has_key(spec) & col("op").isin("c", "d"))
        .select(*POSITION_COLUMNS, "op", named(key_column).alias("node"))
        .distinct()
    )
    with Workspace(records.sparkSession, "key-changes") as workspace:
        return workspace.result(
            resolve_chains(
                _build_key_change_edges(workspace.store(key_events)), workspace
            )
        )


def _build_key_change_edges(key_events: DataFrame) -> DataFrame:
    # A delete links to the largest other key inserted at its position, so only the top two are needed.
    inserts = key_events.filter("op = 'c'")
    max_keys = inserts.groupBy(*POSITION_COLUMNS).agg(F.max("node").alias("greatest"))
    targets = (
        lookup_join(inserts, max_keys, POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS, "greatest")
        .agg(expr("max(node) FILTER (WHERE node < greatest)").alias("second"))
    )
    edges = (
        lookup_join(key_events.filter(is_delete()), targets, POSITION_COLUMNS)
        .selectExpr(
            *POSITION_COLUMNS, "node", "IF(node = greatest, second, greatest) AS next"
        )
        .filter("next IS NOT NULL")
    )
    return last_per_key(edges, ["node"], [*POSITION_COLUMNS, "next"])


def resolve_hierarchy(df: DataFrame, key_column: str, parent_column: str) -> DataFrame:
    """Resolve a self-referencing hierarchy, adding ``outcome``, ``root_id`` and ``depth``.

    ``outcome`` is top if the chain ends at a row with a null parent, broken if it ends at one whose
    parent is missing, and ring if it enters a cycle.
    """
    with Workspace(df.sparkSession, "hierarchy") as workspace:
        nodes = workspace.store(
            df.select(
                named(key_column).alias("node"), named(parent_column).alias("next")
            )
        )
        chains = resolve_chains(
            semi_join(nodes, nodes.selectExpr("node AS next")), workspace
        )
        return workspace.result(
            _classify_hierarchy_nodes(nodes, chains, key_column, parent_column)
        )


def _classify_hierarchy_nodes(
    nodes: DataFrame, chains: DataFrame, key_column: str, parent_column: str
) -> DataFrame:
    roots = nodes.selectExpr(
        "node AS root_id", "IF(next IS NULL, 'top', 'broken') AS outcome"
    )
    nodes_with_chain = nodes.join(
        chains.selectExpr("node", "struct(last, hops) AS chain"), "node", "left"
    )
    nodes_with_root = nodes_with_chain.withColumn(
        "root_id", expr("IF(chain IS NULL, node, chain.last)")
    )
    return lookup_join(nodes_with_root, roots, ["root_id"]).select(
        col("node").alias(key_column),
        col("next").alias(parent_column),
        expr("coalesce(outcome, 'ring') AS outcome"),
        "root_id",
        expr("int(IF(chain IS NULL, 0, chain.hops)) AS depth"),
    )


def find_conflict_groups(records: DataFrame) -> DataFrame:
    """Group transactions that conflict, directly or transitively, by writing to the same row.

    Different groups can be replayed independently. A group's ID is its smallest transaction ID.
    """
    row_keys = ["topic", "record_key"]
    writes = (
        decode_changes(records, NO_FIELDS, ["transaction"])
        .select(col("transaction")["id"].alias("txn_id"), *row_keys)
        .filter("txn_id IS NOT NULL")
        .distinct()
    )
    with Workspace(records.sparkSession, "conflicts") as workspace:
        return workspace.result(
            _group_by_shared_rows(workspace, workspace.store(writes), row_keys)
        )


def _group_by_shared_rows(
    workspace: Workspace, writes: DataFrame, row_keys: list[str]
) -> DataFrame:
    # Link each transaction to the row's smallest transaction ID; a star graph avoids pairwise edges.
    keyed_writes = writes.filter("record_key IS NOT NULL")
    min_txn_ids = keyed_writes.groupBy(*row_keys).agg(F.min("txn_id").alias("low"))
    edges = (
        lookup_join(keyed_writes, min_txn_ids, row_keys)
        .selectExpr("txn_id AS high", "low")
        .filter("high > low")
    )
    members = find_connected_components(edges, workspace).selectExpr(
        "node AS txn_id", "least AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    txn_groups = writes.select("txn_id").distinct().join(members, "txn_id", "left")
    txn_groups = txn_groups.withColumn("group_id", coalesce("group_id", "txn_id"))
    return lookup_join(txn_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})
