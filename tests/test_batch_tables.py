"""Test tables committed by batch ID, and their underlying storage locations and scratch space."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rowtide.storage.batches import BatchTable, KeyedTable, ZoneSpec
from rowtide.storage.locations import (
    Location,
    folder_name,
    gcs_service_account_settings,
    configure_storage,
)
from rowtide.storage.scratch import (
    OUTPUT_ROOT_SETTING,
    output_location,
    scratch_location,
)
from tests.helpers import assert_same_rows, list_data_files, collect_rows

SCHEMA = "id bigint, version bigint"


def rows(spark, *pairs):
    return spark.createDataFrame(pa.table(dict(zip(("id", "version"), zip(*pairs)))))


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    table.append(rows(spark, (1, 1)), 0)
    files = list_data_files(tmp_path)
    table.append(rows(spark, (2, 2)), 0)
    assert collect_rows(table.read()) == collect_rows(table.batch(0)) == [(1, 1)]
    assert list_data_files(tmp_path) == files


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, (1, 1)))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), id) AS version"
    )
    for write in (table.replace, lambda df: table.append(df, 1)):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert collect_rows(table.read()) == [(1, 1)]
    snapshot_df = table.read()
    assert collect_rows(table.replace(rows(spark, (2, 2)))) == [(2, 2)]
    assert collect_rows(snapshot_df) == [(1, 1)]
    assert len(table.superseded_folders()) == 1


def test_compaction_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], order=["version"])
    table.append(rows(spark, (1, 5), (2, 5)), 0, deletes=col("id") == 1)
    for batch_id in range(1, 9):
        table.append(rows(spark, (3, batch_id)), batch_id)
    table.append(rows(spark, (1, 4), (2, 4), (3, 9)), 9)
    assert len(table.superseded_folders()) == 8
    assert len((table.location / "_commits").names()) == 3
    assert_same_rows(table.read(), [(2, 5), (3, 9)])
    assert_same_rows(table.read(before=9), [(2, 5), (3, 8)])
    effects_df = table.effects(9).select(
        "id", "old.version", col("new.version").alias("now")
    )
    assert_same_rows(effects_df, [(1, None, None), (2, 5, 5), (3, 8, 9)])


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.append(rows(spark, (1, 1), (2, 1), (3, 1)), 0)
    table.revise(table.read(), rows(spark, (1, 1), (2, 2), (4, None)), 1)
    assert_same_rows(table.read(), [(1, 1), (2, 2), (4, None)])
    assert_same_rows(table.batch(1).select("id"), [(2,), (3,), (4,)])


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_lookup_file_count_is_independent_of_table_size(spark, tmp_path, size):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ZoneSpec(col("id"), 7))
    table.append(
        spark.range(size).selectExpr("nullif(id, 0) AS id", "id AS version"), 0
    )
    matched_df = table.lookup(
        rows(spark, (5, 0), (990, 0), (None, 0), (-1, 0)).select("id")
    )
    assert len(matched_df.inputFiles()) == 2
    assert_same_rows(matched_df, [(5, 5), (990, 990), (None, 0)])


def test_only_locations_created_by_current_run_can_be_discarded(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    owned_location = root.new_child("work")
    (owned_location / "file").touch()
    for unowned_location in (root, root / owned_location.name):
        with pytest.raises(PermissionError):
            unowned_location.discard()
    owned_location.discard()
    assert root.exists() and root.names() == []


def test_folder_name_prevents_path_traversal_and_hidden_folders():
    names = map(folder_name, ("../a/b", "..", ".a.b", "_a.b", ""))
    assert list(names) == ["%2E.%2Fa%2Fb", "%2E.", "%2Ea.b", "%5Fa.b", "%"]


def test_output_location_is_separate_from_scratch_space(spark, tmp_path):
    checkpoint_root = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    assert (checkpoint_root / "scratch").holds(scratch_location(spark, "work"))
    assert (checkpoint_root / "outputs").holds(output_location(spark, "result"))
    session = spark.newSession()
    session.conf.set(OUTPUT_ROOT_SETTING, str(tmp_path))
    assert Location(spark, str(tmp_path)).holds(output_location(session, "result"))


def test_storage_settings_propagate_to_hadoop_conf(spark):
    session = spark.newSession()
    configure_storage(
        session, gcs_service_account_settings("/made/up/for/the/test.json")
    )
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert (
        hadoop_conf.get("fs.gs.auth.service.account.json.keyfile")
        == "/made/up/for/the/test.json"
    )


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    checkpoint_root = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    assert checkpoint_root.holds(scratch_location(spark, "work"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(SimpleNamespace(sparkContext=context, conf={}), "work")
