"""Test how often a server's replicas scan a micro-batch and how they handle edge-case records."""

from rowtide.sources.records import RecordFolder
from rowtide.storage.batches import BatchTable
from rowtide.streaming.evolving import ServerReplicas, union_with_schema_history
from tests.helpers import assert_same_rows, write_stream_input, envelope, record


def test_replicas_read_each_record_once(spark, inbox, target, tmp_path, monkeypatch):
    original_commit = BatchTable._commit
    commit_events = []
    scanned_files = []

    def spy_commit(table, df, *args):
        if table.location.name == "layouts":
            scanned_files.extend(df.inputFiles())
        commit_events.append(f"begin {table.location.name}")
        original_commit(table, df, *args)
        commit_events.append(f"end {table.location.name}")

    monkeypatch.setattr(BatchTable, "_commit", spy_commit)
    table_change = {
        "id": "shop.t",
        "table": {"columns": [{"name": "a", "typeName": "INT"}]},
    }
    schema_change = {
        "position": {"file": "log.1", "pos": 1},
        "tableChanges": [table_change],
    }
    history = [
        (schema_change, None),
        (None, None),
        (envelope("c", 9, {"a": 9}), "misplaced"),
    ]
    changes = [
        *[(envelope("u", 3, {"a": 3}), "twice")] * 2,
        (envelope("c", 2, {"a": 2}), "twice"),
        (envelope("c", 4, {"a": None}), ""),
        (envelope("c", 5, {"a": 5}), None),
        (envelope("d", 6, {"a": 6}), "deleted"),
        (None, "deleted"),
    ]
    history_source = RecordFolder(str(tmp_path / "history"))
    for folder, entries in ((history_source, history), (inbox, changes)):
        write_stream_input(
            folder.path,
            [record(n, *entry, "hub.shop.t") for n, entry in enumerate(entries)],
        )
    job = ServerReplicas(spark, target)
    query = job.start(
        union_with_schema_history(inbox.stream(spark), history_source.stream(spark))
    )
    query.awaitTermination()
    write_stream_input(inbox.path, [])
    job.run(
        union_with_schema_history(inbox.stream(spark), history_source.stream(spark))
    )
    [(_, replica_df)] = job.replicas().values()
    assert_same_rows(replica_df.select("key_text", "a"), [("twice", 3), ("", None)])
    assert sum(batch.numInputRows for batch in query.recentProgress) <= len(
        history + changes
    )
    assert scanned_files and not any("/images/" in file for file in scanned_files)
    assert commit_events[:3] == ["begin history", "end history", "begin images"]
