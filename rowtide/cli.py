"""Command-line interface. Cluster, packages and storage credentials come from ``spark-submit``."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide import catalog
from rowtide.functions.topics import topic_name
from rowtide.models.jobs import DurationModel, FailureModel, extract_new_jobs
from rowtide.operators import delivery, replicas, routing, undo, upkeep
from rowtide.operators.capture import LogPosition, WireFormat
from rowtide.operators.changes import decode_typed_changes
from rowtide.operators.envelopes import after_rows, unwrap_keys
from rowtide.plans.registry import JOBS
from rowtide.publishing import CapturedTable, Publisher, capture_and_land
from rowtide.session import session_builder
from rowtide.sources.database import FileTable, JdbcTable, SourceTable
from rowtide.sources.records import RecordFolder, empty_records, open_feed
from rowtide.specs import Field, TableSpec, load_specs
from rowtide.storage.batches import BatchTable
from rowtide.storage.hourly import HourlyTable
from rowtide.storage.locations import topic_location, configure_storage
from rowtide.storage.scratch import staged
from rowtide.storage.self_described import EmbeddedSchemaTables
from rowtide.streaming.capture import LogCapture, SnapshotThenStream
from rowtide.streaming.evolving import ServerReplicas, union_with_schema_history
from rowtide.streaming.landing import (
    DeclaredLanding,
    TopicLanding,
    ValidatedLanding,
    ValidatedTables,
)
from rowtide.streaming.monitors import ChangeRates, FailureWindows, HeartbeatSessions
from rowtide.streaming.runner import StreamTarget
from rowtide.streaming.sales import OrderPayments, OrderTotals
from rowtide.streaming.tables import (
    GrowingLanding,
    LiveHistory,
    LiveReplica,
    OnceOnlyLanding,
)
from rowtide.streaming.transactions import (
    TransactionGate,
    union_with_transaction_markers,
)

Options = argparse.Namespace


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _position(text: str) -> LogPosition:
    file, *offsets = text.split(":")
    return LogPosition(file, *map(int, offsets))


def _spec(
    spark: SparkSession, options: Options, job_spec: TableSpec = catalog.JOB
) -> TableSpec:
    """Look up the topic's table spec in ``--specs`` if given, otherwise in the bundled catalog."""
    specs = (
        _load_table_specs(spark, options)
        if options.specs
        else [job_spec, *catalog.SHOP_TABLES]
    )
    for spec in specs:
        if options.topic == topic_name(options.topic.partition(".")[0], spec.path):
            return spec
    raise SystemExit(
        f"no spec for the topic {options.topic}; give a table of them with --specs"
    )


def _load_table_specs(spark: SparkSession, options: Options) -> list[TableSpec]:
    return load_specs(spark.read.parquet(options.specs))


def _read_feed_batch(spark: SparkSession, options: Options) -> DataFrame:
    return unwrap_keys(
        open_feed(options.source).replay(spark, options.topic.split(","))
    )


def _read_feed_stream(spark: SparkSession, options: Options, *topics: str) -> DataFrame:
    selected_topics = topics or options.topic.split(",")
    return unwrap_keys(open_feed(options.source).stream(spark, selected_topics))


def _build_target(options: Options) -> StreamTarget:
    return StreamTarget(
        options.root, options.checkpoint, options.interval, options.drain
    )


def _publisher(spark: SparkSession, options: Options, server: str) -> Publisher:
    wire_format = WireFormat(
        server,
        wrapped=options.wrapped,
        wrapped_keys=options.wrapped_keys,
        tombstones=not options.no_tombstones,
        epoch_times=options.epoch_times,
    )
    return Publisher(spark, open_feed(options.feed), wire_format)


def _open_landed_table(
    spark: SparkSession, options: Options
) -> tuple[HourlyTable, TableSpec]:
    spec = _spec(spark, options, catalog.LANDED_JOB)
    schema = after_rows(empty_records(spark), spec, options.keep).schema
    path = topic_location(spark, options.root, options.topic)
    return HourlyTable(spark, path, schema, options.format), spec


def _report_replaced_files(table: HourlyTable) -> None:
    if table.replaced_files().exists():
        print(f"Replaced files are kept until you clear {table.replaced_files().path}")


def _land(spark: SparkSession, options: Options) -> None:
    """Stream a topic into an append-only table partitioned by hour."""
    job = TopicLanding(
        spark,
        _build_target(options),
        options.topic,
        _spec(spark, options, catalog.LANDED_JOB),
        options.format,
        options.keep,
        options.drop_empty,
        options.file_sink,
    )
    job.run(_read_feed_stream(spark, options))


def _land_tables(spark: SparkSession, options: Options) -> None:
    """Stream every declared table of a server into its own hourly table."""
    specs = _load_table_specs(spark, options)
    topics = (topic_name(options.server, spec.path) for spec in specs)
    DeclaredLanding(spark, _build_target(options), specs).run(
        _read_feed_stream(spark, options, *topics)
    )


def _land_validated(spark: SparkSession, options: Options) -> None:
    """Stream a topic's valid changes into hourly partitions and quarantine invalid records."""
    spec = _spec(spark, options, catalog.LANDED_JOB)
    ValidatedLanding(spark, _build_target(options), options.topic, spec).run(
        _read_feed_stream(spark, options)
    )


def _redrive(spark: SparkSession, options: Options) -> None:
    """Revalidate quarantined records against a corrected spec and land those that now pass."""
    spec = _spec(spark, options)
    for field_type, fallback in options.fallback:
        spec = spec.with_fallback(field_type, fallback)
    tables = ValidatedTables(spark, options.root, options.topic, spec)
    tables.redrive()
    _report_replaced_files(tables.quarantined)


def _land_by_schemas(spark: SparkSession, options: Options) -> DataFrame:
    """Land a feed's tables using their embedded schemas, and list the topics that have none."""
    return EmbeddedSchemaTables(spark, options.root).land(
        open_feed(options.source).replay(spark)
    )


def _replicate_server(spark: SparkSession, options: Options) -> None:
    """Maintain typed replicas of all tables in a feed, following their schema history."""
    records = unwrap_keys(open_feed(options.source).stream(spark))
    schema_history = open_feed(options.schema_history).stream(
        spark, options.history_topic
    )
    ServerReplicas(spark, _build_target(options)).run(
        union_with_schema_history(records, schema_history)
    )


_TABLE_VIEWS = {
    "replica": LiveReplica,
    "history": LiveHistory,
    "once-only": OnceOnlyLanding,
}
_FEED_VIEWS = {
    "growing": GrowingLanding,
    "change-rates": ChangeRates,
    "failure-windows": FailureWindows,
    "heartbeat-sessions": HeartbeatSessions,
    "order-totals": OrderTotals,
    "order-payments": OrderPayments,
}


def _maintain_view(spark: SparkSession, options: Options) -> None:
    """Incrementally maintain a replica, history or other view from a stream."""
    if options.view in _TABLE_VIEWS:
        job = _TABLE_VIEWS[options.view](
            spark, _build_target(options), _spec(spark, options)
        )
    else:
        job = _FEED_VIEWS[options.view](spark, _build_target(options))
    job.run(_read_feed_stream(spark, options, *job.TOPICS))


def _release_transactions(spark: SparkSession, options: Options) -> None:
    """Buffer changes from the given topics and emit only complete transactions."""
    markers = open_feed(options.markers).stream(spark, [options.marker_topic])
    TransactionGate(spark, _build_target(options)).run(
        union_with_transaction_markers(_read_feed_stream(spark, options), markers)
    )


def _publish_log(spark: SparkSession, options: Options) -> None:
    """Publish logged row events as keyed envelopes, one topic per table."""
    _publisher(spark, options, options.server).publish_log(
        spark.read.parquet(options.events),
        _load_table_specs(spark, options),
        options.include_database,
        options.include_table,
    )


def _follow_log(spark: SparkSession, options: Options) -> None:
    """Stream row events from a directory and publish each once, with wrapped keys and values."""
    publisher = _publisher(spark, options, options.server)
    capture_args = (
        _load_table_specs(spark, options),
        options.include_database,
        options.include_table,
    )
    reader = spark.readStream.schema(spark.read.parquet(options.events).schema)
    LogCapture(publisher, _build_target(options), *capture_args).run(
        reader.parquet(options.events)
    )


def _snapshot_then_follow(spark: SparkSession, options: Options) -> None:
    """Publish a table snapshot taken at a log position, then stream subsequent changes."""
    job = SnapshotThenStream(
        _publisher(spark, options, options.server),
        _build_target(options),
        _spec(spark, options),
        FileTable(options.rows),
        options.position,
        options.taken_at,
    )
    job.run(_read_feed_stream(spark, options))


def _undo(spark: SparkSession, options: Options) -> DataFrame:
    """Publish compensating changes to revert a time range, holding back rows modified since."""
    records = open_feed(options.source).replay(spark)
    feed = open_feed(options.feed)
    return undo.undo_period(
        records, options.since, options.until, feed, options.held_back
    )


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Publish every row of the given tables, from files or a database, as a snapshot read."""
    key_columns = {name: columns.split(",") for name, columns in options.key}
    split_columns = dict(options.split)

    def build_source(name: str, location: str) -> SourceTable:
        if not location.startswith("jdbc:"):
            return FileTable(location, split_columns.get(name), options.ranges)
        if name not in split_columns:
            raise SystemExit(
                f"give --split {name}=COLUMN to read that table in parallel"
            )
        properties = {
            key: os.environ[env_var] for key, env_var in options.jdbc_from_env
        }
        table = f"{options.database}.{name}"
        return JdbcTable(
            location, table, split_columns[name], options.ranges, properties
        )

    tables = {
        f"{options.database}.{name}": CapturedTable(
            build_source(name, location), key_columns.get(name, ())
        )
        for name, location in options.table
    }
    _publisher(spark, options, options.server).snapshot(tables, options.taken_at)


def _capture(spark: SparkSession, options: Options) -> None:
    """Publish a table's initial dump and the diffs from later dumps, then land the topic."""
    dumps = {
        datetime.fromisoformat(timestamp): FileTable(path)
        for timestamp, path in options.dump
    }
    publisher = _publisher(spark, options, options.topic.partition(".")[0])
    capture_and_land(
        publisher,
        _spec(spark, options, catalog.LANDED_JOB),
        dumps,
        _build_target(options),
    )


def _copy(spark: SparkSession, options: Options) -> None:
    """Copy a feed to a directory, preserving offsets, optionally filtered or sampled by key."""
    records = open_feed(options.source).replay(spark)
    if options.include_database:
        records = routing.include_databases(records, options.include_database)
    if options.include_table:
        records = routing.include_tables(records, options.include_table)
    if options.no_tombstones:
        records = routing.drop_tombstones(records)
    if options.one_key_in:
        records = routing.sample_keys(records, options.one_key_in)
    RecordFolder(options.folder).append(records)


def _compact_topic(spark: SparkSession, options: Options) -> None:
    """Write a topic's latest record per key to a directory, preserving offsets."""
    records = open_feed(options.source).replay(spark, [options.topic])
    RecordFolder(options.folder).append(routing.compact_topic(records))


def _rekey(spark: SparkSession, options: Options) -> None:
    """Republish the given topics under another server name, rekeyed by the selected fields."""
    key_fields = [Field(name, field_type) for name, field_type in options.by]
    rekeyed_df = routing.rekey(
        _read_feed_batch(spark, options), key_fields, options.server, options.partitions
    )
    with staged(routing.build_rekeyed_messages(rekeyed_df)) as messages:
        open_feed(options.feed).publish(messages)


_MODELS = {"failure": FailureModel, "duration": DurationModel}


def _train(spark: SparkSession, options: Options) -> None:
    """Train a job failure or duration model on a landed job table and save it."""
    _MODELS[options.outcome].train(spark.read.parquet(options.history)).save(
        options.model
    )


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Score the jobs inserted in a topic with a saved model."""
    return (
        _MODELS[options.outcome]
        .load(options.model)
        .score(extract_new_jobs(_read_feed_batch(spark, options)))
    )


def _topics(spark: SparkSession, options: Options) -> DataFrame:
    """List topics and partitions with their counts, offsets, timestamps and sizes."""
    return delivery.topic_summary(open_feed(options.source).replay(spark))


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Replay a topic from the earliest to the latest offset as human-readable records."""
    return delivery.to_readable_records(_read_feed_batch(spark, options))


def _restore(spark: SparkSession, options: Options) -> DataFrame:
    """Restore a table to a point in time."""
    return replicas.get_rows_as_of(
        _read_feed_batch(spark, options), _spec(spark, options), options.moment
    )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild a table from its whole topic, atomically replacing the previous result."""
    spec = _spec(spark, options)
    current_df = replicas.get_current_rows(
        decode_typed_changes(_read_feed_batch(spark, options), spec), spec
    )
    BatchTable(
        spark, topic_location(spark, options.root, options.topic), current_df.schema
    ).replace(current_df)


def _read_hours(spark: SparkSession, options: Options) -> DataFrame:
    """Read a range of hourly partitions from a landed table."""
    table, _ = _open_landed_table(spark, options)
    return table.read_hours(options.first_hour, options.last_hour)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill a date range of a landed table from its topic."""
    table, spec = _open_landed_table(spark, options)
    records = _read_feed_batch(spark, options)
    upkeep.backfill_days(table, records, spec, options.first_day, options.last_day)
    _report_replaced_files(table)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact a landed table's small files into larger ones."""
    table, _ = _open_landed_table(spark, options)
    upkeep.compact(table, options.file_mb << 20)
    _report_replaced_files(table)


def _purge(spark: SparkSession, options: Options) -> DataFrame:
    """Purge a landed table of all versions of rows deleted at the source."""
    table, spec = _open_landed_table(spark, options)
    changes = decode_typed_changes(_read_feed_batch(spark, options), spec.narrowed())
    report_df = upkeep.purge_keys(table, replicas.get_deleted_keys(changes, spec))
    _report_replaced_files(table)
    return report_df


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Run a bundled job on a directory of input tables."""
    return JOBS[options.job](spark, options.data)


_FEED_HELP = "kafka://HOST:PORT[?OPTION=VALUE&...], or a folder of records"
_TIMESTAMP_ARG = {
    "type": datetime.fromisoformat,
    "required": True,
    "help": "ISO time, UTC by default",
}
_DATE_ARG = {"type": date.fromisoformat, "required": True, "help": "UTC date, included"}
_KEY_VALUE_ARG = {"type": _parse_key_value, "action": "append", "default": []}
_BOOLEAN_ARG = {"action": "store_true"}

_ARGUMENTS = {
    "job": {"choices": sorted(JOBS), "metavar": "JOB", "help": "one of %(choices)s"},
    "view": {"choices": [*_TABLE_VIEWS, *_FEED_VIEWS]},
    "outcome": {"choices": list(_MODELS)},
    "specs": {"help": "Parquet table of table specs"},
    "--specs": {
        "help": "Parquet table of table specs; the job and shop tables need none"
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--source": {"required": True, "help": f"feed to read: {_FEED_HELP}"},
    "--feed": {"required": True, "help": f"feed to publish to: {_FEED_HELP}"},
    "--folder": {"required": True, "help": "folder of records to add to"},
    "--markers": {
        "required": True,
        "help": f"feed of transaction markers: {_FEED_HELP}",
    },
    "--marker-topic": {"required": True},
    "--topic": {
        "default": catalog.JOB_TOPIC,
        "help": "server.database.table (%(default)s)",
    },
    "--server": {"required": True, "help": "first part of the topic names"},
    "--root": {
        "required": True,
        "help": "local, cluster or object-store folder for the tables",
    },
    "--checkpoint": {
        "required": True,
        "help": "this job's own folder, outside its data",
    },
    "--interval": {"help": "time between batches, such as '5 seconds'"},
    "--drain": {**_BOOLEAN_ARG, "help": "stop after catching up"},
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--keep": {
        "nargs": "*",
        "default": [],
        "help": "record columns or op, stored with each row",
    },
    "--drop-empty": {**_BOOLEAN_ARG, "help": "skip records without an after image"},
    "--file-sink": {
        **_BOOLEAN_ARG,
        "help": "use Spark's file sink, which rules out later upkeep",
    },
    "--fallback": {
        **_KEY_VALUE_ARG,
        "metavar": "TYPE=TYPE",
        "help": "such as iso_time=epoch_micros",
    },
    "--wrapped-keys": {**_BOOLEAN_ARG, "help": "wrap keys as schema and payload"},
    "--bare-keys": {
        "dest": "wrapped_keys",
        "action": "store_false",
        "help": "don't wrap keys",
    },
    "--bare-values": {
        "dest": "wrapped",
        "action": "store_false",
        "help": "don't wrap envelopes",
    },
    "--rows": {"required": True, "help": "Parquet dump of the table at that position"},
    "--position": {"type": _position, "required": True, "metavar": "FILE:POS[:ROW]"},
    "--schema-history": {
        "required": True,
        "help": f"feed of table definitions: {_FEED_HELP}",
    },
    "--history-topic": {
        "action": "append",
        "help": "its topic, if the feed holds others too",
    },
    "--since": _TIMESTAMP_ARG,
    "--until": _TIMESTAMP_ARG,
    "--held-back": {
        "required": True,
        "help": "folder for the rows that can't be restored",
    },
    "--wrapped": {**_BOOLEAN_ARG, "help": "wrap envelopes as schema and payload"},
    "--no-tombstones": {
        **_BOOLEAN_ARG,
        "help": "don't follow deletes with null-valued records",
    },
    "--epoch-times": {**_BOOLEAN_ARG, "help": "write times as counts since 1970"},
    "--events": {"required": True, "help": "Parquet table of row events"},
    "--include-database": {"action": "append", "metavar": "REGEX"},
    "--include-table": {"action": "append", "metavar": "REGEX"},
    "--database": {"required": True},
    "--table": {**_KEY_VALUE_ARG, "required": True, "metavar": "NAME=PATH_OR_JDBC_URL"},
    "--key": {**_KEY_VALUE_ARG, "metavar": "NAME=COLUMN[,COLUMN]"},
    "--split": {
        **_KEY_VALUE_ARG,
        "metavar": "NAME=COLUMN",
        "help": "integer column to read in ranges",
    },
    "--ranges": {"type": int, "default": 8},
    "--jdbc-from-env": {
        **_KEY_VALUE_ARG,
        "metavar": "PROPERTY=VARIABLE",
        "help": "such as the password",
    },
    "--taken-at": _TIMESTAMP_ARG,
    "--dump": {**_KEY_VALUE_ARG, "required": True, "metavar": "TIME=PATH"},
    "--one-key-in": {
        "type": int,
        "metavar": "N",
        "help": "keep all records of one key in N",
    },
    "--by": {**_KEY_VALUE_ARG, "required": True, "metavar": "FIELD=TYPE"},
    "--partitions": {"type": int, "default": 16},
    "--history": {"required": True, "help": "Parquet table of landed job versions"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--moment": _TIMESTAMP_ARG,
    "--first-hour": _TIMESTAMP_ARG,
    "--last-hour": _TIMESTAMP_ARG,
    "--first-day": _DATE_ARG,
    "--last-day": _DATE_ARG,
    "--file-mb": {"type": int, "default": upkeep.DEFAULT_FILE_BYTES >> 20},
    "--output": {
        "help": "new folder for the result as Parquet; without it, a preview is shown"
    },
    "--storage": {
        **_KEY_VALUE_ARG,
        "metavar": "KEY=VALUE",
        "help": "Hadoop file system setting",
    },
    "--spark-ui": {
        **_BOOLEAN_ARG,
        "help": "serve Spark's web page, which is off by default",
    },
}

_TOPIC_FLAGS = "--source --topic --specs"
_STREAM_FLAGS = "--root --checkpoint --interval --drain"
_WIRE_FORMAT_FLAGS = "--feed --wrapped --wrapped-keys --no-tombstones --epoch-times"
_LANDED_TABLE_FLAGS = "--root --topic --specs --format --keep"

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], DataFrame | None], str]
] = {
    "land": (
        _land,
        f"{_TOPIC_FLAGS} {_STREAM_FLAGS} --format --keep --drop-empty --file-sink",
    ),
    "land-tables": (_land_tables, f"specs --source --server {_STREAM_FLAGS}"),
    "land-validated": (_land_validated, f"{_TOPIC_FLAGS} {_STREAM_FLAGS}"),
    "redrive": (_redrive, "--root --topic --specs --fallback"),
    "land-by-schemas": (_land_by_schemas, "--source --root --output"),
    "replicate-server": (
        _replicate_server,
        f"--source --schema-history --history-topic {_STREAM_FLAGS}",
    ),
    "maintain": (_maintain_view, f"view {_TOPIC_FLAGS} {_STREAM_FLAGS}"),
    "release-transactions": (
        _release_transactions,
        f"--source --topic --markers --marker-topic {_STREAM_FLAGS}",
    ),
    "publish-log": (
        _publish_log,
        f"specs --events --server --include-database --include-table {_WIRE_FORMAT_FLAGS}",
    ),
    "follow-log": (
        _follow_log,
        "specs --events --server --include-database --include-table --feed --bare-keys"
        f" --bare-values --no-tombstones --epoch-times {_STREAM_FLAGS}",
    ),
    "snapshot-then-follow": (
        _snapshot_then_follow,
        f"--rows --position --taken-at --server {_TOPIC_FLAGS} {_WIRE_FORMAT_FLAGS} {_STREAM_FLAGS}",
    ),
    "undo": (_undo, "--source --since --until --feed --held-back --output"),
    "snapshot": (
        _snapshot,
        f"--server --database --table --key --split --ranges --jdbc-from-env --taken-at {_WIRE_FORMAT_FLAGS}",
    ),
    "capture": (
        _capture,
        f"--dump --topic --specs {_WIRE_FORMAT_FLAGS} {_STREAM_FLAGS}",
    ),
    "copy": (
        _copy,
        "--source --folder --include-database --include-table --no-tombstones --one-key-in",
    ),
    "compact-topic": (_compact_topic, "--source --topic --folder"),
    "rekey": (_rekey, "--source --topic --by --server --partitions --feed"),
    "topics": (_topics, "--source --output"),
    "replay": (_replay, "--source --topic --output"),
    "restore": (_restore, f"{_TOPIC_FLAGS} --moment --output"),
    "rebuild": (_rebuild, f"{_TOPIC_FLAGS} --root"),
    "read-hours": (
        _read_hours,
        f"{_LANDED_TABLE_FLAGS} --first-hour --last-hour --output",
    ),
    "backfill": (_backfill, f"{_LANDED_TABLE_FLAGS} --source --first-day --last-day"),
    "compact": (_compact, f"{_LANDED_TABLE_FLAGS} --file-mb"),
    "purge": (_purge, f"{_LANDED_TABLE_FLAGS} --source --output"),
    "train": (_train, "outcome --history --model"),
    "score": (_score, "outcome --model --source --topic --output"),
    "run": (_run, "job --data --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "rowtide", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for argument in (*arguments.split(), "--storage", "--spark-ui"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    builder = session_builder(f"rowtide {options.command}")
    spark = builder.config("spark.ui.enabled", options.spark_ui).getOrCreate()
    configure_storage(spark, dict(options.storage))
    result = options.action(spark, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
