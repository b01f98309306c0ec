"""Tests for decoding envelopes from literal messages. The malformed messages are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowtide.catalog import JOB, LANDED_JOB
from rowtide.functions.json_text import infer_member_types, object_shape
from rowtide.operators.changes import deduplicate_changes, has_key, decode_typed_changes
from rowtide.operators.envelopes import (
    after_rows,
    image_json,
    with_hourly_partition_columns,
    unwrap_keys,
    with_envelope,
)
from rowtide.sources.records import RecordFolder
from rowtide.specs import Field, TableSpec
from tests.brute_force.decoding import kind_of
from tests.brute_force.feeds import (
    JsonNumber,
    Record,
    compact,
    load_json,
    get_text,
    utc,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    envelope,
    get_executed_plan,
    record,
    create_records_df,
    collect_rows,
)
from tests.hostile_data import MALFORMED_VALUES


def create_df_from_values(spark, *values):
    return create_records_df(
        spark, (record(offset, value) for offset, value in enumerate(values))
    )


def test_bare_and_wrapped_inserts_are_partitioned_by_utc_hour(spark):
    bare = '{"after":{"id":7,"start_date":"2024-01-01T23:30:00.179575-02:00","extra":1},"op":"c"}'
    wrapped = f'{{"schema":{{"type":"struct"}},"payload":{bare}}}'
    df = with_hourly_partition_columns(
        after_rows(create_df_from_values(spark, bare, wrapped), LANDED_JOB), LANDED_JOB
    )
    start_time = utc(2024, 1, 2, 1, 30, 0, 179575)
    assert (
        collect_rows(df)
        == [(7, *[None] * 3, start_time, *[None] * 5, "2024", "01", "02", "01")] * 2
    )


def test_records_without_after_image_yield_null_rows_unless_dropped(spark):
    records = create_df_from_values(
        spark, '{"before":{"id":7},"after":null,"op":"d"}', None, '{"after":{"id":'
    )
    assert collect_rows(after_rows(records, LANDED_JOB)) == [(None,) * 10] * 3
    assert collect_rows(after_rows(records, LANDED_JOB, drop_empty=True)) == []


def test_well_formed_value_must_be_single_json_object(spark):
    forms = with_envelope(create_df_from_values(spark, *MALFORMED_VALUES)).select(
        "record_value", "form"
    )
    assert dict(collect_rows(forms)) == {
        value: Record(record(0, value)).form for value in MALFORMED_VALUES
    }


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    value = '{"before":[1,{"a":2}],"after":"{\\"id\\":1}","source":{"pos":4},"op":"u"}'
    [row] = collect_dicts(with_envelope(create_df_from_values(spark, value)))
    assert (row["before"], row["after"], row["source"]) == (None, None, [("pos", "4")])
    assert row["op"] == "u"


def test_preserves_numeric_precision_and_formatting(spark):
    value = (
        '{"after":{"price":12345678901234.50,"code":1.50,"tiny":1e-7,"box":{"w":0.10}}}'
    )
    spec = TableSpec(
        "a.b", (Field("price", "decimal"), Field("code"), Field("tiny"), Field("box"))
    )
    [(price, *string_values)] = collect_rows(
        after_rows(create_df_from_values(spark, value), spec)
    )
    assert (str(price), string_values) == (
        "12345678901234.50",
        ["1.50", "1e-7", '{"w":0.10}'],
    )


def test_long_strings_are_not_truncated(spark):
    note = 'a "quoted" 1.5, \\ ' * 100_000
    value = compact({"after": {"note": note, "ratio": JsonNumber("2.50")}})
    decoded = with_envelope(create_df_from_values(spark, value))
    [row] = collect_rows(
        decoded.select("after.note", "after.ratio", image_json("after"))
    )
    assert row == (note, "2.50", value[len('{"after":') : -1])


def test_string_exceeding_default_parser_limit_is_not_malformed(spark):
    value_expr = (
        """concat('{"after":{"note":"', repeat('x', int(21000000 + id)), '"}}')"""
    )
    decoded = with_envelope(
        spark.range(1).selectExpr(f"binary({value_expr}) AS record_value")
    )
    assert collect_rows(decoded.selectExpr("form", "length(after.note)")) == [
        ("bare", 21_000_000)
    ]


def test_very_long_number_is_not_malformed(spark):
    decoded = with_envelope(
        create_df_from_values(spark, '{"after":{"n":' + "7" * 100_001 + "}}")
    )
    assert collect_rows(decoded.selectExpr("form", "length(after.n)")) == [
        ("bare", 100_001)
    ]


def test_unwrap_keys_extracts_payload(spark):
    bare = '{"id":"🧭","n":1.50,"payload":2}'
    keys = [
        bare,
        f'{{"schema":{{"fields":[]}},"payload":{bare}}}',
        '{"payload": {"id": 1}}',
        None,
    ]
    records = create_records_df(
        spark, [record(0, None, key) for key in (*keys, b"\xff")]
    )
    expected = [bare.encode(), bare.encode(), b'{"id":1}', None, b"\xff"]
    assert [
        key for (key,) in collect_rows(unwrap_keys(records).select("record_key"))
    ] == expected


def test_colliding_field_names_get_unique_column_names(spark):
    spec = TableSpec("a.b", (Field("ID"), Field("id"), Field("year"), Field("a.b`c")))
    df = after_rows(
        create_df_from_values(
            spark, {"after": {"ID": 1, "id": 2, "year": 3, "a.b`c": 4}}
        ),
        spec,
    )
    assert collect_dicts(df) == [{"ID": "1", "id_": "2", "year_": "3", "a.b`c": "4"}]


def test_keyless_snapshot_reads_are_not_deduplicated(spark):
    read = envelope("r", 1, {"id": 1})
    insert = envelope("c", 2, {"id": 2})
    changes = deduplicate_changes(
        decode_typed_changes(
            create_df_from_values(spark, read, read, insert, insert), JOB
        )
    )
    assert_same_rows(changes.select("record_offset"), [(0,), (1,), (2,)])


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample):
    records = RecordFolder(f"{sample.folder}/job_feed.parquet").replay(spark)
    changes = decode_typed_changes(records, JOB).filter(
        has_key(JOB) & (col("state") == "failed")
    )
    plan = get_executed_plan(changes)
    from_json_lines = [line for line in plan.splitlines() if "from_json" in line]
    assert len(from_json_lines) == 1 and "Generate" in from_json_lines[0]
    assert "Python" not in plan


NUMBERS = st.from_regex(
    r"-?[1-9][0-9]{0,24}(\.[0-9]{1,24})?([eE][-+]?[0-9]{1,3})?", fullmatch=True
)
LETTERS = st.characters(min_codepoint=32, max_codepoint=0x30FF)
WORDS = st.text(LETTERS, max_size=8) | st.text('":,{}[]\\1.e', max_size=8)
SCALARS = st.none() | st.booleans() | WORDS | NUMBERS | NUMBERS.map(JsonNumber)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(WORDS, children, max_size=3),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(WORDS, VALUES, max_size=4), min_size=4, max_size=8))
def test_arbitrary_row_image_decodes_to_string_fields(spark, images):
    after_json = image_json("after")
    decoded = with_envelope(
        create_df_from_values(spark, *(compact({"after": image}) for image in images))
    )
    rows = collect_rows(
        decoded.select(
            "after", after_json, infer_member_types(object_shape(after_json))
        )
    )
    for image, (fields, json_text, field_types) in zip(images, rows):
        assert dict(fields) == {name: get_text(image, name) for name in image}
        assert compact(load_json(json_text)) == compact(image)
        assert dict(field_types) == {
            name: kind_of(value) for name, value in image.items()
        }
