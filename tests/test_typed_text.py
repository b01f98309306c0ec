"""Tests for parsing strings by declared type and deriving UTC partition values."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from rowtide.functions.times import hour_partition_columns, ntz_to_utc
from rowtide.functions.typed_text import parse_as
from tests.brute_force.feeds import partition_values, utc
from tests.helpers import TIMESTAMP_TYPE, collect_rows

CASES = {
    "int": {
        "7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", " 7", "7\n", "+7", "1.0", "1e3", "٧", "", "x"]),
    },
    "bigint": {"3000000000": 3 * 10**9, str(-(2**63)): -(2**63), str(2**63): None},
    "decimal": {
        "12": Decimal(12),
        "-0.5": Decimal("-0.5"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(["10000000000000000", "1.234", "1,000.00", ".5", "5.", "1e2"]),
    },
    "double": {
        "1.5e-3": 0.0015,
        "-2": -2.0,
        **dict.fromkeys(["NaN", "01", "1d", "1e999", ".5"]),
    },
    "boolean": {
        "true": True,
        "1": True,
        "false": False,
        "0": False,
        "TRUE": None,
        "yes": None,
    },
    "iso_time": {
        "2024-01-01T00:00:07.179575Z": utc(2024, 1, 1, 0, 0, 7, 179575),
        "2024-01-01T23:30:00-02:00": utc(2024, 1, 2, 1, 30),
        "2024-01-01T23:30:00+0530": utc(2024, 1, 1, 18),
        "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
        "0001-01-01T00:00:00Z": utc(1, 1, 1),
        **dict.fromkeys(
            ["0000-00-00 00:00:00", "2025-02-30T00:00:00Z", "2024-01-01", "19723"]
        ),
        **dict.fromkeys(
            ["1704067207179575", "9999-12-31T23:00:00-02:00", "2024-01-01T00:00:00ZZ"]
        ),
    },
    "epoch_millis": {
        "-1": utc(1969, 12, 31, 23, 59, 59, 999000),
        "1735689600": utc(1970, 1, 21, 2, 8, 9, 600000),
        "253402300799999": utc(9999, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(["253402300800000", "-62135596800001", str(2**63 - 1), "1.5"]),
    },
    "epoch_micros": {
        "1704067207179575": utc(2024, 1, 1, 0, 0, 7, 179575),
        str(2**62): None,
    },
    "epoch_days": {
        "19723": date(2024, 1, 1),
        "-1": date(1969, 12, 31),
        "4294967296": None,
    },
    "anything else": {" as is ": " as is ", "": ""},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field_type", CASES)
def test_parse_as_is_strict_and_returns_null_for_invalid_input(spark, field_type, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    input_df = session.createDataFrame(pa.table({"text": [*CASES[field_type], None]}))
    parsed_df = input_df.repartition(1).select(
        "text", parse_as(col("text"), field_type)
    )
    assert dict(collect_rows(parsed_df)) == {**CASES[field_type], None: None}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_partition_values_are_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    times = [
        utc(2025, 3, 9, 2, 30),
        utc(1969, 12, 31, 23, 59, 59, 999999),
        utc(987, 6, 5),
        None,
    ]
    df = session.createDataFrame(pa.table({"at": pa.array(times, TIMESTAMP_TYPE)}))
    partitions_df = df.select(*hour_partition_columns(col("at")).values())
    assert collect_rows(partitions_df) == [partition_values(ts) for ts in times]


def test_ntz_to_utc_preserves_timestamp_in_session_dst_gap(spark):
    dst_gap_ts = expr("TIMESTAMP_NTZ '2025-03-09 02:30:00.000001'")
    df = spark.range(1).select(ntz_to_utc(dst_gap_ts))
    assert collect_rows(df) == [(utc(2025, 3, 9, 2, 30, 0, 1),)]
