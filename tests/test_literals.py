"""Tests for serializing values to SQL literals and parsing them back."""

import math
import random
import struct
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DayTimeIntervalType, TimestampNTZType

from rowcask.dump.reader import parse_typed_rows
from rowcask.functions.constants import lookup_by_index, text
from rowcask.functions.literals import count_non_finite, literal, tuple_text
from rowcask.functions.ordinals import to_ordinal
from rowcask.functions.parsing import FULL, escape_newlines, unquote_string
from tests.support import assert_rows, create_df, collect_rows

SPECIAL_CHARACTERS = "ab'\"\\\\\n\rnr ,();$%\t\0\x1a\x85 é😀X"


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(SPECIAL_CHARACTERS, k=n % 12)) for n in range(count)]


def round_trip(df):
    return parse_typed_rows(
        df.selectExpr(f"{tuple_text(df.schema)} AS tuple_text"), df.schema
    )


@pytest.mark.parametrize(
    ("column_type", "cases"),
    [
        ("bigint", [(-(2**63), "-9223372036854775808"), (0, "0")]),
        ("boolean", [(True, "1"), (False, "0")]),
        ("decimal(5,2)", [(Decimal("-0.50"), "-0.50"), (Decimal("7.00"), "7.00")]),
        ("double", [(1.5, "1.5"), (math.nan, "NULL"), (-math.inf, "NULL")]),
        (
            "string",
            [
                ("", "''"),
                ("NULL", "'NULL'"),
                ("a'\"\\\n\r\t", "'a\\'\\\"\\\\\\n\\r\t'"),
            ],
        ),
        ("binary", [(b"", "X''"), (b"\x00\xfe\n", "X'00FE0A'")]),
        ("date", [(date(1999, 1, 2), "'1999-01-02'")]),
        (
            "timestamp",
            [(datetime(2024, 11, 3, 6, 30, tzinfo=UTC), "'2024-11-03 06:30:00'")],
        ),
        (
            "timestamp_ntz",
            [(datetime(2024, 3, 10, 2, 30, 0, 120), "'2024-03-10 02:30:00.000120'")],
        ),
        (
            "array<string>",
            [([], "'[]'"), (["a\x1f", None], "'[\\\"a\\\\u001F\\\",null]'")],
        ),
    ],
)
def test_renders_expected_sql_literals(spark, column_type, cases):
    df = create_df(
        spark, [*cases, (None, "NULL")], f"value {column_type}, expected string"
    )
    rendered = df.selectExpr(
        literal("value", df.schema[0].dataType), "expected"
    ).collect()
    assert [row[0] for row in rendered] == [row.expected for row in rendered]


def test_special_characters_round_trip_and_render_on_one_line(spark):
    texts = generate_edge_case_texts(6000)
    df = create_df(
        spark, zip(texts, reversed(texts), strict=True), "a string, b string"
    )
    assert collect_rows(round_trip(df)) == collect_rows(df)
    line_expr = f"concat({tuple_text(df.schema)}, ';')"
    is_valid = f"{FULL.is_well_formed(line_expr)} AND NOT {line_expr} RLIKE '[\\n\\r]'"
    assert df.selectExpr(f"every({is_valid})").first()[0]


def test_long_string_with_many_escapes_round_trips(spark):
    df = create_df(spark, [(1, "a\\'\n" * 300_000)], "id int, body string")
    assert collect_rows(round_trip(df)) == collect_rows(df)
    assert df.selectExpr(
        FULL.is_well_formed(f"{tuple_text(df.schema)} || ','")
    ).first()[0]


def test_unquote_string_unescapes_once_from_left_to_right(spark):
    rng = random.Random(2)
    decoded = {f"\\{c}": {"n": "\n", "r": "\r"}.get(c, c) for c in "nr\\' 0t$é "}
    decoded |= {c: c for c in "nr é"}
    samples = [rng.choices(list(decoded), k=n % 7) for n in range(4000)]
    cases = [
        ("'" + "".join(parts) + "'", "".join(map(decoded.get, parts)))
        for parts in samples
    ]
    df = create_df(spark, cases, "token string, plain string")
    assert_rows(df.selectExpr("token", unquote_string("token")), cases)


def test_escape_newlines_preserves_parsed_value(spark):
    tokens_df = create_df(
        spark, zip(["'a\nb'", "'\\\n'", "'\\\\\n\\n'", "'\\x'"]), "token string"
    )
    escaped_df = tokens_df.selectExpr("token", f"{escape_newlines('token')} AS line")
    is_valid = f"{unquote_string('token')} = {unquote_string('line')} AND NOT contains(line, '\\n')"
    assert_rows(escaped_df.selectExpr(is_valid), [(True,)] * 4)


def test_finite_floats_round_trip_exactly(spark):
    rng = random.Random(3)
    numbers = [struct.unpack("<df", rng.randbytes(12)) for _ in range(5000)]
    numbers += [(5e-324, 2.0**-149), (1.7976931348623157e308, 0.0), (1e7, 1e7)]
    finite_rows = [
        (d, f, [f, None]) for d, f in numbers if math.isfinite(d) and math.isfinite(f)
    ]
    df = create_df(spark, finite_rows, "d double, f float, fs array<float>")
    assert collect_rows(round_trip(df)) == collect_rows(df)


def test_nested_values_and_special_column_names_round_trip(spark):
    schema = (
        "`a``b.c` map<string, array<int>>, `x y` struct<at: timestamp, raw: binary, note: string>, "
        "tiny decimal(38,18), old timestamp_ntz, bytes binary, flag boolean"
    )
    timestamp = datetime(2024, 11, 3, 6, 30, 0, 123456, tzinfo=UTC)
    nested = [[("k'", [1, None])], {"at": timestamp, "raw": b"\xff", "note": None}]
    values = [*nested, Decimal("1E-18"), datetime(1000, 1, 1), b"',\\", False]
    df = create_df(spark, [values, [None] * 6], schema)
    assert collect_rows(round_trip(df)) == collect_rows(df)


def test_non_finite_values_become_null_and_are_counted(spark):
    schema = "d double, fs array<float>, s struct<x: double>"
    df = create_df(
        spark, [(math.nan, [1.0, math.inf, None], {"x": -math.inf}), [None] * 3], schema
    )
    assert_rows(round_trip(df), [(None, [1.0, None, None], [None]), [None] * 3])
    assert_rows(df.selectExpr(count_non_finite(df.schema)), [(3,), (0,)])


def test_to_ordinal_treats_timestamp_ntz_as_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 7),
    ]
    df = create_df(spark, zip(timestamps), "at timestamp_ntz")
    assert_rows(
        df.selectExpr(to_ordinal("at", TimestampNTZType())),
        [(-1,), (1710037800000007,)],
    )


def test_string_constants_are_passed_to_spark_unchanged(spark):
    value = "${env:HOME} " + SPECIAL_CHARACTERS
    result_df = spark.range(1).selectExpr(
        text(value), lookup_by_index([value], "string", "id")
    )
    assert_rows(result_df, [(value, value)])


def test_literal_rejects_unsupported_type():
    with pytest.raises(TypeError, match="interval"):
        literal("x", DayTimeIntervalType())
