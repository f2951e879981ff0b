"""Tests for text parsing and formatting, temporal functions, codes and encodings."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.functions import codes, complex_numbers, encodings, temporal, types
from feedmill.functions.text_forms import format_text, parse_text
from feedmill.session import session_settings
from feedmill.sinks.datasets import truncate_to_bytes

PARSE_CASES = [
    ("BOOL", "FALSE", False),
    ("BOOL", "1", True),
    ("BOOL", "falſe", None),
    ("CHAR", "a", 97),
    ("CHAR", "-128", -128),
    ("SHORT", "32768", None),
    ("INT", "0" * 30 + "21", 21),
    ("INT", "1.0", None),
    ("FLOAT", "1e39", None),
    ("DOUBLE", "3.5", 3.5),
    ("DOUBLE", "Infinity", None),
    ("DECIMAL(6,3)", "1.25", Decimal("1.250")),
    ("DOUBLE[]", "1||x|2", [1.0, None, None, 2.0]),
    ("DATE", "20210102", date(2021, 1, 2)),
    ("DATE", "1582.10.10", date(1582, 10, 10)),
    ("MONTH", "2012.12", date(2012, 12, 1)),
    ("MINUTE", "1230", timedelta(hours=12, minutes=30)),
    ("SECOND", "13:30:10", timedelta(hours=13, minutes=30, seconds=10)),
    ("TIME", "000001999", timedelta(milliseconds=1999)),
    ("DATETIME", "2024.03.10 02:30:10", datetime(2024, 3, 10, 2, 30, 10)),
    ("TIMESTAMP", "20210218051701008", datetime(2021, 2, 18, 5, 17, 1, 8000)),
    ("NANOTIME", "00:00:10.008007006", 10_008_007_006),
    ("NANOTIMESTAMP", "1969.12.31T23:59:59.999999999", -1),
    ("NANOTIMESTAMP", "9999.12.31T23:59:59.999999999", None),
]


def evaluate_columns(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_text_is_strict_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_columns(
            spark,
            *[
                parse_text(F.lit(text), dtype, compact=True)
                for dtype, text, _ in PARSE_CASES
            ],
        )
    assert parsed == [expected for _, _, expected in PARSE_CASES]


def test_format_text_applies_number_and_timestamp_patterns(spark):
    formatted = evaluate_columns(
        spark,
        format_text(F.lit(-0.5), "DOUBLE", "0.000"),
        format_text(F.lit(1e-8), "DOUBLE", "0.000000000"),
        format_text(
            temporal.timestamp_ntz_literal("2024-03-10 02:30:00.123999"),
            "TIMESTAMP",
            "dd/MM/yy HH:mm:ss.SSS",
        ),
        format_text(F.lit(-1), "NANOTIMESTAMP"),
    )
    assert formatted == [
        "-0.500",
        "0.000000010",
        "10/03/24 02:30:00.123",
        "1969.12.31T23:59:59.999999999",
    ]


def test_rejects_unsupported_types_and_patterns(spark):
    with pytest.raises(ValueError, match="unsupported type"):
        parse_text(F.lit("1"), "POINT")
    with pytest.raises(ValueError, match="pattern"):
        format_text(F.lit(1), "INT", "#,###")


def test_microsecond_conversion_is_exact_across_timestamp_range(spark):
    boundaries = [
        "0001-01-01 00:00:00.000001",
        "1969-12-31 23:59:59.999999",
        "9999-12-31 23:59:59.999999",
    ]
    micros = [
        temporal.to_micros(temporal.timestamp_ntz_literal(text)) for text in boundaries
    ]
    assert evaluate_columns(spark, *micros) == [
        -62_135_596_799_999_999,
        -1,
        253_402_300_799_999_999,
    ]
    assert (
        evaluate_columns(
            spark, *[temporal.from_micros(value).cast("string") for value in micros]
        )
        == boundaries
    )


def test_parse_packed_date_accepts_only_valid_calendar_dates(spark):
    def to_date_or_none(packed):
        try:
            return date(packed // 10_000, packed // 100 % 100, packed % 100)
        except ValueError:
            return None

    packed_dates = [
        year * 10_000 + mmdd
        for year in (-1, 0, 1, 1900, 2000, 2023, 2024, 9999, 10_000)
        for mmdd in range(1340)
    ]
    parsed_df = spark.createDataFrame(
        [(day,) for day in packed_dates], "day int"
    ).select(temporal.parse_packed_date(F.col("day")))
    assert [day for (day,) in parsed_df.collect()] == list(
        map(to_date_or_none, packed_dates)
    )


def test_enum_round_trip_preserves_unknown_values(spark):
    enum_names = {0: "BID", 1: "ASK"}
    decoded = [codes.enum_name(F.lit(number), enum_names) for number in (1, 7, None)]
    assert evaluate_columns(spark, *decoded) == ["ASK", "7", None]
    assert evaluate_columns(
        spark, *[codes.enum_number(name, enum_names) for name in decoded]
    ) == [1, 7, None]


def test_query_string_round_trip(spark):
    entries = F.map_entries(
        F.create_map(F.lit("a b"), F.lit("+*~=&é"), F.lit("empty"), F.lit(""))
    )
    query = encodings.query_string(entries)
    encoded, decoded = evaluate_columns(
        spark, query, encodings.parse_query_string(query)
    )
    assert encoded == "a%20b=%2B%2A~%3D%26%C3%A9&empty="
    assert decoded == [("a b", "+*~=&é"), ("empty", "")]


def test_decode_charset_returns_null_for_invalid_bytes(spark):
    names = ["平安".encode("gbk"), "平安".encode("gbk")[:-1]]
    assert evaluate_columns(
        spark, *[encodings.decode_charset(F.lit(name), "gbk") for name in names]
    ) == ["平安", None]


def test_complex_product_and_magnitude(spark):
    product = complex_numbers.multiply(
        complex_numbers.complex_number(1, 2), complex_numbers.complex_number(2, -1)
    )
    assert evaluate_columns(spark, product, complex_numbers.magnitude(product)) == [
        (4.0, 3.0),
        5.0,
    ]


def test_truncate_to_bytes_respects_character_boundaries(spark):
    truncated = evaluate_columns(
        spark, *[truncate_to_bytes(F.lit("🔧é岚"), width) for width in range(1, 11)]
    )
    assert truncated == ["", "", "", "🔧", "🔧", "🔧é", "🔧é", "🔧é", "🔧é岚", "🔧é岚"]


def test_convert_arrow_handles_overflow_and_time_units():
    unsigned = pa.array([2**63 - 1, 2**63, None], pa.uint64())
    assert types.convert_arrow(unsigned, pa.int64()).to_pylist() == [
        2**63 - 1,
        None,
        None,
    ]
    nanos = pa.array([-1, 1999], pa.timestamp("ns"))
    assert types.convert_arrow(nanos, pa.timestamp("us")).cast(
        pa.int64()
    ).to_pylist() == [-1, 1]
    assert types.convert_arrow(
        pa.array([2], pa.time32("s")), pa.int64()
    ).to_pylist() == [2 * 10**9]
