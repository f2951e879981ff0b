"""Parse and format the string values used in payloads, cells and files.

Parsing is strict: input must match its type's format exactly, be in range and, for temporal types, be a
valid date or time. Anything else becomes null, and whitespace is not trimmed. Spark's casts are too
permissive (they accept ``' 7'``, ``'1d'`` and ``'yes'``), so each cast is guarded by a regex.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.missing import finite_or_null
from feedmill.functions.temporal import (
    from_nanos,
    micros_to_interval,
    timestamp_ntz_literal,
    parse_packed_date,
    integer_divide,
)
from feedmill.functions.types import column, let, spark_type

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
GUID_PATTERN = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

# (date format, time format) for each temporal type.
TEMPORAL_FORMATS = {
    "DATE": ("yyyy.MM.dd", ""),
    "MONTH": ("yyyy.MM", ""),
    "MINUTE": ("", "HH:mm"),
    "SECOND": ("", "HH:mm:ss"),
    "TIME": ("", "HH:mm:ss.SSS"),
    "NANOTIME": ("", "HH:mm:ss.SSSSSSSSS"),
    "DATETIME": ("yyyy.MM.dd", "HH:mm:ss"),
    "TIMESTAMP": ("yyyy.MM.dd", "HH:mm:ss.SSS"),
    "NANOTIMESTAMP": ("yyyy.MM.dd", "HH:mm:ss.SSSSSSSSS"),
}

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_NANOS_PER_DAY = 86_400 * 10**9


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_literal(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty strings."""
    return F.split(text, re.escape(delimiter), -1)


def split_non_empty(text: Column, delimiter: str) -> Column:
    return F.array_remove(split_literal(text, delimiter), "")


def parse_text(
    text: Column, type_name: str, *, compact: bool = False, array_delimiter: str = "|"
) -> Column:
    """Parse a string as the given type, returning null for invalid input.

    With ``compact``, temporal values may also omit all separators or use a space instead of ``T``.
    """
    data_type = spark_type(type_name)
    normalized_type = type_name.upper()
    if normalized_type.endswith("[]"):
        return F.transform(
            split_literal(text, array_delimiter),
            lambda element: parse_text(element, normalized_type[:-2], compact=compact),
        )
    if normalized_type in TEMPORAL_FORMATS:
        return _parse_temporal(text, normalized_type, compact)
    if normalized_type == "BOOL":
        return F.when(is_full_match(text, "(?i)true|1"), True).when(
            is_full_match(text, "(?i)false|0"), False
        )
    if normalized_type in ("CHAR", "SHORT", "INT", "LONG"):
        integer = F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
        return (
            integer.when(is_full_match(text, "[ -~]"), F.ascii(text).cast(data_type))
            if normalized_type == "CHAR"
            else integer
        )
    if normalized_type in ("FLOAT", "DOUBLE"):
        return F.when(
            is_full_match(text, NUMBER_PATTERN),
            finite_or_null(text.try_cast(data_type)),
        )
    if normalized_type.startswith("DECIMAL"):
        return F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast(data_type))
    if normalized_type == "UUID":
        return F.when(
            is_full_match(text, GUID_PATTERN), F.translate(text, "ABCDEF", "abcdef")
        )
    return text.cast(data_type)


def with_temporal_parts(df: DataFrame, text: Column, type_col: Column) -> DataFrame:
    """Parse delimited or compact temporal strings, using ``type_col`` as the per-row ``TEMPORAL_FORMATS`` key.

    Adds ``parsed``, ``day_value`` and ``nanos_of_day`` columns. The last two are null if the type lacks that part.
    Together they preserve nanosecond precision for years 1 to 9999, which does not fit in a single 64-bit value.
    """
    digits_by_type = [
        F.when(type_col == name, _normalize_temporal_digits(text, name, compact=True))
        for name in TEMPORAL_FORMATS
    ]
    digits = F.col("_digits")
    date = F.col("day_value")

    def when_type_has_part(part_index: int, value: Column) -> Column:
        return F.when(
            date.isNotNull()
            & type_col.isin(
                [
                    name
                    for name, formats in TEMPORAL_FORMATS.items()
                    if formats[part_index]
                ]
            ),
            value,
        )

    with_date_df = df.withColumn("_digits", F.coalesce(*digits_by_type)).withColumn(
        "day_value", _extract_date(digits)
    )
    parts = [
        when_type_has_part(0, date).alias("day_value"),
        when_type_has_part(1, _extract_nanos_of_day(digits)).alias("nanos_of_day"),
    ]
    return with_date_df.select(
        *map(column, df.columns), date.isNotNull().alias("parsed"), *parts
    )


def format_text(
    value: Column,
    type_name: str,
    pattern: str | None = None,
    array_delimiter: str = "|",
) -> Column:
    """Format a value using ``pattern``, or by default as a string that :func:`parse_text` can parse.

    Numbers take a pattern such as ``0.000``; dates and timestamps take a pattern such as ``yyyy-MM-dd``.
    """
    normalized_type = type_name.upper()
    if normalized_type.endswith("[]"):
        formatted_elements = F.transform(
            value, lambda element: format_text(element, normalized_type[:-2], pattern)
        )
        return F.array_join(formatted_elements, array_delimiter, "")
    if normalized_type in TEMPORAL_FORMATS:
        return _format_temporal(value, normalized_type, pattern)
    if not pattern:
        return value.cast("string")
    if not re.fullmatch(r"0(\.0{1,18})?", pattern):
        raise ValueError(f"a number pattern looks like '0' or '0.000', not {pattern!r}")
    scale = len(pattern.partition(".")[2])
    decimal_value = value.try_cast(f"decimal(38,{scale})")
    # Casting is much faster, but may produce scientific notation beyond six decimal places.
    return (
        decimal_value.cast("string")
        if scale <= 6
        else F.call_function("format_number", decimal_value, F.lit(pattern))
    )


def _temporal_pattern(type_name: str, compact: bool) -> str:
    def format_to_regex(fmt: str) -> str:
        tokens = re.split(r"([.:])", fmt)
        field_patterns = [
            _FIELD_PATTERNS.get(field, f"[0-9]{{{len(field)}}}")
            for field in tokens[::2]
        ]
        return "".join(
            field + (f"[{separator}]" if separator else "")
            for field, separator in zip(field_patterns, [*tokens[1::2], ""])
        )

    parts = [format_to_regex(fmt) for fmt in TEMPORAL_FORMATS[type_name] if fmt]
    if not compact:
        return "T".join(parts)
    return (
        "[T ]".join(parts) + "|" + "".join(parts).replace("[.]", "").replace("[:]", "")
    )


def _normalize_temporal_digits(text: Column, type_name: str, compact: bool) -> Column:
    """Normalize a string in the type's format to 8 date digits and 15 time digits, padding missing fields."""
    date_format, _ = TEMPORAL_FORMATS[type_name]
    prefix = "" if date_format else "19700101"
    suffix = "01" if type_name == "MONTH" else ""
    digits = F.concat(
        F.lit(prefix), F.regexp_replace(text, "[.:T ]", ""), F.lit(suffix)
    )
    return F.when(
        is_full_match(text, _temporal_pattern(type_name, compact)),
        F.rpad(digits, 23, "0"),
    )


def _extract_date(digits: Column) -> Column:
    return parse_packed_date(digits.substr(1, 8).cast("int"))


def _extract_nanos_of_day(digits: Column) -> Column:
    hours, minutes, nanos = (
        digits.substr(*span).cast("bigint") for span in [(9, 2), (11, 2), (13, 11)]
    )
    return (hours * 60 + minutes) * (60 * 10**9) + nanos


def _parse_temporal(text: Column, type_name: str, compact: bool) -> Column:
    if type_name in ("DATETIME", "TIMESTAMP") and not compact:
        iso_text = F.concat(
            F.replace(text.substr(1, 10), F.lit("."), F.lit("-")), text.substr(11, 13)
        )
        return F.when(
            is_full_match(text, _temporal_pattern(type_name, compact)),
            iso_text.try_cast("timestamp_ntz"),
        )
    return let(
        _normalize_temporal_digits(text, type_name, compact),
        lambda digits: _build_temporal(
            _extract_date(digits), _extract_nanos_of_day(digits), type_name
        ),
    )


def _build_temporal(date: Column, nanos: Column, type_name: str) -> Column:
    if type_name in ("DATE", "MONTH"):
        return date
    if type_name == "NANOTIME":
        return nanos
    if type_name == "NANOTIMESTAMP":
        return (
            F.unix_date(date).cast("decimal(10,0)") * _NANOS_PER_DAY + nanos
        ).try_cast("bigint")
    time_of_day = micros_to_interval(integer_divide(nanos, 1000))
    return (
        date.cast("timestamp_ntz") + time_of_day
        if type_name in ("DATETIME", "TIMESTAMP")
        else time_of_day
    )


def _format_temporal(value: Column, type_name: str, pattern: str | None) -> Column:
    date_format, time_format = TEMPORAL_FORMATS[type_name]
    pattern = pattern or "T".join(fmt for fmt in (date_format, time_format) if fmt)
    remainder_nanos = F.lit(0)
    if type_name.startswith("NANO"):
        remainder_nanos = F.pmod(value, F.lit(1000))
        value = from_nanos(value)
    elif not date_format:
        value = timestamp_ntz_literal("1970-01-01") + value
    # Avoid F.date_format: it converts via the session time zone, which shifts times in a daylight-saving gap.
    timestamp_text = value.cast("timestamp_ntz").cast("string")
    fraction = F.concat(
        F.rpad(timestamp_text.substr(21, 6), 6, "0"),
        F.lpad(remainder_nanos.cast("string"), 3, "0"),
    )
    start_positions = {
        "yyyy": 1,
        "yy": 3,
        "MM": 6,
        "dd": 9,
        "HH": 12,
        "mm": 15,
        "ss": 18,
    }
    parts = []
    for token in re.findall(r"yyyy|yy|MM|dd|HH|mm|ss|S+|.", pattern, flags=re.DOTALL):
        if token in start_positions:
            parts.append(timestamp_text.substr(start_positions[token], len(token)))
        else:
            parts.append(
                fraction.substr(1, len(token)) if token[0] == "S" else F.lit(token)
            )
    return F.concat(*parts)
