"""Helpers for character encodings and URL query strings."""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert form encoding to RFC 3986 percent-encoding.
_FORM_TO_URI = {"+": "%20", "*": "%2A", "%7E": "~"}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def split_binary_lines(data: Column) -> Column:
    """Split binary data on LF, preserving the raw bytes. Latin-1 is used because it round-trips every byte."""
    lines = F.split(F.decode(data, "ISO-8859-1"), "\n", -1)
    return F.transform(lines, lambda line: F.encode(line, "ISO-8859-1"))


def decode_charset(data: Column, charset: str) -> Column:
    """Decode bytes in a charset Spark does not support, such as GBK. Values with any invalid bytes become null."""
    codecs.lookup(charset)

    def try_decode(value: bytes) -> str | None:
        try:
            return value.decode(charset)
        except UnicodeDecodeError:
            return None

    @F.arrow_udf("string")
    def decode_distinct(values: pa.Array) -> pa.Array:
        dict_array = values.dictionary_encode()
        return pa.array(
            map(try_decode, dict_array.dictionary.to_pylist()), pa.string()
        ).take(dict_array.indices)

    return decode_distinct(data)


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except letters, digits and ``-._~``."""
    encoded = F.url_encode(text)
    for form_token, uri_token in _FORM_TO_URI.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(uri_token))
    return encoded


def query_string(entries: Column) -> Column:
    """Format an array of ``struct<key, value>``, such as the output of ``map_entries``, as ``key=value&...``."""

    def encode_entry(entry: Column) -> Column:
        return F.concat(
            percent_encode(entry.key), F.lit("="), percent_encode(entry.value)
        )

    return F.array_join(F.transform(entries, encode_entry), "&")


def parse_query_string(query: Column) -> Column:
    """Parse a query string into an array of ``struct<key, value>``. Inverse of :func:`query_string`."""

    def parse_entry(pair: Column) -> Column:
        parts = F.split(pair, "=", 2)
        key = F.try_url_decode(F.get(parts, 0))
        value = F.try_url_decode(F.get(parts, 1))
        return F.struct(key.alias("key"), value.alias("value"))

    return F.transform(F.array_remove(F.split(query, "&"), ""), parse_entry)
