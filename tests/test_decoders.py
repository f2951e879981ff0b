"""Tests for payload decoders, flattening rules and topic filters. The malformed payloads are synthetic."""

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.functions.text_forms import parse_text
from feedmill.jobs import payloads
from feedmill.jobs.messages import protobuf_decode
from feedmill.operators.decoders import CsvDecoder, JsonDecoder, NestedJsonDecoder
from feedmill.operators.flatten import Flattening
from feedmill.operators.parsers import FunctionDecoder
from feedmill.operators.protobuf import (
    ProtobufDecoder,
    parse_descriptor_set,
    get_message_class,
)
from feedmill.operators.topics import topic_matches
from feedmill.sinks.publish import CsvPublisher, encode
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

SAMPLE_VALUES_BY_TYPE = {
    "BOOL": "true",
    "CHAR": "a",
    "SHORT": "-5",
    "INT": "5",
    "LONG": "9223372036854775807",
    "DATE": "2001.01.31",
    "MONTH": "2010.01",
    "TIME": "13:30:10.008",
    "MINUTE": "13:30",
    "SECOND": "13:30:10",
    "DATETIME": "2024.03.10T02:30:10",
    "TIMESTAMP": "2024.03.10T02:30:10.008",
    "NANOTIME": "13:30:10.008007006",
    "NANOTIMESTAMP": "2012.06.13T13:30:10.008007006",
    "FLOAT": "3.1415",
    "DOUBLE": "1e-300",
    "STRING": "é x",
    "SYMBOL": "ACME",
    "LONG[]": "1||3",
}


def messages(spark, *texts):
    return spark.createDataFrame(enumerate(texts), "n int, payload string")


def make_proto_descriptor(body: str, syntax: str = "proto3") -> bytes:
    return parse_descriptor_set(
        f'file {{ name: "t.proto" syntax: "{syntax}" message_type {{ name: "M" {body} }} }}'
    )


def test_all_types_round_trip_through_csv_and_json(spark):
    text_df = spark.createDataFrame(
        [tuple(SAMPLE_VALUES_BY_TYPE.values()), (None,) * len(SAMPLE_VALUES_BY_TYPE)]
    )
    schema = dict(zip(text_df.columns, SAMPLE_VALUES_BY_TYPE))
    df = text_df.select(
        *[parse_text(F.col(name), dtype).alias(name) for name, dtype in schema.items()]
    )
    assert df.dropna().count() == 1
    csv_df = df.select(CsvPublisher(schema).line().alias("payload"))
    json_df = df.select(
        encode(
            "auto", {name: (F.col(name), dtype) for name, dtype in schema.items()}
        ).alias("payload")
    )
    assert_same_rows(CsvDecoder(schema).decode(csv_df).drop("row_no"), df, tolerance=0)
    assert_same_rows(
        JsonDecoder(schema).decode(json_df).drop("row_no"), df, tolerance=0
    )


def test_json_decoder_requires_single_strict_json_value(spark):
    decoder = JsonDecoder({"a": "LONG"})
    invalid = [
        '{"a":1},',
        '{"a":1},"x"]',
        '{"a":NaN}',
        '{"a":01}',
        "{'a':1}",
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":1}/**/',
    ]
    checked_df = decoder.check(messages(spark, *invalid, ' {"a":1,"a":2}\n'))
    assert to_sorted_tuples(decoder.failures(checked_df).select("n", "reason")) == [
        (n, "not_json") for n in range(len(invalid))
    ]
    assert to_sorted_tuples(decoder.rows(checked_df)) == [(0, 2)]


def test_csv_decoder_supports_custom_delimiters(spark):
    decoder = CsvDecoder(
        {"a": "INT", "b": "STRING"}, delimiter=".", row_delimiter="\r\n"
    )
    assert to_sorted_tuples(
        decoder.decode(messages(spark, "1.x\r\n\r\n.\r\n", "1"))
    ) == [(0, 1, "x"), (1, None, None)]


@pytest.mark.parametrize(
    ("ddl", "complaint"),
    [
        ("a int, inner struct<a int>", "duplicate leaf"),
        ("a array<int>, b array<int>", "unrelated repeated"),
        ("l array<struct<a array<int>, s struct<b array<int>>>>", "unrelated repeated"),
        ("m map<string,int>", "map"),
    ],
)
def test_rejects_schemas_that_cannot_be_flattened(spark, ddl, complaint):
    with pytest.raises(ValueError, match=complaint):
        Flattening(StructType.fromDDL(ddl))


def test_unrelated_repeated_fields_must_be_ignored_or_kept_as_arrays():
    with pytest.raises(ValueError, match="unrelated repeated"):
        NestedJsonDecoder(payloads.BOND_DEPTH_SHAPE)
    array_schema = NestedJsonDecoder(
        payloads.BOND_DEPTH_SHAPE, as_arrays=True
    ).flattening.schema
    assert array_schema["size"].dataType.simpleString() == "array<array<bigint>>"


def test_flattens_nested_arrays_through_structs(spark):
    decoder = NestedJsonDecoder(
        {"l": [{"a": "INT", "s": {"b": ["INT"]}}]}, positions={"l.s.b": "place"}
    )
    decoded_df = decoder.decode(
        messages(spark, '{"l":[{"a":1,"s":{"b":[7,8]}},{"a":2}]}')
    )
    assert to_sorted_tuples(decoded_df) == [(0, 2, None), (1, 1, 7), (2, 1, 8)]


def test_protobuf_wire_format_edge_cases(spark):
    item = b"\x08\x64\x10\x07\x18\x96\x01\x20\x03\x29" + struct.pack("<d", 0.5)
    payload = (
        b"\x0a\x02ab\x10\x03\x1a" + bytes([len(item)]) + item + b"\x1a\x00\x78\x01"
    )
    df = spark.createDataFrame(
        enumerate([payload, b"", payload[:9], None, b"\x0a\x01\xff"]),
        "n int, payload_bin binary",
    )
    decoder = ProtobufDecoder(
        parse_descriptor_set(payloads.TICK_DESCRIPTORS),
        "Tick",
        positions={"items": "item_no"},
    )
    assert to_sorted_tuples(decoder.decode(df, ["n"])) == [
        (0, 1, "ab", 3, "TRADE", "7", 150, -2, 0.5),
        (0, 2, "ab", 3, "ORDER", "BID", None, None, None),
        (1, 0, *[None] * 7),
    ]
    failures_df = decoder.failures(decoder.check(df)).select("n", "reason")
    assert to_sorted_tuples(failures_df) == [
        (2, "malformed"),
        (3, "null_payload"),
        (4, "malformed"),
    ]
    assert decoder.flat_schema(spark).collect()[2:4] == [
        ("channel", "INT"),
        ("category", "STRING"),
    ]


def test_protobuf_can_preserve_zeros_arrays_and_uint64_range(spark):
    fields = 'field { name: "u" number: 1 type: TYPE_UINT64 label: LABEL_REPEATED }'
    fields += 'field { name: "s" number: 2 type: TYPE_STRING label: LABEL_REPEATED }'
    decoder = ProtobufDecoder(
        make_proto_descriptor(fields), "M", as_arrays=True, zero_as_null=False
    )
    payload = get_message_class(make_proto_descriptor(fields), "M")(
        u=[0, 2**64 - 1]
    ).SerializeToString()
    assert to_sorted_tuples(
        decoder.decode(spark.createDataFrame([(payload,)], "payload_bin binary"))
    ) == [([0, 2**64 - 1], [])]


@pytest.mark.parametrize(
    ("body", "complaint"),
    [
        (
            'oneof_decl { name: "o" } field { name: "a" number: 1 type: TYPE_INT32 oneof_index: 0 }',
            "oneof",
        ),
        (
            'field { name: "m" number: 1 type: TYPE_MESSAGE type_name: ".M" }',
            "recursive",
        ),
        (
            'nested_type { name: "N" field { name: "a" number: 1 type: TYPE_INT32 } }'
            'field { name: "a" number: 1 type: TYPE_INT32 } field { name: "n" number: 2 type_name: ".M.N" }',
            "duplicate leaf",
        ),
        (
            'nested_type { name: "MEntry" options { map_entry: true }'
            'field { name: "key" number: 1 type: TYPE_INT32 } field { name: "value" number: 2 type: TYPE_INT32 } }'
            'field { name: "m" number: 1 type_name: ".M.MEntry" label: LABEL_REPEATED }',
            "map",
        ),
    ],
)
def test_rejects_protobuf_types_that_cannot_be_flattened(body, complaint):
    with pytest.raises(ValueError, match=complaint):
        ProtobufDecoder(make_proto_descriptor(body), "M")


def test_protobuf_job_matches_per_message_decoding(spark, data_dir):
    from google.protobuf.message import DecodeError

    parse = get_message_class(
        parse_descriptor_set(payloads.TICK_DESCRIPTORS), "Tick"
    ).FromString
    expected = []
    sql = """SELECT DISTINCT msg_partition, msg_offset, payload_bin
             FROM broker_messages WHERE topic = 'market/tick/proto'"""
    for *position, payload in to_sorted_tuples(
        run_sql(sql + " AND payload_bin IS NOT NULL", data_dir)
    ):
        try:
            tick = parse(payload)
        except DecodeError:
            continue
        header = (tick.symbol or None, tick.channel or None)
        for item_no, item in enumerate(tick.items, 1):
            category = {0: "ORDER", 100: "TRADE", 200: "WITHDRAW"}.get(
                item.category, str(item.category)
            )
            direction = {0: "BID", 1: "ASK"}.get(item.direction, str(item.direction))
            numeric_values = [
                value or None for value in (item.price, item.price_change, item.rate)
            ]
            expected.append(
                (*position, item_no, *header, category, direction, *numeric_values)
            )
        expected += [] if tick.items else [(*position, 0, *header, *[None] * 5)]
    assert_same_rows(protobuf_decode(spark, data_dir), expected)


@pytest.mark.parametrize("topic_filter", ["a/#/b", "a+/b", "a/b#"])
def test_rejects_misplaced_topic_wildcards(spark, topic_filter):
    with pytest.raises(ValueError, match="wildcard"):
        topic_matches(F.col("topic"), topic_filter)


@pytest.mark.parametrize(
    ("parser", "expected"),
    [
        (lambda payload: [{"n": int(payload)}], [(7,)]),
        (lambda payload, key: [(int(payload),), (len(key),)], [(3,), (7,)]),
    ],
)
def test_function_decoder_respects_parser_arity_and_isolates_failures(
    spark, parser, expected
):
    messages_df = spark.sql(
        "VALUES ('7', 'key'), ('x', 'key'), ('9999999999', 'key') AS messages(payload, msg_key)"
    )
    decoder = FunctionDecoder(parser, {"n": "INT"})
    assert to_sorted_tuples(decoder.decode(messages_df)) == expected
    assert decoder.failures(decoder.check(messages_df)).count() == 2
