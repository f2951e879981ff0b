"""Payload schemas and decoders for the topics that the message jobs read."""

from __future__ import annotations

import re
from collections import Counter

from feedmill.operators.decoders import CsvDecoder, JsonDecoder, NestedJsonDecoder

SENSOR_CSV_TOPICS = "plant/+/csv"
SENSOR_JSON_TOPICS = "plant/+/json"
DEVICE_LOG_TOPICS = "plant/+/log"
BOND_DEPTH_TOPIC = "market/bond/depth"
TICK_PROTO_TOPIC = "market/tick/proto"

SENSOR_MEASURES = {"temperature": "DOUBLE", "humidity": "DOUBLE", "voltage": "DOUBLE"}

LOG_WORDS_SCHEMA = {
    "word": "STRING",
    "word_count": "LONG",
    "site": "STRING",
    "device_id": "LONG",
}

DIRECTIONS = {0: "BID", 1: "ASK"}

BOND_DEPTH_SHAPE = {
    "header": {"serial": "LONG", "sender": "STRING"},
    "body": {
        "symbol": "STRING",
        "depth": "INT",
        "levels": [
            {
                "direction": "INT",
                "rank": "INT",
                "price": "LONG",
                "quotes": [{"dealer": "STRING", "size": "LONG"}],
            }
        ],
        "yields": [{"term": "DOUBLE", "rate": "DOUBLE"}],
    },
}

TEXT_DECODERS = {
    SENSOR_CSV_TOPICS: CsvDecoder(
        {"hardware_id": "LONG", "ts": "TIMESTAMP", **SENSOR_MEASURES}
    ),
    SENSOR_JSON_TOPICS: JsonDecoder(
        {"hardwareId": "LONG", "ts": "TIMESTAMP", **SENSOR_MEASURES},
        column_names={"hardwareId": "hardware_id"},
    ),
    BOND_DEPTH_TOPIC: NestedJsonDecoder(
        BOND_DEPTH_SHAPE,
        ignored=["body.yields"],
        positions={"body.levels": "level_no", "body.levels.quotes": "quote_no"},
    ),
}

TICK_DESCRIPTORS = """
file {
  name: "tick.proto"
  syntax: "proto3"
  enum_type {
    name: "Category"
    value { name: "ORDER" number: 0 }
    value { name: "TRADE" number: 100 }
    value { name: "WITHDRAW" number: 200 }
  }
  enum_type {
    name: "Direction"
    value { name: "BID" number: 0 }
    value { name: "ASK" number: 1 }
  }
  message_type {
    name: "Item"
    field { name: "category" number: 1 type: TYPE_ENUM type_name: ".Category" }
    field { name: "direction" number: 2 type: TYPE_ENUM type_name: ".Direction" }
    field { name: "price" number: 3 type: TYPE_INT64 }
    field { name: "price_change" number: 4 type: TYPE_SINT32 }
    field { name: "rate" number: 5 type: TYPE_DOUBLE }
  }
  message_type {
    name: "Tick"
    field { name: "symbol" number: 1 type: TYPE_STRING }
    field { name: "channel" number: 2 type: TYPE_INT32 }
    field { name: "items" number: 3 type: TYPE_MESSAGE type_name: ".Item" label: LABEL_REPEATED }
  }
}
"""


def index_log_words(payload: str | None, key: str | None, topic: str) -> list[tuple]:
    """Count the words in a device log message and return rows matching ``LOG_WORDS_SCHEMA``.

    The site is parsed from the topic and the device id from the message key.
    """
    if payload is None:
        raise ValueError("the message has no text")
    device_match = re.fullmatch("dev-([0-9]{1,18})", key or "")
    site_and_device = topic.split("/")[1], (
        int(device_match[1]) if device_match else None
    )
    return [
        (word, count, *site_and_device)
        for word, count in Counter(filter(None, payload.split(" "))).items()
    ]
