"""Small input tables with key collisions, duplicates, nulls and boundary values. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The second timestamp falls in the daylight-saving gap of the test session's time zone.
TIMES = [
    datetime(2024, 3, 4, 9, 29, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 5, 23, 59, 58),
]
SYMBOLS = [
    "000001",
    "000001",
    "000001",
    "000001 ",
    "600000",
    "1234567890",
    "",
    "x",
    None,
]
NUMBERS = [
    "7",
    "-0",
    "007",
    "1.5",
    "-2e3",
    "1E+2",
    "1.",
    ".5",
    "+1",
    " 1",
    "1\n",
    "1e999",
    "NaN",
    "1d",
    "",
    "٣",
]
NUMBERS += [
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "TRUE",
    "fAlse",
    "0",
    "yes",
]
TIMESTAMP_STRINGS = [
    "2024.03.10T02:30:00.001",
    "0001.01.01T00:00:00.000",
    "0000.01.01T00:00:00.000",
    "2023.02.29T00:00:00.000",
]
TIMESTAMP_STRINGS += [
    "2024.03.04T24:00:00.000",
    "2024.03.04T10:00:60.000",
    "2024.03.04 10:00:00.000",
    "2024.03.04T10:00:00.5",
    "",
]
TEXTS = [
    "",
    " padded ",
    'say "hi", \\ twice""',
    "two\nlines\r\nand\rmore",
    "\x01\t\x7f",
    "岚🔧é" * 4,
]
TEXTS += ["a+b*~%7E", "\\N", '""']
JSON_VALUES = [
    1,
    -5,
    2**31,
    2**63,
    1.0,
    2.5,
    1e30,
    "3",
    "NaN",
    "text",
    True,
    None,
    [],
    [1],
    {},
    {"id": 4},
]
BROKEN_JSON = ["", " ", "{", '{"a":1} x', '{"a":1}{"a":2}', "1,2", '{"a":1}]']
BROKEN_JSON += ["[{}, 3]", "[null]", "[[]]", "null", '"{}"']
SECURITIES = [
    (1, "000001", "sh", "stock", b"\xc6\xbd \0"),
    (2, "600000", "sz", None, b"\xc6"),
]
SECURITIES += [
    (4, "159000", "sz", "etf", None),
    (5, "159001", "sz", "fund", b""),
    (6, "110000", "sh", "bond", b""),
]


def write_tables(folder: Path, like: str, seed: int = 7) -> str:
    """Write the test tables to ``folder``, using the schemas of the tables in the ``like`` directory."""
    rng = random.Random(seed)
    orders, trades = ticks(rng)
    tables = {
        "tick_orders": orders,
        "tick_trades": trades,
        "securities": SECURITIES,
        "quote_snapshots": _make_quotes(rng) + _make_two_sided_quotes(),
        "factor_rows": _make_factors(rng),
        "broker_messages": messages(rng) + _make_device_messages(),
        "consumer_commits": _make_commits(rng),
        "socket_chunks": make_chunks(rng),
        "tag_readings": readings(rng),
        "store_cells": _make_cells(rng),
        "bucket_objects": _objects(rng) + _make_repairs(),
        "wave_samples": samples(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    for name, columns in _make_sparse_models(rng).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.table(columns, pa.schema(map(schema.field, columns))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def ticks(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_order_id() -> int:
        return 0 if rng.random() < 0.25 else rng.randrange(70)

    orders, trades = [], []
    for channel_key in [
        (1, 1, 20240304),
        (2, 1, 20240304),
        (1, 1, 20240310),
        (9, 2**40, 20240230),
    ]:
        for seq in [-1, 0, *range(1, 200), 2**62]:
            if rng.random() < (0.04 if channel_key[0] != 2 else 0) or (
                channel_key[0] == 9 and 60 < seq < 140
            ):
                continue
            edge_case_times = [96_100_000, 93_060_000, 240_000_000, -5, 23_000_000]
            time = rng.choice([93_000_000 + seq // 3 % 900] * 12 + edge_case_times)
            tick = (*channel_key, seq, rng.choice(SYMBOLS), time, _time(rng))
            price = rng.choice([0, -1, *range(1000, 1030)])
            type_selector = rng.random()
            if type_selector < 0.75:
                price_and_quantity = _maybe_null(rng, price), _maybe_null(
                    rng, rng.choice([-1, 0, 5, 20, 500, 5000])
                )
                extra_fields = rng.choice([None, 0, 9]), rng.choice(
                    [None, 0, -1, 1709564399999999, 1709564400000000]
                )
                op = rng.choice([0, 0, 0, 0, 1, 1, 1, 2, 3, -1])
                flag_bits = rng.choice([0, 0, 1, 1, 9, 38, 64, 65, 129])
                orders.append(
                    (
                        *tick,
                        random_order_id(),
                        op,
                        flag_bits,
                        *price_and_quantity,
                        *extra_fields,
                    )
                )
            if type_selector > 0.65:
                order_ids = _maybe_null(rng, random_order_id()), _maybe_null(
                    rng, random_order_id()
                )
                quantity = rng.choice([-1, 0, 1, 5, 15])
                flag = rng.choice([66, 83, 49, 50, 78, None])
                trades.append((*tick, *order_ids, price, quantity, flag))
    return _shuffle_with_duplicates(rng, orders), _shuffle_with_duplicates(rng, trades)


def messages(rng: random.Random) -> list[tuple]:
    def make_sensor_csv_line() -> str:
        fields = [
            rng.choice(NUMBERS),
            rng.choice(TIMESTAMP_STRINGS),
            *rng.choices(NUMBERS, k=3),
        ]
        return ",".join(fields[: rng.choice([5] * 12 + [4, 0])])

    def make_sensor_record() -> dict:
        values = {
            key: rng.choice(JSON_VALUES)
            for key in ("hardwareId", "temperature", "Humidity", "voltage")
        }
        return _corrupt_fields(rng, values | {"ts": rng.choice(TIMESTAMP_STRINGS)})

    def make_depth_message() -> dict:
        quotes = [
            _corrupt_fields(rng, {"dealer": "d", "size": 5})
            for _ in range(rng.randrange(3))
        ]
        level = {"direction": rng.randrange(3), "rank": 1, "price": 9, "quotes": quotes}
        levels = [
            _corrupt_fields(rng, level) for _ in range(rng.randrange(3))
        ] + rng.choice([[], [], [None], [4]])
        body = {
            "symbol": "s",
            "depth": 2,
            "levels": levels,
            "yields": [_corrupt_fields(rng, {"term": 1, "rate": 0.5})],
        }
        return _corrupt_fields(
            rng,
            {
                "header": _corrupt_fields(rng, {"serial": 1, "sender": "é"}),
                "body": _corrupt_fields(rng, body),
            },
        )

    payload_factories = {
        "plant/a/csv": lambda: ";".join(
            make_sensor_csv_line() for _ in range(rng.randrange(4))
        ),
        "plant//json": lambda: json.dumps(
            rng.choice(
                [make_sensor_record(), [make_sensor_record(), make_sensor_record()], []]
            ),
            indent=rng.choice([None, 1]),
        ),
        "market/bond/depth": lambda: json.dumps(make_depth_message()),
    }
    other_topics = ["plant", "plant/", "plant/a/csv\n", "plant/a/b/csv", "Plant/a/csv"]
    other_topics += ["//log", "plant/velmor/", "market/status"]
    rows = []
    for topic in [*payload_factories, *other_topics]:
        for offset in rng.sample(
            range(-3, 200), 150 if topic in payload_factories else 3
        ):
            payload = (
                payload_factories[topic]()
                if topic in payload_factories and rng.random() < 0.8
                else rng.choice(BROKEN_JSON)
            )
            key = rng.choice(["dev-1", "dev-1 ", "DEV-1", "dev-2", "", None])
            content = (_time(rng), _maybe_null(rng, payload), rng.choice([None, b""]))
            rows.append((topic, offset % 2, offset, key, *content))
    return _shuffle_with_duplicates(rng, rows)


def make_chunks(rng: random.Random) -> list[tuple]:
    fragments = [
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b"ab",
        "岚".encode()[:1],
        "岚".encode()[1:],
        "é".encode(),
        b"\0",
    ]
    return _shuffle_with_duplicates(
        rng,
        [
            (
                connection_id,
                seq,
                rng.random() < 0.1,
                b"".join(rng.choices(fragments, k=rng.randrange(4))),
                _time(rng),
            )
            for connection_id in (1, 2)
            for seq in range(-5, 120)
            if rng.random() > 0.03
        ],
    )


def readings(rng: random.Random) -> list[tuple]:
    tags = ["a.u.temp"] * 4 + [
        "a.u.temp ",
        "A.u.temp",
        "a.u.speed",
        "a.u.running",
        "..mode",
        "a.u.temp.x",
        "a.u",
        "",
    ]
    value_types = ["DOUBLE", "INT", "BOOL", "STRING", "double"]
    return [
        (
            i * rng.choice([1, -1]) * 1000,
            rng.choice(tags),
            _maybe_null(
                rng, rng.choice(TIMES) + timedelta(microseconds=rng.randrange(9) * 499)
            ),
            rng.choice(value_types),
            _maybe_null(rng, rng.choice(NUMBERS + TEXTS)),
            rng.choice([0, 191, 192, None]),
        )
        for i in range(1, 400)
    ]


def samples(rng: random.Random) -> list[tuple]:
    rows = []
    for sid, start in [
        ("N.A..HHZ", TIMES[1]),
        ("N.A..HHE", TIMES[1]),
        ("odd", datetime(1969, 12, 31, 23, 59, 59, 7)),
    ]:
        time = start
        for length in [97, 1, 2, 32, 33, 64, 3]:
            for index in range(length):
                burst = (
                    900
                    * math.exp(-(index % 40) / 12)
                    * math.sin(2 * math.pi * (index % 40) / 5)
                )
                rows.append(
                    (
                        sid,
                        time,
                        7 if length == 33 else round(burst) + rng.randrange(-99, 99),
                    )
                )
                time += timedelta(milliseconds=10)
            time += timedelta(microseconds=rng.choice([-5000, 1, 10_000, 10**9]))
    overlaps = [
        (sid, time, amplitude - 1) for sid, time, amplitude in rng.sample(rows, 30)
    ]
    null_rows = [
        ("N.A..HHZ", None, 1),
        ("N.A..HHZ", TIMES[1], None),
        ("dead", None, None),
    ]
    return _shuffle_with_duplicates(rng, rows + overlaps + null_rows)


def _make_quotes(rng: random.Random) -> list[tuple]:
    def random_levels() -> list | None:
        return rng.choice([None, [], [None, 1], [-(2**63), -(2**63) + 1]])

    serial_dates = [
        None,
        0.0,
        math.nan,
        math.inf,
        367.0,
        366.99,
        3652425.9999999,
        739321.1041666,
        719529 - 1 / 256,
        1e300,
    ]
    return [
        (
            i * 7 - 100,
            rng.choice([1, 2, 3, None]),
            rng.choice(serial_dates),
            _maybe_null(rng, rng.choice(TEXTS)),
            rng.choice(
                [
                    1.5,
                    math.nan,
                    -math.inf,
                    -1.7976931348623157e308,
                    -3.4028234663852886e38,
                    None,
                ]
            ),
            rng.choice([1.5, math.nan, math.inf, -3.4028234663852886e38, None]),
            *[_maybe_null(rng, rng.randrange(2) - 2**bits) for bits in (63, 31, 15, 7)],
            *[random_levels() for _ in range(4)],
        )
        for i in range(233)
    ]


def _make_two_sided_quotes() -> list[tuple]:
    """Build quotes a day before, just before, at and just after the first ticks, with several per timestamp."""
    market_open = 739315 + 9.5 / 24
    price_levels = [([9, 8], [11]), ([12], [10]), ([0], [5]), ([7], [])]
    cases = product([1, 2, 4, 5, 6], [-86_400, -1, 0, 1], price_levels)
    return [
        (
            5000 + i,
            sym_id,
            market_open + seconds / 86_400,
            "T",
            1.0,
            1.0,
            1,
            1,
            0,
            0,
            bids,
            [1],
            asks,
            [1],
        )
        for i, (sym_id, seconds, (bids, asks)) in enumerate(cases)
        if sym_id != 2 or seconds != 0
    ]


def _make_device_messages() -> list[tuple]:
    keys = ["dev-007", "dev-1\n", "dev-" + "1" * 19, "dev-٣", None]
    texts = [None, "", "  a b  a\ta A", "é\u00a0é é"]
    logs = [
        ("plant//log", 0, n, key, TIMES[0], text, None)
        for n, (key, text) in enumerate(product(keys, texts))
    ]
    csv_payload = ";".join(
        f"3,2024.03.{day}T10:00:00.000,{day},,1" for day in ("09", "10", "10", "12")
    )
    return [*logs, ("plant/b/csv", 0, 1, None, TIMES[0], csv_payload, None)] * 2


def _make_repairs() -> list[tuple]:
    common_fields = {"status": "open", "device": {"id": 3}}
    repairs = [
        ("r1", "01", 1),
        ("r2", "01", 2),
        ("r2", "11", 4),
        ("r3", "12", None),
        ("r4", "13", 8),
    ]
    records = [
        {"_id": repair_id, "opened": f"2024.03.{day}T23:00:00.000", "cost": cost}
        for repair_id, day, cost in repairs
    ]
    return [
        (
            "docs/repairs/b.jsonl",
            TIMES[0],
            "\n".join(
                json.dumps(common_fields | record) for record in records
            ).encode(),
        )
    ]


def _make_factors(rng: random.Random) -> list[tuple]:
    def random_value() -> float | None:
        return rng.choice([rng.random(), rng.random(), 0.5, None, math.nan, -math.inf])

    rows = [
        (
            n,
            rng.choice(SYMBOLS),
            TIMES[0],
            *[random_value() for _ in range(8)],
            n % 3 or None,
            0,
            random_value(),
        )
        for n in range(80)
    ]
    return rows + [
        (n, "constant", TIMES[0], *[1.0] * 8, None, None, 0.1) for n in range(80, 83)
    ]


def _make_commits(rng: random.Random) -> list[tuple]:
    topics = ["plant/a/csv", "plant//json", "plant", "silent"]
    offsets = [None, -1, 0, 63, 64, 65, 130, 10**12]
    return [
        (
            n,
            rng.choice(["archiver", "Archiver", "b"]),
            rng.choice(topics),
            n % 2,
            rng.choice(offsets),
            TIMES[0],
        )
        for n in range(45)
    ]


def _make_cells(rng: random.Random) -> list[tuple]:
    guid = "0a1b2c3d-0000-4000-8000-00000000000f"
    times = TIMESTAMP_STRINGS + [
        "20240229",
        "2024.02.30",
        "2024.13",
        "202412",
        "2024.12",
        "2400",
        "23:59",
        "235960",
        "23:59:59",
    ]
    times += [
        "235959999",
        "23:59:59.000000001",
        "20240310023000",
        "2024.03.10 02:30:00",
        "99991231235959999999999",
    ]
    times += [
        "20240310023000001",
        "20240310T023000",
        "0001.01.01T00:00:00.000000001",
        "2024.0229",
    ]
    values_by_column = {
        "cf:guid": [guid] * 5
        + [guid.upper(), guid + "\n", guid[1:], guid.replace("f", "1")],
        "cf:name": TEXTS,
    }
    values_by_column |= dict.fromkeys(["cf:active", "cf:slots", "cf:weight"], NUMBERS)
    values_by_column |= dict.fromkeys(["cf:since", "cf:seen"], times)
    temporal_types = [
        "date",
        "month",
        "time",
        "minute",
        "second",
        "datetime",
        "timestamp",
        "nanotime",
        "nanotimestamp",
        "other",
    ]
    assets = [
        (f"dev-{row}", "assets", name, written_at, _maybe_null(rng, rng.choice(values)))
        for row in range(2, 60)
        for name, values in (values_by_column | {"meta:é x": TEXTS}).items()
        for written_at in rng.sample(TIMES, rng.randrange(3))
    ]
    return assets + [
        (f"dev-{n}", "timings", f"t:{type_name}", TIMES[0], text)
        for n, text in enumerate(times)
        for type_name in temporal_types
    ]


def _objects(rng: random.Random) -> list[tuple]:
    def make_repair_json() -> str:
        spares = [
            _corrupt_fields(rng, {"sku": rng.choice("ab"), "units": 2})
            for _ in range(rng.randrange(4))
        ]
        fields = {
            "_id": "é",
            "site": "s",
            "status": rng.choice(["done", "done", "open", "Done"]),
            "cost": 1.5,
        }
        fields |= {
            "opened": rng.choice(TIMESTAMP_STRINGS),
            "device": {"id": 3},
            "spares": spares,
        }
        return json.dumps(_corrupt_fields(rng, fields))

    lines = [make_repair_json() for _ in range(60)] + BROKEN_JSON
    keys = [
        "docs/repairs/a.jsonl",
        "docs/repairs/sub/岚",
        "docs/repairs2/a",
        "docs/loose",
        "Z",
        "é",
        "🔧",
        "￮",
    ]
    objects = [
        (key, TIMES[1], "\n".join(rng.choices(lines, k=70)).encode()) for key in keys
    ]
    return objects + [
        ("docs/repairs/lost", TIMES[0], None),
        ("docs/repairs/empty", TIMES[0], b""),
    ]


def _make_sparse_models(rng: random.Random) -> dict[str, dict[str, list]]:
    def random_floats(count: int) -> list:
        return rng.choices(
            [1.0, 2.5, -3.0, 0.0, 4.0, None, math.nan, math.inf], k=count
        )

    def random_ints(count: int) -> list:
        return rng.choices([None, 0, 0, 0, *range(12)], k=count)

    return {
        "orders": {
            "o_orderkey": range(40),
            "o_orderstatus": rng.choices(["F", "O", "f", None], k=40),
            "o_totalprice": random_floats(40),
        },
        "part": {
            "p_partkey": range(10),
            "p_retailprice": random_floats(10),
            "p_size": random_ints(10),
        },
        "supplier": {"s_suppkey": range(10), "s_acctbal": random_floats(10)},
        "lineitem": {
            "l_orderkey": rng.choices([3] * 15 + list(range(10, 45)), k=200),
            "l_partkey": random_ints(200),
            "l_suppkey": random_ints(200),
            "l_quantity": random_floats(200),
            "l_discount": random_floats(200),
        },
    }


def _time(rng: random.Random) -> datetime:
    return rng.choice(TIMES) + timedelta(milliseconds=rng.randrange(40) * 100)


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _corrupt_fields(rng: random.Random, fields: dict) -> dict:
    """Return a copy with some fields dropped and others replaced by random JSON values."""
    retained_keys = [key for key in fields if rng.random() > 0.07]
    return {
        key: fields[key] if rng.random() > 0.12 else rng.choice(JSON_VALUES)
        for key in retained_keys
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows
