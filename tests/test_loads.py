"""Tests for partitioned tables, columnar files, exports, datasets, feed archives and MAT/HDF5 containers."""

import random
import struct
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather, orc
from pyspark.sql import functions as F
from feedmill.operators.batching import read_chunk, split_into_chunks
from feedmill.sinks import files, partitioned
from feedmill.sinks.datasets import DatasetContainer
from feedmill.sinks.partitioned import Table
from feedmill.sources import columnar, containers, feed_schemas
from feedmill.sources.cells import get_row
from feedmill.sources.tables import table_path
from tests.support import assert_same_rows, make_objects_df, to_sorted_tuples


@pytest.fixture
def orders_path(small_data_dir):
    return table_path(small_data_dir, "tick_orders")


def test_bulk_load_appends_and_keeps_each_file_sorted(spark, orders_path, tmp_path):
    layout = {"partition_by": ["trade_date"], "sort_by": ["symbol", "seq"]}
    columnar.bulk_load(spark, orders_path, str(tmp_path), **layout)
    table = columnar.bulk_load(spark, orders_path, str(tmp_path), **layout)
    assert table.read().count() == 2 * pq.read_metadata(orders_path).num_rows
    written = [
        pq.ParquetFile(file).read(["symbol", "seq"])
        for file in tmp_path.glob("trade_date=*/*.parquet")
    ]
    sort_keys = [("symbol", "ascending"), ("seq", "ascending")]
    assert written and all(
        rows == rows.sort_by(sort_keys, null_placement="at_start") for rows in written
    )
    with pytest.raises(TypeError, match="expects"):
        columnar.bulk_load(
            spark, orders_path, str(tmp_path), overrides={"price": "DOUBLE"}, **layout
        )
    with pytest.raises(ValueError, match="partitioned by"):
        columnar.bulk_load(spark, orders_path, str(tmp_path))


@pytest.mark.parametrize(
    "options",
    [
        {"columns": ["nope"]},
        {"overrides": {"symbol": "DATE"}},
        {"overrides": {"nope": "INT"}},
        {"sort_by": ["nope"]},
    ],
)
def test_bulk_load_rejects_invalid_options_before_writing(
    spark, orders_path, tmp_path, options
):
    with pytest.raises((TypeError, ValueError)):
        columnar.bulk_load(spark, orders_path, str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_rows_outside_partition_scheme_are_quarantined(spark, tmp_path):
    n = F.col("n")
    df = spark.createDataFrame(
        [(value,) for value in (-1, 0, 9, 10, 20, None)], "n int"
    ).select(
        n,
        partitioned.range_partition(n, [0, 10, 20]).alias("range"),
        partitioned.list_partition(n, {"007": [0, 10, 20]}).alias("list"),
        partitioned.hash_partition(n, 1).alias("hash"),
    )
    table = Table(spark, f"{tmp_path}/t", ["range", "list", "hash"])
    quarantine = Table(spark, f"{tmp_path}/aside")
    assert to_sorted_tuples(
        partitioned.append_partitioned(df, table, quarantine).read()
    ) == [(0, 0, "007", 0), (10, 10, "007", 0)]
    assert_same_rows(quarantine.read().select("n"), [(-1,), (9,), (20,), (None,)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "feather"])
def test_read_pieces_selects_row_and_piece_ranges(spark, tmp_path, file_format):
    table = pa.table({"n": range(5000), "text": ["x"] * 5000})
    path = str(tmp_path / "one file 100%")
    writers = {
        "parquet": lambda: pq.write_table(table, path, row_group_size=1000),
        "orc": lambda: orc.write_table(table, path, batch_size=1000, stripe_size=1),
        "feather": lambda: feather.write_feather(table, path, chunksize=1000),
    }
    writers[file_format]()
    row_range_df = columnar.read_pieces(
        spark, path, file_format, ["n"], start_row=999, row_count=3
    ).drop("file_path")
    assert to_sorted_tuples(row_range_df) == [
        (0, 999, 999),
        (1, 1000, 1000),
        (1, 1001, 1001),
    ]
    piece_range_df = columnar.read_pieces(
        spark, path, file_format, first_piece=3, piece_count=9
    )
    assert piece_range_df.agg(F.min("n"), F.count("text")).first() == (3000, 2000)
    assert columnar.extract_schema(spark, path, file_format).collect() == [
        ("n", "LONG"),
        ("text", "STRING"),
    ]


def test_feather_types_load_without_loss(spark, tmp_path):
    cases = {
        "u8": (pa.array([255], pa.uint8()), 255),
        "half": (pa.array(np.float16([0.5])), 0.5),
        "day": (pa.array([date(2024, 3, 10)], pa.date64()), datetime(2024, 3, 10)),
        "second": (pa.array([61], pa.time32("s")), timedelta(seconds=61)),
        "nanos": (pa.array([-1], pa.timestamp("ns")), -1),
        "list": (pa.array([[1, None]], pa.list_(pa.uint16())), [1, None]),
        "nested": (pa.array([[{"price": 1.5}]]), [{"price": 1.5}]),
    }
    feather.write_feather(
        pa.table({name: values for name, (values, _) in cases.items()}),
        tmp_path / "a.feather",
    )
    loaded_df = columnar.read_files(spark, str(tmp_path), "feather")
    assert to_sorted_tuples(loaded_df) == [
        tuple(expected for _, expected in cases.values())
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "feather"])
def test_readers_merge_schemas_and_reject_conflicting_types(
    spark, tmp_path, file_format
):
    write = {
        "parquet": pq.write_table,
        "orc": orc.write_table,
        "feather": feather.write_feather,
    }[file_format]
    write(pa.table({"a": [1]}), tmp_path / "1")
    write(pa.table({"a": [2], "b": ["x"]}), tmp_path / "2")
    for read in (columnar.read_files, columnar.read_pieces):
        assert to_sorted_tuples(
            read(spark, str(tmp_path), file_format).select("a", "b")
        ) == [(1, None), (2, "x")]
    write(pa.table({"b": [0.5]}), tmp_path / "3")
    with pytest.raises(TypeError, match="column b"):
        columnar.read_pieces(spark, str(tmp_path), file_format)


@pytest.mark.parametrize("file_format", ["parquet", "feather"])
def test_timestamp_and_time_types_preserve_precision(
    spark, tmp_path, capsys, file_format
):
    cases = {
        "nanos": (
            pa.array([-123_456_789], pa.timestamp("ns")),
            "NANOTIMESTAMP",
            -123_456_789,
        ),
        "micros": (
            pa.array([1], pa.timestamp("us")),
            "TIMESTAMP",
            datetime(1970, 1, 1, microsecond=1),
        ),
        "ms": (
            pa.array([86_399_999], pa.time32("ms")),
            "TIME",
            timedelta(milliseconds=86_399_999),
        ),
        "us": (pa.array([7], pa.time64("us")), "TIME", timedelta(microseconds=7)),
        "ns": (
            pa.array([86_399_999_999_999], pa.time64("ns")),
            "NANOTIME",
            86_399_999_999_999,
        ),
        "unsigned": (pa.array([2**32 - 1], pa.uint32()), "LONG", 2**32 - 1),
    }
    write = {"parquet": pq.write_table, "feather": feather.write_feather}[file_format]
    write(
        pa.table({name: values for name, (values, _, _) in cases.items()}),
        tmp_path / "a file",
    )
    loaded_df = columnar.read_files(spark, str(tmp_path), file_format)
    assert to_sorted_tuples(loaded_df) == [
        tuple(expected for _, _, expected in cases.values())
    ]
    schema_rows = columnar.extract_schema(spark, str(tmp_path), file_format).collect()
    assert schema_rows == [
        (name, type_name) for name, (_, type_name, _) in cases.items()
    ]
    loaded_df.explain()
    assert ("FileScan parquet" in capsys.readouterr().out) == (file_format == "parquet")


def test_exports_use_requested_codec(spark, tmp_path):
    df = spark.createDataFrame([("a",), (None,)], "symbol string").coalesce(1)
    for codec in files.PARQUET_COMPRESSIONS:
        files.save_parquet(df, f"{tmp_path}/{codec}", codec)
        [file] = (tmp_path / codec).glob("*.parquet")
        assert (
            pq.read_metadata(file).row_group(0).column(0).compression == codec.upper()
        )
    files.save_feather(df, f"{tmp_path}/feather", "zstd", 3, ["symbol"])
    [file] = (tmp_path / "feather").iterdir()
    assert pa.types.is_dictionary(feather.read_table(file)["symbol"].type)
    with pytest.raises(FileExistsError):
        files.save_feather(df, f"{tmp_path}/feather")


@pytest.mark.parametrize(
    ("save", "options"),
    [
        (files.save_parquet, ["lz4"]),
        (files.save_feather, ["gzip"]),
        (files.save_feather, ["zstd", 99]),
        (files.save_orc, ["x"]),
    ],
)
def test_invalid_compression_is_rejected_before_writing(spark, tmp_path, save, options):
    with pytest.raises(ValueError, match="compression"):
        save(spark.range(1), f"{tmp_path}/out", *options)
    assert not list(tmp_path.iterdir())


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)

    def random_text():
        return (
            "".join(rng.choices("\"\\,\n\r \t\0#'é\ufeffN", k=rng.randrange(5)))
            if rng.random() > 0.05
            else None
        )

    df = spark.createDataFrame(
        [(random_text(), n, random_text()) for n in range(5000)],
        "a string, n int, b string",
    )
    files.save_gzip_csv(df, f"{tmp_path}/csv")
    assert_same_rows(files.read_gzip_csv(spark, f"{tmp_path}/csv", df.schema), df)


def test_dataset_append_enforces_string_width_and_schema(spark, tmp_path):
    container = DatasetContainer(spark, str(tmp_path))
    df = spark.createDataFrame([("abc", 1)], "text string, n int")
    container.create("d", df, {"text": 2})
    initial_files = set(Path(tmp_path, "d").glob("*.parquet"))
    container.append("d", df.withColumn("text", F.lit("é")))
    assert initial_files < set(
        Path(tmp_path, "d").glob("*.parquet")
    ) and container.names() == ["d"]
    assert to_sorted_tuples(container.read("d")) == [("ab", 1, True), ("é", 1, False)]
    with pytest.raises(TypeError):
        container.append("d", df.withColumn("n", F.lit(1.0)))
    with pytest.raises(FileExistsError):
        container.create("d", df, {})


def test_row_range_chunks_can_be_read_independently(spark):
    df = spark.range(0, 100, 3)
    chunks = (
        split_into_chunks(df, "id", chunk_count=2, start_row=4, row_count=5)
        .orderBy("chunk_no")
        .collect()
    )
    assert [to_sorted_tuples(read_chunk(df, "id", chunk)) for chunk in chunks] == [
        [(12,), (15,), (18,)],
        [(21,), (24,)],
    ]


def test_feed_schemas_by_version_and_flags(spark):
    schema_rows = feed_schemas.describe_feed(
        spark, "order", 1, daily_index=True, elapsed=False
    ).collect()
    assert schema_rows[4] == ("security_code", "INT") and schema_rows[-1] == (
        "daily_index",
        "LONG",
    )
    for invalid_args in [("option",), ("order", 3)]:
        with pytest.raises(ValueError):
            feed_schemas.feed_schema(*invalid_args)


def test_schema_upgrade_derives_symbol_and_adds_null_columns(spark):
    rows = [(1, 2, 3, 4, code, 5, 6) for code in (42, 1234567, None)]
    v1_df = spark.createDataFrame(rows, feed_schemas.feed_schema("order", 1))
    upgraded_df = feed_schemas.upgrade_schema({1: v1_df}, "order", received_time=True)
    upgraded_df = upgraded_df.select("symbol", "threshold_price", "received_at")
    assert to_sorted_tuples(upgraded_df) == [
        ("000042", None, None),
        ("1234567", None, None),
        (None, None, None),
    ]
    with pytest.raises(TypeError, match="symbol"):
        feed_schemas.upgrade_schema({2: v1_df}, "order")


def test_mat_files_load_by_row_range_with_missing_values(spark):
    mat_bytes = containers.to_mat_bytes(
        {
            "small": np.int8([1, -128, 3]),
            "big": np.uint64([1, 2, 2**63]),
            "flag": np.array([True, False, True]),
            "grid": np.array([[1, 2], [np.nan, 4], [5, np.inf]]),
        }
    )
    objects_df = make_objects_df(
        spark, {"a": mat_bytes, "cut": mat_bytes[:-3], "text": b"no"}
    )
    schema = {"small": "INT", "big": "DOUBLE", "flag": "BOOL", "grid": "DOUBLE[]"}
    result = containers.load_datasets(objects_df, schema, 1, 5)
    assert to_sorted_tuples(result.rows()) == [
        ("a", 1, None, 2.0, False, [None, 4.0]),
        ("a", 2, 3, 2.0**63, True, [5.0, None]),
    ]
    assert to_sorted_tuples(result.failures().select("object_key")) == [
        ("cut",),
        ("text",),
    ]
    assert ("a", "grid", [3, 2], "DOUBLE") in to_sorted_tuples(
        containers.list_datasets(objects_df).rows()
    )


def test_big_endian_mat_file_with_short_tags_and_narrow_storage(spark):
    def pack_matrix(array_class, dims, name, storage_type, data):
        body = struct.pack(">IIIIIIii", 6, 8, array_class, 0, 5, 8, *dims)
        body += struct.pack(
            ">HH4sHH4s", len(name), 1, name, len(data), storage_type, data
        )
        return struct.pack(">II", 14, len(body)) + body

    header = bytes(124) + b"\x01\x00MI"
    content = (
        header
        + pack_matrix(6, (2, 1), b"x", 2, b"\x07\xff")
        + pack_matrix(4, (2, 2), b"s", 16, b"acb ")
    )
    content += pack_matrix(6 | 0x800, (1, 1), b"z", 2, b"\x01") + pack_matrix(
        1, (3, 1), b"cell", 2, b"\x01"
    )
    objects_df = spark.createDataFrame(
        [("a", content)], "object_key string, content binary"
    )
    loaded_df = containers.load_datasets(
        objects_df, {"x": "DOUBLE", "s": "STRING"}
    ).rows()
    assert to_sorted_tuples(loaded_df) == [("a", 0, 7.0, "ab"), ("a", 1, 255.0, "c")]
    unsupported_df = (
        containers.list_datasets(objects_df).rows().filter("type_name = 'VOID'")
    )
    assert to_sorted_tuples(unsupported_df) == [
        ("a", "cell", [3, 1], "VOID"),
        ("a", "z", [1, 1], "VOID"),
    ]
    assert (
        "complex"
        in containers.load_datasets(objects_df, {"z": "DOUBLE"})
        .failures()
        .first()
        .error
    )


def test_hdf5_datasets_load_like_mat_arrays(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    with h5py.File(tmp_path / "a.h5", "w") as file:
        file["group/rows"] = np.array(
            [(1, 0.5), (2, np.nan)], dtype=[("n", ">u2"), ("x", "f8")]
        )
    objects_df = spark.createDataFrame(
        [("a", (tmp_path / "a.h5").read_bytes())], "object_key string, content binary"
    )
    loaded_df = containers.load_datasets(
        objects_df, {"group/rows/n": "INT", "group/rows/x": "DOUBLE"}
    ).rows()
    assert to_sorted_tuples(loaded_df) == [("a", 0, 1, 0.5), ("a", 1, 2, None)]


def test_empty_export_is_readable(spark, tmp_path):
    files.save_feather(spark.range(0), f"{tmp_path}/export")
    assert columnar.read_files(spark, f"{tmp_path}/export", "feather").dtypes == [
        ("id", "bigint")
    ]


def test_get_row_returns_latest_cell_versions(spark):
    versions = [
        ("k", "t", "a", 1, "old"),
        ("k", "t", "a", 2, None),
        ("k", "t", "b.c", 1, "kept"),
    ]
    unrelated = [("k", "other", "a", 3, "x"), ("K", "t", "a", 3, "x")]
    cells_df = spark.createDataFrame(
        versions + unrelated,
        ["row_key", "store_table", "col_name", "written_at", "cell_text"],
    )
    assert to_sorted_tuples(get_row(cells_df, "t", "k", ["a", "b.c", "absent"])) == [
        ("k", None, "kept", None)
    ]
