"""Tests for object store I/O against plain Python reference readers. Corrupt objects are synthetic test data."""

import base64
import gzip
import hashlib
import io
import json
import random
import re
import warnings
import zipfile
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import feather
from pyspark.sql import functions as F

from feedmill.jobs import buckets
from feedmill.sinks.archives import gzip_objects, zip_folders
from feedmill.sinks.partitioned import Table
from feedmill.sources import columnar_objects, documents, text_objects
from feedmill.sources.archives import extract_archives, gunzip_objects
from feedmill.sources.objects import list_objects, read_objects
from tests.support import (
    assert_same_rows,
    make_objects_df,
    read_stored_objects,
    to_sorted_tuples,
)


def zipped(*entries):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive, warnings.catch_warnings(action="ignore"):
        for name, data in entries:
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def unzipped(content):
    archive = zipfile.ZipFile(io.BytesIO(content), metadata_encoding="gbk")
    return [
        (entry.filename, archive.read(entry))
        for entry in archive.infolist()
        if not entry.is_dir()
    ]


def iter_readable_objects(data_dir, suffix, reader):
    for key, content in read_stored_objects(data_dir, suffix):
        try:
            yield key, reader(content or b"")
        except (zipfile.BadZipFile, pa.ArrowInvalid):
            continue


def parse_bar_files(key, content):
    """Return the object's error code and, for each file it contains, the data lines split into fields."""
    if content is None:
        return 3, []
    try:
        is_gzip = key.endswith(".gz")
        if key.endswith(".zip"):
            entries = unzipped(content)
        else:
            entries = [("", gzip.decompress(content or b"?") if is_gzip else content)]
    except (zipfile.BadZipFile, EOFError, OSError):
        return 4, []
    try:
        files = [
            [line.split(",") for line in re.split("\r?\n", data.decode())[2:] if line]
            for _, data in entries
        ]
    except UnicodeDecodeError:
        return 2, []
    return (
        (2, [])
        if any(len(line) != 5 for lines in files for line in lines)
        else (0 if files else 5, files)
    )


def parse_bar(symbol, time, price, volume, bids):
    def parse_float(text):
        return (
            float(text)
            if re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d\d?)?", text)
            else None
        )

    try:
        timestamp = (
            datetime.strptime(time, "%Y.%m.%dT%H:%M:%S.%f") if len(time) == 23 else None
        )
    except ValueError:
        timestamp = None
    parsed_volume = int(volume) if re.fullmatch(r"-?\d{1,18}", volume) else None
    return (
        symbol or None,
        timestamp,
        parse_float(price),
        parsed_volume,
        list(map(parse_float, bids.split("|"))) if bids else None,
    )


def test_text_load_and_report_match_reference(spark, data_dir):
    parsed = {
        key: parse_bar_files(key, content)
        for key, content in read_stored_objects(data_dir)
        if key.startswith("bars/")
    }
    expected_report = [
        (key, code, code == 0, sum(map(len, files)))
        for key, (code, files) in parsed.items()
    ]
    report_df = buckets.object_load_report(spark, data_dir)
    assert_same_rows(
        report_df.withColumn("error_info", F.isnull("error_info")), expected_report
    )
    expected_rows = [
        (key, file_no, row_no, *parse_bar(*line))
        for key, (_, files) in parsed.items()
        for file_no, lines in enumerate(files)
        for row_no, line in enumerate(lines)
    ]
    assert_same_rows(buckets.object_text_load(spark, data_dir), expected_rows)


@pytest.mark.parametrize("chunk_bytes", [1, 1 << 20])
def test_text_load_is_atomic_per_object(spark, tmp_path, chunk_bytes):
    valid_content = b"head\r\n1;a\r\n\r\n2;b\n3;\r"
    objects = {
        "good.zip": zipped(("d/", b""), ("empty", b""), ("d/a", valid_content)),
        "twice.gz": gzip.compress(b"head\n4;") + gzip.compress(b"c\n"),
        "empty": b"",
        "late_error.zip": zipped(
            ("a", valid_content), ("b", valid_content + b"\nshort")
        ),
        "bad_head": b"\xff" + valid_content,
        "cut.gz": gzip.compress(valid_content + b"\nshort\n" * 99)[:-4],
        "empty.gz": b"",
        "none.zip": zipped(("d/", b"")),
        "lost": None,
    }
    text_format = text_objects.TextFormat(
        {"n": "INT", "text": "STRING"}, ";", skip_rows=1, chunk_bytes=chunk_bytes
    )
    table = Table(spark, f"{tmp_path}/table")
    report = Table(spark, f"{tmp_path}/report")
    objects_df = make_objects_df(spark, objects | {"unwanted": valid_content})
    text_objects.load_text_objects(
        objects_df, text_format, table, report, keys=list(objects)
    )
    assert to_sorted_tuples(table.read()) == [
        ("good.zip", 1, 0, 1, "a"),
        ("good.zip", 1, 1, 2, "b"),
        ("good.zip", 1, 2, 3, "\r"),
        ("twice.gz", 0, 0, 4, "c"),
    ]
    error_codes = [0, 0, 0, 2, 2, 4, 4, 5, 3]
    row_counts = [3, 1] + [0] * 7
    assert_same_rows(
        report.read().drop("error_info"), list(zip(objects, error_codes, row_counts))
    )


def test_skip_rows_above_limit_is_rejected():
    with pytest.raises(ValueError, match="skip_rows"):
        replace(buckets.BAR_FILE_FORMAT, skip_rows=1025)


def test_archive_listing(spark, data_dir):
    expected = [
        (
            key,
            entry_no,
            name,
            len(data),
            hashlib.sha256(data).hexdigest(),
            name[0] != "/" and ".." not in name.split("/"),
        )
        for key, entries in iter_readable_objects(data_dir, ".zip", unzipped)
        for entry_no, (name, data) in enumerate(entries)
    ]
    assert_same_rows(buckets.archive_extract(spark, data_dir), expected)


def test_extraction_blocks_path_traversal_and_resolves_name_collisions(spark, tmp_path):
    names = [
        "a",
        "a",
        "a/b",
        "./d//e..",
        "x" * 300,
        "GB",
        "../up",
        "/root",
        "d/../../up",
    ]
    content = zipped(*[(name, str(n)) for n, name in enumerate(names)]).replace(
        b"GB", "岚".encode("gbk")
    )
    objects_df = make_objects_df(
        spark, {"../../k.zip": content, "cut.zip": content[:-9]}
    )

    def append_marker(path):
        with open(path.removeprefix("file:"), "a") as file:
            file.write("!")

    entries = extract_archives(
        objects_df, f"{tmp_path}/deep/out", on_file=append_marker
    ).outcomes.collect()
    assert [row.extracted for row in entries if not row.error] == [True] * 6 + [
        False
    ] * 3
    assert [row.object_key for row in entries if row.error] == ["cut.zip"]
    [output_dir] = Path(tmp_path, "deep/out").iterdir()
    written = {
        str(file.relative_to(output_dir)): file.read_text()
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert written == {
        "a": "0!",
        "~entry-1": "1!",
        "~entry-2": "2!",
        "d/e..": "3!",
        "~entry-4": "4!",
        "岚": "5!",
    }


def test_feather_load_matches_pyarrow(spark, data_dir):
    expected = []
    for key, table in iter_readable_objects(
        data_dir,
        ".feather",
        lambda content: feather.read_table(pa.BufferReader(content)),
    ):
        rows = zip(
            table.drop("taken").to_pylist(), table["taken"].cast("int64").to_pylist()
        )
        for row_no, (row, nanos) in enumerate(rows):
            row["u64"] = row.get("u64") if (row.get("u64") or 0) < 2**63 else None
            taken_at = (
                None
                if nanos is None
                else datetime(1970, 1, 1) + timedelta(microseconds=nanos // 1000)
            )
            expected.append(
                (
                    key,
                    row_no,
                    *map(row.get, list(buckets.PROBE_SCHEMA)[:-1]),
                    nanos,
                    taken_at,
                )
            )
    assert_same_rows(buckets.feather_load(spark, data_dir), expected)


def test_load_objects_projects_columns_and_reports_unreadable_objects(spark):
    sink = pa.BufferOutputStream()
    feather.write_feather(pa.table({"a": [1, 2], "b": [3, 4]}), sink, chunksize=1)
    content = sink.getvalue().to_pybytes()
    objects_df = make_objects_df(
        spark,
        {"ok.feather": content, "cut.feather": content[:-1], "lost.feather": None},
    )
    result = columnar_objects.load_objects(
        objects_df, {"a": "LONG", "b": "LONG", "c": "DATE"}, columns=["c", "b"]
    )
    assert to_sorted_tuples(result.rows()) == [
        ("ok.feather", 0, None, 3),
        ("ok.feather", 1, None, 4),
    ]
    assert to_sorted_tuples(result.failures().select("object_key")) == [
        ("cut.feather",),
        ("lost.feather",),
    ]


def read_parquet_files(data_dir):
    return iter_readable_objects(
        data_dir, ".parquet", lambda content: pq.ParquetFile(pa.BufferReader(content))
    )


def test_indexed_frame_load_matches_pandas_index(spark, data_dir):
    expected = []
    for key, file in read_parquet_files(data_dir):
        index = (
            file.read().to_pandas(integer_object_nulls=True).index.to_frame(index=False)
        )
        index_names = [
            name if isinstance(name, str) else "index" for name in index.columns
        ]
        for row_no, (labels, row) in enumerate(
            zip(index.values.tolist(), file.read().to_pylist())
        ):
            index_values = [None if pd.isna(label) else str(label) for label in labels]
            expected.append(
                (
                    key,
                    row_no,
                    index_names,
                    index_values,
                    row.get("level"),
                    row.get("units"),
                )
            )
    assert_same_rows(buckets.indexed_frame_load(spark, data_dir), expected)


def test_frame_without_index_metadata_has_empty_index_arrays(spark):
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table({"level": [1.5]}), sink)
    objects_df = make_objects_df(spark, {"a.parquet": sink.getvalue().to_pybytes()})
    frames = columnar_objects.load_frames(objects_df, {"units": "LONG"})
    assert to_sorted_tuples(frames.rows()) == [("a.parquet", 0, [], [], None)]


def test_row_group_statistics(spark, data_dir):
    expected = []
    for key, file in read_parquet_files(data_dir):
        all_levels = file.read()["level"].drop_null().to_pylist()
        first_row = 0
        for group_no in range(file.num_row_groups):
            group = file.read_row_group(group_no)["level"]
            levels = group.drop_null().to_pylist()
            statistics = (
                (min(levels), max(levels), sum(levels)) if levels else (None,) * 3
            )
            expected.append(
                (
                    key,
                    group_no,
                    first_row,
                    len(group),
                    *statistics,
                    sum(all_levels) if all_levels else None,
                )
            )
            first_row += len(group)
    assert_same_rows(buckets.rowgroup_map_reduce(spark, data_dir), expected)


def test_map_reduce_over_row_group_range(spark):
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table({"n": range(10)}), sink, row_group_size=3)
    result_df = columnar_objects.map_reduce_pieces(
        make_objects_df(spark, {"a.parquet": sink.getvalue().to_pybytes()}),
        {"n": "LONG"},
        lambda group: {"last": group["n"][-1].as_py()},
        {"last": "LONG"},
        {"last": F.max},
        first_group=1,
        group_count=2,
    )
    assert to_sorted_tuples(result_df) == [
        ("a.parquet", 1, 3, 3, 5, 8),
        ("a.parquet", 2, 6, 3, 8, 8),
    ]


def test_schema_catalog(spark, data_dir):
    tables = {key: file.read() for key, file in read_parquet_files(data_dir)}
    tables |= iter_readable_objects(
        data_dir,
        ".feather",
        lambda content: feather.read_table(pa.BufferReader(content)),
    )
    column_types = buckets.PROBE_SCHEMA | {"site": "STRING", "level": "DOUBLE"}
    expected = [
        (key, column_no, name, column_types.get(name, "LONG"), *table.shape)
        for key, table in tables.items()
        for column_no, name in enumerate(table.column_names)
    ]
    assert_same_rows(buckets.dataset_schema_catalog(spark, data_dir), expected)


def test_invalid_json_documents_are_quarantined(spark, tmp_path):
    lines = [
        json.dumps({"n": 1}).encode(),
        b"",
        b"[1]",
        b'{"n":"\xff"}',
        json.dumps({"n": 2}).encode() + b"\r",
    ]
    table = Table(spark, f"{tmp_path}/table")
    quarantine = Table(spark, f"{tmp_path}/aside")
    objects_df = make_objects_df(spark, {"docs/c/a": b"\n".join(lines)})
    documents.load_collection(
        objects_df, "c", {"n": "INT"}, table, quarantine, where=F.col("n") > 1
    )
    assert to_sorted_tuples(table.read()) == [("docs/c/a", 4, 2)]
    assert to_sorted_tuples(quarantine.read()) == [
        ("docs/c/a", 2, lines[2]),
        ("docs/c/a", 3, lines[3]),
    ]


def test_local_directory_listing_applies_prefix_and_byte_range(spark, tmp_path):
    for name in ("a b/岚 1%", "a b/c/d", "z"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"012345")
    listing_df = list_objects(
        read_objects(spark, str(tmp_path)), prefix="a b/", offset=4, length=9
    )
    expected = [("a b/c/d", 1, b"45"), ("a b/岚 1%", 2, b"45")]
    assert (
        to_sorted_tuples(listing_df.select("object_key", "list_index", "range_bytes"))
        == expected
    )


def test_read_objects_includes_empty_and_hidden_files(spark, tmp_path):
    contents = {
        "a.csv": b"1",
        "empty.gz": b"",
        "_x.csv": b"2",
        ".y.csv": b"3",
        "_hidden/z": b"4",
        "vanishes": b"5",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    objects_df = read_objects(spark, str(tmp_path)).drop("modified_at")
    (tmp_path / "vanishes").unlink()
    assert dict(to_sorted_tuples(objects_df)) == contents | {"vanishes": None}


def test_large_folder_is_split_into_size_limited_archives(spark):
    rng = random.Random(1)
    contents = {
        f"big/{i}": rng.randbytes(rng.choice([0, 700, 12_000, 30_000]))
        for i in range(100)
    }
    contents |= {"big/deeper/名 字": b"x", "top": b"", "huge": rng.randbytes(90_000)}
    archives = dict(
        to_sorted_tuples(
            zip_folders(
                make_objects_df(spark, contents | {"big/lost": None}),
                archive_bytes=50_000,
            )
        )
    )
    assert {"part-0.zip", "big/deeper/part-0.zip", "big/part-3.zip"} < set(archives)
    assert [key for key, content in archives.items() if len(content) > 50_000] == [
        "large-0.zip"
    ]
    assert_same_rows(
        [entry for content in archives.values() for entry in unzipped(content)],
        list(contents.items()),
    )


def test_large_object_is_compressed_as_ordered_gzip_members(spark):
    contents = {
        str(size): random.Random(size).randbytes(size)
        for size in (0, 100, 101, 200, 1234)
    }
    compressed = dict(
        to_sorted_tuples(
            gzip_objects(
                make_objects_df(spark, contents | {"lost": None}), member_bytes=100
            )
        )
    )
    assert {
        key.removesuffix(".gz"): gzip.decompress(content)
        for key, content in compressed.items()
    } == contents
    members = [
        gzip.compress(contents["1234"][start : start + 100], 6, mtime=0)
        for start in range(0, 1234, 100)
    ]
    assert compressed["1234.gz"] == b"".join(members)


def test_gzip_compression_levels_and_corrupt_files(spark):
    objects_df = make_objects_df(spark, {"a": b"tick " * 999})
    [(key, stored)], [(_, compressed)] = (
        to_sorted_tuples(gzip_objects(objects_df, level)) for level in (0, 9)
    )
    assert key == "a.gz" and len(compressed) < 100 < len(stored)
    result = gunzip_objects(
        make_objects_df(
            spark, {"a.gz": compressed, "cut.gz": compressed[:-2], "empty.gz": b""}
        )
    )
    assert_same_rows(result.rows(), objects_df)
    assert to_sorted_tuples(result.failures().select("object_key")) == [
        ("cut.gz",),
        ("empty.gz",),
    ]
    with pytest.raises(ValueError, match="level"):
        gzip_objects(objects_df, 10)


@pytest.mark.parametrize("as_table", [False, True])
def test_loads_only_requested_keys_and_reports_missing_keys(spark, tmp_path, as_table):
    table = Table(spark, f"{tmp_path}/table")
    report = Table(spark, f"{tmp_path}/report")
    keys = ["a", "gone", "gone"]
    keys = spark.createDataFrame(zip(keys), "key string") if as_table else keys
    objects_df = make_objects_df(spark, {"a": b"1\n", "b": b"2\n"})
    text_objects.load_text_objects(
        objects_df, text_objects.TextFormat({"n": "INT"}), table, report, keys=keys
    )
    assert to_sorted_tuples(table.read().select("object_key", "n")) == [("a", 1)]
    assert to_sorted_tuples(report.read().drop("error_info")) == [
        ("a", 0, 1),
        ("gone", 3, 0),
    ]


@pytest.mark.parametrize(
    "password, opens", [("open sesame", True), ("wrong", False), (None, False)]
)
def test_encrypted_archive_requires_correct_password(spark, tmp_path, password, opens):
    # The archive contains only a.csv. Both the archive and its password are synthetic test data.
    encrypted_zip = base64.b64decode(
        "UEsDBBQAAQAAAAAAIQDUT6iPGQAAAA0AAAAFAAAAYS5jc3aI+V4H/BDgcpPerSr0MCNgLtBLbtKNEB++UEsBAhQAFAABAAAAAAAh"
        "ANRPqI8ZAAAADQAAAAUAAAAAAAAAAAAAAAAAAAAAAGEuY3N2UEsFBgAAAAABAAEAMwAAADwAAAAAAA=="
    )
    result = extract_archives(
        make_objects_df(spark, {"locked.zip": encrypted_zip}),
        str(tmp_path),
        password=password,
    )
    assert result.rows().count() == opens
    assert [file.read_bytes() for file in tmp_path.rglob("a.csv")] == [
        b"symbol,price\n"
    ] * opens
