"""Tests for miniSEED encoding and decoding against a non-vectorized reference decoder."""

import struct
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.jobs import seismic
from feedmill.jobs.sql import load_statement
from feedmill.signals.waveforms import Waveforms
from feedmill.sinks.partitioned import Table
from feedmill.sinks.seismic import pack_records, save_records
from feedmill.sources import seismic_format
from feedmill.sources.objects import read_objects
from feedmill.sources.seismic import decode_records, timed_samples
from feedmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_objects_df,
    run_sql,
    read_stored_objects,
    to_sorted_tuples,
)


def decode_steim(data, count):
    words = struct.unpack(f">{len(data) // 4}I", data)
    differences = []
    for index, word in enumerate(words):
        code = words[index - index % 16] >> 30 - index % 16 * 2 & 3
        layouts = {
            0: (0, 0),
            1: (4, 8),
            2: [None, (1, 30), (2, 15), (3, 10)][word >> 30],
        }
        num_fields, bits = (
            layouts[code] if code < 3 else [(5, 6), (6, 5), (7, 4)][word >> 30]
        )
        for field in reversed(range(num_fields)):
            value = word >> field * bits & (1 << bits) - 1
            differences.append(value - (value >> bits - 1 << bits))
    return list(
        accumulate(differences[1:count], initial=struct.unpack_from(">i", data, 4)[0])
    )[:count]


def reference_records(content):
    """Yield (offset, length, encoding, sid, start, rate, values) for each complete record."""
    offset = 0
    while len(content) - offset >= 64 and len(content) - offset >= (
        length := 1 << content[offset + 54]
    ):
        record = content[offset : offset + length]
        year, day, hour, minute, second, ticks, count, rate = struct.unpack_from(
            ">HHBBBxHHh", record, 20
        )
        micros = ticks * 100 + (record[61] if record[56:58] == b"\x03\xe9" else 0)
        start = datetime(year, 1, 1, hour, minute, second, micros) + timedelta(day - 1)
        sid = (
            b".".join([record[18:20], record[8:13], record[13:15], record[15:18]])
            .decode()
            .replace(" ", "")
        )
        fmt = {3: "i", 4: "f", 5: "d"}.get(record[52])
        values = (
            struct.unpack_from(f">{count}{fmt}", record, 64)
            if fmt
            else decode_steim(record[64:], count)
        )
        yield offset, length, record[52], sid, start, float(rate), values
        offset += length


def reference_samples(content):
    return [
        (
            record_no,
            sample_no,
            sid,
            start + timedelta(seconds=sample_no / rate),
            float(value),
        )
        for record_no, (*_, sid, start, rate, values) in enumerate(
            reference_records(content)
        )
        for sample_no, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def archive(data_dir):
    return [
        (key, content or b"")
        for key, content in read_stored_objects(data_dir, ".mseed")
    ]


def test_record_load_matches_reference_decoder(spark, data_dir, archive):
    expected = [
        (key, *sample)
        for key, content in archive
        for sample in reference_samples(content)
    ]
    assert_same_rows(
        seismic.seismic_record_load(spark, data_dir), expected, tolerance=0
    )


def test_record_info_matches_reference_decoder(spark, data_dir, archive):
    expected = [
        (
            key,
            record_no,
            *metadata,
            start,
            rate,
            len(values),
            start + timedelta(seconds=len(values) / rate),
        )
        for key, content in archive
        for record_no, (*metadata, start, rate, values) in enumerate(
            reference_records(content)
        )
    ]
    assert_same_rows(seismic.seismic_record_info(spark, data_dir), expected)


def test_archive_band_power_matches_numpy(spark, data_dir, archive):
    daily_stats = defaultdict(list)
    for *_, sid, start, rate, values in (
        record for _, content in archive for record in reference_records(content)
    ):
        if size := len(values):
            k = np.arange(1, size)
            band = np.digitize(rate * np.minimum(k, size - k) / size, [1, 5])
            daily_stats[sid, start.date()].append(
                [
                    size,
                    *np.bincount(band, np.abs(np.fft.fft(values)[1:]) ** 2 / size, 3),
                ]
            )
    totals = {
        key: np.sum(records, axis=0).tolist() for key, records in daily_stats.items()
    }
    expected = [
        (*key, len(daily_stats[key]), int(size), *[power / size for power in powers])
        for key, (size, *powers) in totals.items()
    ]
    assert_same_rows(seismic.seismic_archive_spectrum(spark, data_dir), expected)


def test_packed_runs_decode_to_original_samples(spark, data_dir):
    runs = to_sorted_tuples(seismic.seismic_record_pack(spark, data_dir))
    samples_sql = load_statement("shared/run_samples")
    totals_sql = f"SELECT sid, run_start, max(ts), count(*), sum(x)::BIGINT FROM ({samples_sql}) GROUP BY ALL"
    assert_same_rows([run[:-1] for run in runs], run_sql(totals_sql, data_dir))
    decoded = [sample[2:] for run in runs for sample in reference_samples(run[-1])]
    assert_same_rows(
        decoded,
        run_sql(f"SELECT sid, ts, x::DOUBLE FROM ({samples_sql})", data_dir),
        tolerance=0,
    )


def test_saved_records_round_trip_and_invalid_samples_are_reported(
    spark, hostile_dir, tmp_path, tiny_blocks
):
    report = Table(spark, f"{tmp_path}/report")
    waveforms = Waveforms(read_table(spark, hostile_dir, "wave_samples"))
    save_records(waveforms, f"{tmp_path}/files", report, record_length=128)
    records_df = decode_records(read_objects(spark, f"{tmp_path}/files")).rows()
    loaded_df = timed_samples(records_df).select("sid", "ts", "amplitude")
    expected_sql = f"SELECT sid, ts, x::DOUBLE AS amplitude FROM ({load_statement('shared/run_samples')}) WHERE sid <> 'odd'"
    assert_same_rows(loaded_df, run_sql(expected_sql, hostile_dir))
    errors_df = report.read().select("sid", "problem").distinct()
    assert_same_rows(
        errors_df,
        [("N.A..HHZ", "null_sample"), ("dead", "null_sample"), ("odd", "bad_sid")],
    )


@pytest.mark.parametrize("bits", [0, 3, 4, 5, 7, 9, 14, 28, 31])
def test_integers_round_trip_across_bit_widths(bits):
    values = (
        np.random.default_rng(bits).integers(-(2**bits), 2**bits, 999).astype(np.int32)
    )
    content = seismic_format.write_records("N.STA.00.HHZ", -1, 10_000, values, 256)
    assert [sample[-1] for sample in reference_samples(content)] == values.tolist()
    records = list(seismic_format.read_records(content))
    assert {record.encoding for record in records} == {
        3 if bits == 31 else 11
    } and records[0].start_micros == -1
    assert (
        np.concatenate(list(seismic_format.read_samples(records))).tolist()
        == values.tolist()
    )


def test_decoding_stops_at_first_corrupt_record(spark):
    content = seismic_format.write_records(
        "N.S..Z", 0, 4_000_000, np.float32([0.5] * 40), 128
    )
    # Synthetic corruption: "a" has an unknown encoding in its second record, and "b" is truncated.
    decoded = decode_records(
        make_objects_df(
            spark, {"a": content[:180] + b"\x63" + content[181:], "b": content[:-1]}
        )
    )
    assert to_sorted_tuples(decoded.rows().select("object_key", "sample_rate")) == [
        ("a", 0.25),
        ("b", 0.25),
        ("b", 0.25),
    ]
    assert decoded.failures().count() == 2


@pytest.mark.parametrize("record_length", [64, 500])
def test_pack_records_rejects_invalid_record_length(spark, record_length):
    with pytest.raises(ValueError, match="power of two"):
        pack_records(
            Waveforms(spark.range(1).withColumn("amplitude", F.lit(1))), record_length
        )
