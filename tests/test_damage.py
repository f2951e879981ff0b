"""Tests that corrupt objects never fail a load, using sample files with injected single-bit flips."""

import os
import random
import signal
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmill.jobs import buckets, seismic
from feedmill.plans.isolation import ChildProcess
from feedmill.sources.objects import decode_objects
from tests.support import (
    assert_same_rows,
    make_objects_df,
    read_stored_objects,
    to_sorted_tuples,
)

NUM_FLIPS = 2000
JOBS = {
    ".feather": [buckets.feather_load, buckets.dataset_schema_catalog],
    ".parquet": [
        buckets.indexed_frame_load,
        buckets.dataset_schema_catalog,
        buckets.rowgroup_map_reduce,
    ],
    ".zip": [buckets.archive_extract, buckets.object_text_load],
    ".mseed": [seismic.seismic_record_load, seismic.seismic_record_info],
}


def store(folder, objects):
    folder.mkdir()
    keys, contents = zip(*objects)
    pq.write_table(
        pa.table({"object_key": keys, "content": contents}),
        folder / "bucket_objects.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("suffix", JOBS)
def test_valid_objects_load_alongside_corrupt_objects(
    spark, data_dir, tmp_path, suffix
):
    rng = random.Random(suffix)
    valid = [
        (key, content)
        for key, content in read_stored_objects(data_dir, suffix)
        if 0 < len(content or b"") < 8000
    ]
    corrupt = []
    for i in range(NUM_FLIPS):
        content = bytearray(rng.choice(valid)[1])
        content[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        corrupt.append((f"bars/flipped/{i}{suffix}", bytes(content)))
    valid_dir = store(tmp_path / "sound", valid)
    mixed_dir = store(tmp_path / "mixed", corrupt + valid)
    for job in JOBS[suffix]:
        loaded = job(spark, mixed_dir).toArrow()
        valid_rows = loaded.filter(
            [
                not key.startswith("bars/flipped/")
                for key in loaded["object_key"].to_numpy()
            ]
        )
        assert_same_rows(valid_rows, job(spark, valid_dir))
        assert 0 < valid_rows.num_rows < loaded.num_rows


def test_decoder_crash_fails_only_affected_object(spark):
    def decode(_key, content):
        if content == b"crash":
            os.kill(os.getpid(), signal.SIGSEGV)
        yield {"size": len(content)}

    objects_df = make_objects_df(
        spark, {str(i): b"crash" if i % 10 == 3 else b"ok" for i in range(40)}
    )
    outcomes_df = decode_objects(objects_df, decode, "size int", isolated=True).outcomes
    counts_df = (
        outcomes_df.selectExpr("error like '%crashed%' as crashed", "size")
        .groupBy("crashed", "size")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [(None, 2, 36), (True, None, 4)]


def test_child_process_propagates_exceptions_and_is_reused():
    with closing(ChildProcess(lambda divisor: os.getpid() // divisor)) as run_in_child:
        child_pid = run_in_child(1)
        with pytest.raises(RuntimeError, match="ZeroDivisionError"):
            run_in_child(0)
        assert run_in_child(1) == child_pid != os.getpid()
