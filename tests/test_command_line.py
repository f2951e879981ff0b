"""Tests for listing and running jobs from the command line."""

from feedmill.__main__ import main
from feedmill.jobs.catalog import discover_jobs
from feedmill.jobs.sql import load_statement
from feedmill.session import RECOMMENDED_SETTINGS, session_settings
from tests.support import assert_same_rows, run_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_run_writes_job_output(spark, small_data_dir, tmp_path):
    time_zone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {time_zone_key: RECOMMENDED_SETTINGS[time_zone_key]}):
        main(["run", "price_minmax", small_data_dir, "--output", f"{tmp_path}/result"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(load_statement("price_minmax"), small_data_dir),
    )
