"""Tests that the README examples run and that every job is documented."""

import re
from pathlib import Path

from feedmill.jobs.catalog import discover_jobs

ROOT = Path(__file__).resolve().parents[1]


def test_readme_examples_run(spark, small_data_dir, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    assert examples
    exec(
        "\n".join(examples),
        {"spark": spark, "data": small_data_dir, "work": str(tmp_path)},
    )


def test_every_job_is_documented():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []
