import re
from pathlib import Path

GUIDE_PATH = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"


def test_corpus_guide_examples_run(spark, small_data_dir, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```", GUIDE_PATH.read_text(encoding="utf-8"), re.DOTALL
    )
    exec(
        "\n".join(examples),
        {"spark": spark, "data": small_data_dir, "work": str(tmp_path)},
    )
    assert spark.read.parquet(f"{tmp_path}/shards").count() > 0
