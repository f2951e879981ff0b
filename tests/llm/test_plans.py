"""Check the physical plans of corpus operators for Python execution and shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedmill.llm.exact_dedup import drop_copies, find_copies
from feedmill.llm.language_id import (
    LanguageTagger,
    identify_languages,
    filter_by_language,
)
from feedmill.llm.quality_classifier import QualityModel, filter_by_quality_score
from feedmill.llm.quality_rules import evaluate_quality
from feedmill.llm.sharding import ShardTree, assign_shards
from feedmill.llm.url_filter import classify_urls
from feedmill.sources.tables import read_table

TAGGER = LanguageTagger(["en"], {}, None)


@pytest.fixture
def nodes_of(spark, small_data_dir, capsys, monkeypatch):
    """Return a function that lists the plan node names for an operator's result and its intermediate writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    def get_plan_nodes(operator):
        operator(read_table(spark, small_data_dir, "documents")).explain("formatted")
        return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plan_nodes


@pytest.mark.parametrize(
    "operator",
    [
        find_copies,
        drop_copies,
        lambda docs: evaluate_quality(docs, []),
        lambda docs: assign_shards(docs, ShardTree.uniform(4)),
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(nodes_of, operator):
    assert not [
        node
        for node in nodes_of(operator)
        if re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", node)
    ]


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: classify_urls(docs, [], url="source"),
        lambda docs: identify_languages(docs, TAGGER),
        lambda docs: filter_by_language(docs, TAGGER),
        lambda docs: filter_by_quality_score(docs, QualityModel()),
    ],
)
def test_models_are_applied_once_without_shuffle(nodes_of, operator):
    nodes = nodes_of(operator)
    assert nodes.count("ArrowEvalPython") == 1 and "Exchange" not in nodes
