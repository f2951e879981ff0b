"""Tests for physical plans: predicate pushdown, column pruning, shuffle counts and forbidden operators."""

import re

import pytest

from feedmill.jobs.catalog import discover_jobs

FORBIDDEN_PLAN_PATTERNS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
]


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(job):
        discover_jobs()[job](spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("temporal_text_parse", 0),
        ("price_minmax", 1),
        ("feed_distinct_counts", 1),
        ("model_score", 1),
        ("nested_flatten_arrays", 1),
        ("order_flags_decode", 1),
        ("order_history", 1),
        ("order_status", 1),
        ("tags_wide", 1),
        ("topic_filter_match", 1),
        ("feed_latency_quantiles", 2),
        ("matched_filter_stack", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_forbidden_operators(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not [operator for operator in FORBIDDEN_PLAN_PATTERNS if operator in plan]


@pytest.mark.parametrize(
    ("job", "pushed_filter", "unread_column"),
    [
        ("order_flags_decode", "EqualTo(op,0)", "received_at"),
        ("nested_flatten_arrays", "EqualTo(topic,market/bond/depth)", "payload_bin"),
        ("cell_row_lookup", "StringStartsWith(topic,plant/)", "payload"),
        ("document_aggregate", "StringStartsWith(object_key,docs/)", "modified_at"),
        ("book_depth_close", "GreaterThan(quantity,0)", "threshold_price"),
    ],
)
def test_scan_pushes_down_filters_and_prunes_columns(
    plan_of, job, pushed_filter, unread_column
):
    plan = plan_of(job)
    assert pushed_filter in plan and unread_column not in "".join(
        re.findall("ReadSchema: .*", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        "fft_spectrum",
        "fft_band_filter",
        "wavelet_decompose",
        "seismic_archive_spectrum",
    ],
)
def test_arrow_udf_is_evaluated_once(plan_of, job):
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan_of(job), re.MULTILINE)) == 1


def test_split_groups_are_counted_with_bitmaps_without_reshuffling_rows(
    plan_of, tiny_blocks
):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", plan_of("daily_index"), re.MULTILINE
    )
    assert (
        len(exchanges) > 1
        and sum("received_at" in exchange for exchange in exchanges) == 1
    )
