"""Tests for network matched-filter stacking, using a brute-force reference and an injected synthetic event."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from feedmill.jobs.seismic import matched_filter_moveout, network_event_detect
from feedmill.signals.moveout import detect_events, stack_network
from feedmill.signals.waveforms import Waveforms
from feedmill.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

STEP = timedelta(milliseconds=10)
TRACE_SCHEMA = "template_id bigint, sid string, delay_ms int, weight double, waveform array<double>"


def brute_force(samples, traces):
    def is_valid_trace(delay, weight, waveform):
        numbers = [delay, weight, *(waveform or [])]
        return (
            len(numbers) >= 4
            and None not in numbers
            and all(map(math.isfinite, numbers))
            and weight > 0
        )

    series = defaultdict(dict)
    correlations = defaultdict(list)
    total_weights = defaultdict(float)
    for sid, ts, amplitude in sorted(row for row in samples if None not in row):
        series[sid][ts] = amplitude
    for template, sid, delay, weight, waveform in (
        trace for trace in traces if is_valid_trace(*trace[2:])
    ):
        total_weights[template] += weight
        times, values, size = (
            list(series[sid]),
            np.array(list(series[sid].values()), float),
            len(waveform),
        )
        is_contiguous, demeaned = np.diff(times) == STEP, np.array(waveform) - np.mean(
            waveform
        )
        for start in (
            start
            for start in range(len(times) - size + 1)
            if is_contiguous[start : start + size - 1].all()
        ):
            window = values[start : start + size] - values[start : start + size].mean()
            norm = (
                math.sqrt((window @ window) * (demeaned @ demeaned))
                if len(set(waveform)) > 1
                else 0
            )
            origin = times[start] - timedelta(milliseconds=delay)
            correlations[template, origin].append(
                norm and weight * window @ demeaned / norm
            )
    return [
        (*key, len(terms), float(sum(terms)) / total_weights[key[0]])
        for key, terms in correlations.items()
    ]


def brute_force_events(stacks, networks):
    squared_scores = defaultdict(list)
    for template, _, _, score in stacks:
        squared_scores[template].append(score**2)
    rms = {
        template: math.sqrt(np.mean(values))
        for template, values in squared_scores.items()
    }
    candidates = [
        (networks[t], ts, t, round(score / rms[t], 6), score, n)
        for t, ts, n, score in stacks
        if rms[t]
    ]
    detections = [event for event in candidates if event[3] >= 5]

    def find_local_peak(network, origin, *_):
        neighbours = [
            event
            for event in detections
            if event[0] == network and abs(event[1] - origin) <= 100 * STEP
        ]
        return min(neighbours, key=lambda event: (-event[3], event[1], event[2]))

    return [event for event in detections if find_local_peak(*event) is event]


def test_stack_network_handles_edge_case_traces_and_data_gaps(
    spark, hostile_dir, any_block_size
):
    wave = [math.sin(n) for n in range(20)]
    traces = [
        (1, "N.A..HHZ", 0, 2.0, wave),
        (1, "N.A..HHZ", -30, 1.0, wave[:3]),
        (1, "N.A..HHE", 15, 1.0, [1.0, 2.0]),
    ]
    traces += [
        (1, "absent", 0, 1.0, wave),
        (2, "odd", 70, 0.5, [0.1] * 7),
        (2, "odd", 80, 3.0, wave),
    ]
    traces += [
        (1, "odd", 0, weight, wave) for weight in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    traces += [
        (2, "odd", 0, 1.0, values)
        for values in (None, [], [1.0], [1.0, None], [1.0, math.nan])
    ]
    traces += [(3, "odd", None, 1.0, wave)]
    samples_df = read_table(spark, hostile_dir, "wave_samples")
    stacks_df = stack_network(
        Waveforms(samples_df), spark.createDataFrame(traces, TRACE_SCHEMA)
    )
    assert_same_rows(stacks_df, brute_force(to_sorted_tuples(samples_df), traces))


def test_injected_event_is_detected_at_origin_time(spark):
    rng = np.random.default_rng(1)
    start = datetime(2024, 3, 4)
    samples, traces = [], []
    for channel in range(12):
        template, signal, delay = (
            rng.normal(size=64),
            rng.normal(size=1500),
            37 * channel - 90,
        )
        signal[700 + delay : 764 + delay] += template / 2
        samples += [
            (f"s{channel}", start + n * STEP, 5_000_000 + round(100 * value))
            for n, value in enumerate(signal)
        ]
        traces.append((9, f"s{channel}", 10 * delay, 1.0, (1e200 * template).tolist()))
    waveforms = Waveforms(
        spark.createDataFrame(samples, "sid string, ts timestamp_ntz, amplitude int")
    )
    peak = (
        stack_network(waveforms, spark.createDataFrame(traces, TRACE_SCHEMA))
        .orderBy("score", ascending=False)
        .first()
    )
    assert peak == (9, start + 700 * STEP, 12, pytest.approx(math.sqrt(1 / 5), abs=0.1))


def test_detect_events_prefers_higher_snr_template_within_network(spark):
    start = datetime(2024, 3, 4)
    levels = {1: (0.01, 0.4), 2: (0.1, 0.9), 3: (0.1, 0.9), 4: (0.0, 0.0)}
    rows = [
        (t, start + n * STEP, 2, scores[n == 50 + t])
        for t, scores in levels.items()
        for n in range(200)
    ]
    stacks_df = spark.createDataFrame(
        rows,
        "template_id long, origin_ts timestamp_ntz, trace_count long, score double",
    )
    networks_df = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "B"), (4, "C")], "template_id long, network string"
    )
    events_df = detect_events(stacks_df, networks_df, 5.0, 100_000).drop("significance")
    assert_same_rows(
        events_df,
        [("A", start + 51 * STEP, 1, 0.4, 2), ("B", start + 53 * STEP, 3, 0.9, 2)],
    )


def test_moveout_and_detection_jobs_match_brute_force(spark, small_data_dir):
    samples = to_sorted_tuples(run_sql("FROM network_samples", small_data_dir))
    traces = to_sorted_tuples(
        run_sql("SELECT * EXCLUDE (trace_id) FROM template_traces", small_data_dir)
    )
    stacks = brute_force(samples, traces)
    assert_same_rows(matched_filter_moveout(spark, small_data_dir), stacks, 1e-7)
    events = brute_force_events(
        stacks, {template: sid.partition(".")[0] for template, sid, *_ in traces}
    )
    assert events
    assert_same_rows(network_event_detect(spark, small_data_dir), events, 1e-6)
