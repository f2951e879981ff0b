"""Assemble timestamped samples (``sid``, ``ts``, ``amplitude``) into gap-free runs and full traces.

A *run* is a maximal sequence of a sensor's samples spaced exactly one step apart. Samples are split into
pieces within time blocks, in parallel. Pieces are then linked across blocks by a window over one summary
row per block, so a sensor's samples never have to be collected in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.temporal import from_micros, micros_to_interval, integer_divide
from feedmill.plans.blocks import block_bits
from feedmill.plans.storage import materialize
from feedmill.signals.pieces import split_into_pieces
from feedmill.signals.series import Series


@dataclass(frozen=True)
class Waveforms:
    samples: DataFrame
    rate_hz: float = 100.0

    def __post_init__(self) -> None:
        if self.rate_hz <= 0 or abs(self.step * self.rate_hz - 1e6) > 1e-6:
            raise ValueError(
                "the sample rate must give a whole number of microseconds per sample"
            )

    @property
    def step(self) -> int:
        """The sampling interval in microseconds."""
        return round(1e6 / self.rate_hz)

    @property
    def block_span_bits(self) -> int:
        """Log2 of the duration of a time block in microseconds."""
        return max(block_bits(self.samples) - 2, 1) + self.step.bit_length() - 1

    def is_usable(self) -> Column:
        return F.col("ts").isNotNull() & F.col("amplitude").isNotNull()

    def pieces(self, span_bits: int) -> DataFrame:
        """Split the usable samples into pieces with :func:`split_into_pieces`."""
        return split_into_pieces(
            self.samples.filter(self.is_usable()), self.step, span_bits
        )

    def runs(self) -> Series:
        """Return one series per ``sid`` and ``run_start``."""
        segments = self._linked_pieces.select(
            "sid",
            from_micros(F.col("run_start")).alias("run_start"),
            (
                integer_divide(F.col("run_end") - F.col("run_start"), self.step) + 1
            ).alias("length"),
            integer_divide(F.col("start") - F.col("run_start"), self.step).alias(
                "offset"
            ),
            "values",
        )
        return Series(segments, ["sid", "run_start"])

    def traces(self) -> Series:
        """Return one series per ``sid`` with all of its amplitudes in time order, ignoring gaps."""
        offset = (F.col("samples_before_block") + F.col("place_in_block")).alias(
            "offset"
        )
        length = F.col("trace_length").alias("length")
        return Series(
            self._linked_pieces.select("sid", length, offset, "values"), ["sid"]
        )

    def time_of(self, position: Column) -> Column:
        """Convert a position in a series from :meth:`runs` to a timestamp."""
        return F.col("run_start") + micros_to_interval(position * self.step)

    def run_summary(self) -> DataFrame:
        """Return one row per run with its start and end times, sample count, amplitude range and preceding gap."""
        runs = self._linked_pieces.groupBy("sid", "run_start", "run_end").agg(
            F.sum("size").alias("sample_count"),
            F.min(F.array_min("values")).alias("min_amplitude"),
            F.max(F.array_max("values")).alias("max_amplitude"),
            F.max(F.when(F.col("start") == F.col("run_start"), F.col("gap"))).alias(
                "break_us"
            ),
        )
        return runs.withColumns(
            {name: from_micros(F.col(name)) for name in ("run_start", "run_end")}
        )

    @cached_property
    def _linked_pieces(self) -> DataFrame:
        pieces = materialize(self.pieces(self.block_span_bits), "waveform-pieces")
        start, end = F.col("start"), F.col("end")
        # Materialize the links so that their partitioning by sensor cannot propagate to downstream stages.
        links = materialize(self._link_blocks(pieces), "waveform-links")
        return pieces.join(links, ["sid", "block"]).withColumns(
            {
                "run_start": F.coalesce(
                    F.when(start == F.col("block_start"), F.col("earlier_start")), start
                ),
                "run_end": F.coalesce(
                    F.when(end == F.col("block_end"), F.col("later_end")), end
                ),
                "gap": F.coalesce("gap", "gap_before_block"),
            }
        )

    def _link_blocks(self, pieces: DataFrame) -> DataFrame:
        """For each block, find the start and end of runs that cross its boundaries and count the preceding samples."""
        blocks = pieces.groupBy("sid", "block").agg(
            F.min("start").alias("block_start"),
            F.max("end").alias("block_end"),
            F.min("end").alias("first_end"),
            F.max("start").alias("last_start"),
            F.sum("size").alias("samples"),
        )
        start = F.col("block_start")
        end = F.col("block_end")
        sensor_window = Window.partitionBy("sid")
        forward = sensor_window.orderBy("block")
        backward = sensor_window.orderBy(F.desc("block"))
        blocks = blocks.withColumns(
            {
                "gap_before_block": start - F.lag(end).over(forward),
                "gap_after": F.lead(start).over(forward) - end,
            }
        )
        adjoins_prev, adjoins_next = (
            F.col(gap).eqNullSafe(self.step)
            for gap in ("gap_before_block", "gap_after")
        )
        run_start = F.when(
            ~adjoins_prev | (F.col("last_start") > start), F.col("last_start")
        )
        run_end = F.when(~adjoins_next | (F.col("first_end") < end), F.col("first_end"))
        preceding, following = (
            window.rowsBetween(Window.unboundedPreceding, -1)
            for window in (forward, backward)
        )
        return blocks.select(
            *["sid", "block", "block_start", "block_end", "gap_before_block"],
            F.when(adjoins_prev, F.max(run_start).over(preceding)).alias(
                "earlier_start"
            ),
            F.when(adjoins_next, F.min(run_end).over(following)).alias("later_end"),
            F.coalesce(F.sum("samples").over(preceding), F.lit(0)).alias(
                "samples_before_block"
            ),
            F.sum("samples").over(sensor_window).alias("trace_length"),
        )
