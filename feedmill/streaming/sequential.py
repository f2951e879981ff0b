"""Apply a user-defined, order-dependent function to a live feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedmill.operators.ticks import LINE_KEYS, TICK_KEYS
from feedmill.plans.pruning import prune_by_bounds
from feedmill.plans.sequential import STATE, SequentialFunction, apply_sequential
from feedmill.plans.storage import materialize
from feedmill.streaming.numbered import DeduplicatingStreamJob


class SequentialRunner(DeduplicatingStreamJob):
    """Apply a stateful function to each series and upsert every tick with its ``output`` into ``results``.

    A series is the ticks with the same ``keys``, sorted by the non-null ``order`` columns. After each batch its state
    is stored as a *savepoint*; about two are retained per doubling of age. In-order ticks resume from the latest
    savepoint. A late tick rolls its series back to the latest savepoint before it, and results from that point on
    are recomputed. Large series are split across tasks as described in :func:`apply_sequential`.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: str,
        function: SequentialFunction,
        input_cols: Sequence[str],
        output: StructField,
        *,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        if not keys or not order:
            raise ValueError(
                "a sequential function over a stream needs keys and an order"
            )
        super().__init__(ticks, folder, LINE_KEYS)
        self._keys = list(keys)
        self._order = list(order)
        self._call = (function, input_cols, output)
        series_type, position_type = (
            f"struct<{ticks.select(*cols).schema.toNullable().toDDL()}>"
            for cols in (keys, order)
        )
        savepoints_type = (
            f"array<struct<number: bigint, position: {position_type}, state: binary>>"
        )
        self.results = self.keyed_table(
            "results", StructType([*ticks.schema, output]), TICK_KEYS, indexed=False
        )
        self._series = self.keyed_table(
            "series",
            f"_series {series_type}, savepoints {savepoints_type}",
            ["_series"],
        )
        self._ticks = self.history(
            "ticks", ticks.schema, sort_by=order, partition_by=["trade_date"]
        )

    def process_fresh(self, batch: DataFrame, batch_id: int) -> None:
        self._ticks.append_batch(batch, batch_id)
        ticks = self._ticks.recent.read_batch(batch_id)
        resume_points = self._starts(batch, batch_id)
        if not resume_points.filter("is_late").isEmpty():
            ticks = ticks.unionByName(
                materialize(
                    self._to_correct(resume_points.filter("is_late"), batch_id),
                    "corrections",
                )
            )
        initial_states = resume_points.filter(F.col("start").isNotNull()).select(
            "_series.*", F.col("start.state").alias(STATE)
        )
        results = materialize(
            apply_sequential(
                ticks, self._keys, self._order, *self._call, states=initial_states
            ),
            "results",
        )
        self.results.upsert(results.drop(STATE), batch_id)

        last_state = F.max(
            F.struct(self._position(), F.col(STATE).alias("state"))
        ).alias("last")
        final_states = (
            results.filter(F.col(STATE).isNotNull())
            .groupBy(self._series_key())
            .agg(last_state)
            .join(resume_points, "_series")
        )
        next_number = F.coalesce("start.number", F.lit(0)) + 1
        new_savepoint = F.struct(
            next_number.alias("number"), "last.position", "last.state"
        )
        retained = F.filter(
            "valid",
            lambda sp: next_number - sp.number <= 2 * sp.number.bitwiseAND(-sp.number),
        )
        self._series.upsert(
            final_states.select(
                "_series", F.array_append(retained, new_savepoint).alias("savepoints")
            ),
            batch_id,
        )

    def _starts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``valid`` savepoints, the ``start`` savepoint and ``is_late`` for each series in the batch."""
        min_positions = materialize(
            batch.groupBy(self._series_key()).agg(
                F.min(self._position()).alias("first")
            ),
            "series",
        )
        with_savepoints = min_positions.join(
            self._series.lookup(min_positions, before=batch_id), "_series", "left"
        )
        valid = F.filter(
            F.coalesce("savepoints", F.array()), lambda sp: sp.position < F.col("first")
        )
        is_late = F.size(valid) < F.array_size("savepoints")
        start = F.try_element_at(valid, F.lit(-1))
        resume_points = with_savepoints.select(
            "_series",
            valid.alias("valid"),
            start.alias("start"),
            is_late.alias("is_late"),
        )
        return materialize(resume_points, "series-starts")

    def _to_correct(self, late_series: DataFrame, batch_id: int) -> DataFrame:
        """Return the historical ticks to recompute: those after each late series' starting savepoint."""
        lower_bound = late_series.agg(
            F.min(F.struct(F.col("start.position")[self._order[0]]))
        ).first()[0][0]
        partition_cols = [name for name in self._keys if name == "trade_date"]
        history = prune_by_bounds(
            self._ticks.read(before=batch_id),
            late_series.select("_series.*"),
            partition_cols,
        )
        if lower_bound is not None:
            history = history.filter(F.col(self._order[0]) >= lower_bound)
        joined = history.withColumn("_series", self._series_key()).join(
            late_series, "_series"
        )
        is_after_savepoint = F.col("start").isNull() | (
            F.struct(*self._order) > F.col("start.position")
        )
        return joined.filter(is_after_savepoint).select(*history.columns)

    def _series_key(self) -> Column:
        return F.struct(*self._keys).alias("_series")

    def _position(self) -> Column:
        return F.struct(*self._order).alias("position")
