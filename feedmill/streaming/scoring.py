"""Score a stream of feature rows with a saved model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from feedmill.streaming.job import StreamJob


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the model's output columns added. Input missing the required features is rejected."""


class ModelScorer(StreamJob):
    """Append each row's ``keep`` columns and the model's outputs to ``predictions``."""

    rereads_batch = False

    def __init__(
        self, stream: DataFrame, folder: str, model: Model, keep: Sequence[str]
    ):
        scored = model.predict(stream)
        super().__init__(
            scored.select(
                *keep, *[name for name in scored.columns if name not in stream.columns]
            ),
            folder,
        )
        self.predictions = self.batch_table("predictions", self.stream.schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.predictions.append_batch(batch, batch_id)
