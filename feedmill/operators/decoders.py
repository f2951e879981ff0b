"""Decoders turn message payloads into typed rows, on tables and streams alike.

A message either fails as a whole, with a reason, or gives its rows. A field that is missing or
ill-typed is no failure: it is null and leaves the others intact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.functions.json_values import Shape
from feedmill.functions.text_forms import non_empty_pieces, parse_text, split_at
from feedmill.functions.types import Schema, let, struct_type
from feedmill.operators.flatten import Flattening, Path, is_ignored
from feedmill.operators.topics import topic_matches

_PARSED = "_parsed"


class Decoder(ABC):
    """How one payload format is parsed, when that fails, and which rows it gives."""

    payload_column = "payload"
    reads_json = False

    @abstractmethod
    def parse(self, payload: Column) -> Column:
        """The payload in a form that is cheap to check and to unfold."""

    @abstractmethod
    def problem(self, parsed: Column) -> Column:
        """Why a non-null payload cannot be used, or null if it can."""

    @abstractmethod
    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        """The rows of usable messages."""

    def input_columns(self) -> list[str]:
        """The columns of a message that the decoder reads."""
        return [self.payload_column]

    def check(self, messages: DataFrame) -> DataFrame:
        """The messages, parsed once, with the ``reason`` for which each fails or null."""
        if self.payload_column not in messages.columns:
            raise ValueError(f"messages need a column {self.payload_column}")
        if self.reads_json:
            json_values.check_key_rule(messages.sparkSession)
        parsed = messages.withColumn(_PARSED, self.parse(F.col(self.payload_column)))
        return parsed.withColumn("reason", self._reason(F.col(_PARSED)))

    def rows(self, checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The rows of the checked messages that passed, led by their ``keep`` columns."""
        # A filter would be pushed below the parse and so repeat it; a generator is not.
        usable = F.explode(F.when(F.col("reason").isNull(), F.array(_PARSED))).alias(
            _PARSED
        )
        return self.unfold(checked.select(*keep, usable), F.col(_PARSED), keep)

    def failures(self, checked: DataFrame) -> DataFrame:
        """The checked messages that failed."""
        return checked.filter(F.col("reason").isNotNull()).drop(_PARSED)

    def decode(self, messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return self.rows(self.check(messages), keep)

    def reason(self) -> Column:
        """Why a message fails, for callers that do not want its rows."""
        return let(self.parse(F.col(self.payload_column)), self._reason)

    def _reason(self, parsed: Column) -> Column:
        return F.when(F.col(self.payload_column).isNull(), "null_payload").otherwise(
            self.problem(parsed)
        )


class CsvDecoder(Decoder):
    """Unquoted rows of delimited fields. A row with another number of fields fails the message."""

    def __init__(self, schema: Schema, delimiter: str = ",", row_delimiter: str = ";"):
        if not delimiter or not row_delimiter or delimiter == row_delimiter:
            raise ValueError("field and row delimiters must be non-empty and differ")
        self.schema = dict(schema)
        self.delimiter = delimiter
        self.row_delimiter = row_delimiter
        struct_type(self.schema)

    def parse(self, payload: Column) -> Column:
        return F.transform(
            non_empty_pieces(payload, self.row_delimiter),
            lambda row: split_at(row, self.delimiter),
        )

    def problem(self, parsed: Column) -> Column:
        return F.when(
            F.exists(parsed, lambda fields: F.size(fields) != len(self.schema)),
            "field_count",
        )

    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        rows = messages.select(*keep, F.posexplode(parsed).alias("row_no", "_fields"))
        return rows.select(
            *keep, "row_no", *typed_fields(F.col("_fields"), self.schema)
        )


class JsonDecoder(Decoder):
    """One JSON object, or an array of them, read by a flat schema of keys and types."""

    reads_json = True

    def __init__(self, schema: Schema, column_names: Mapping[str, str] | None = None):
        self.schema = dict(schema)
        self.column_names = dict(column_names or {})
        struct_type(self.schema)

    def parse(self, payload: Column) -> Column:
        return json_values.parse_document(payload)

    def problem(self, parsed: Column) -> Column:
        all_objects = F.forall(self._objects(parsed), json_values.is_object)
        return F.when(parsed.isNull(), "not_json").when(~all_objects, "wrong_shape")

    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        rows = messages.select(
            *keep, F.posexplode(self._objects(parsed)).alias("row_no", "_object")
        )
        values = [
            json_values.typed(json_values.member(F.col("_object"), key), kind).alias(
                self.column_names.get(key, key)
            )
            for key, kind in self.schema.items()
        ]
        return rows.select(*keep, "row_no", *values)

    @staticmethod
    def _objects(parsed: Column) -> Column:
        return F.coalesce(json_values.elements(parsed), F.array(parsed))


class NestedJsonDecoder(Decoder):
    """One JSON object of a nested shape, made flat by the rules of :class:`Flattening`."""

    reads_json = True

    def __init__(
        self,
        shape: Mapping[str, Shape],
        ignored: Collection[str] = (),
        as_arrays: bool = False,
        positions: Mapping[str, str] | None = None,
    ):
        self.shape = _without(shape, (), ignored)
        self.flattening = Flattening(
            json_values.shape_type(self.shape), as_arrays=as_arrays, positions=positions
        )

    def parse(self, payload: Column) -> Column:
        return json_values.parse_document(payload)

    def problem(self, parsed: Column) -> Column:
        return F.when(parsed.isNull(), "not_json").when(
            ~json_values.is_object(parsed), "wrong_shape"
        )

    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        nested = messages.select(
            *keep, json_values.typed(parsed, self.shape).alias("_message")
        )
        return self.flattening.apply(nested, F.col("_message"), keep)


def typed_fields(
    fields: Column, schema: Schema, array_delimiter: str = "|"
) -> list[Column]:
    """The columns of an array of text fields. An empty field is null whatever its type."""
    return [
        F.when(
            fields[index] != "",
            parse_text(fields[index], kind, array_delimiter=array_delimiter),
        ).alias(name)
        for index, (name, kind) in enumerate(dict(schema).items())
    ]


def with_reason(messages: DataFrame, decoders: Mapping[str, Decoder]) -> DataFrame:
    """Add the ``reason`` for which each message fails under the first topic filter that it matches."""
    if any(decoder.reads_json for decoder in decoders.values()):
        json_values.check_key_rule(messages.sparkSession)
    reason = F.lit(None).cast("string")
    for topic_filter, decoder in reversed(decoders.items()):
        reason = F.when(
            topic_matches(F.col("topic"), topic_filter), decoder.reason()
        ).otherwise(reason)
    return messages.withColumn("reason", reason)


def _without(shape: Shape, path: Path, ignored: Collection[str]) -> Shape:
    if isinstance(shape, Mapping):
        kept = [key for key in shape if not is_ignored((*path, key), ignored)]
        return {key: _without(shape[key], (*path, key), ignored) for key in kept}
    return [_without(shape[0], path, ignored)] if isinstance(shape, list) else shape
