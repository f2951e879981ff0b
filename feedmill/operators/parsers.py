"""Decode messages with a user-supplied Python function."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from feedmill.functions.types import Schema, struct_type
from feedmill.operators.decoders import Decoder

Parser = Callable[..., Iterable[tuple | Mapping]]

_ARGUMENTS = ["payload", "msg_key", "topic"]


class FunctionDecoder(Decoder):
    """Calls ``parser(payload)``, ``parser(payload, key)`` or ``parser(payload, key, topic)``, based on its signature.

    The parser returns zero or more tuples or dicts matching ``schema`` and is also called for null payloads. If it
    raises or returns rows that do not match the schema, only that message fails, with the error as its failure reason.
    """

    def __init__(self, parser: Parser, schema: Schema):
        self._arity = len(inspect.signature(parser).parameters)
        if not 1 <= self._arity <= len(_ARGUMENTS):
            raise TypeError(
                "a parser takes the payload, and optionally the key and then the topic"
            )
        self._parser = parser
        self._rows = ArrayType(struct_type(schema))

    def input_columns(self) -> list[str]:
        return _ARGUMENTS[: self._arity]

    def parse(self, payload: Column) -> Column:
        parser = self._parser
        result_schema = StructType().add("rows", self._rows).add("error", "string")
        arrow_type = to_arrow_type(result_schema)

        def try_parse(*args: str | None) -> pa.Array:
            try:
                return pa.array([(list(parser(*args)), None)], arrow_type)
            except Exception as error:
                return pa.array([(None, repr(error))], arrow_type)

        @F.arrow_udf(result_schema)
        def parse_batch(*columns: pa.Array) -> pa.Array:
            results = map(try_parse, *(values.to_pylist() for values in columns))
            return pa.concat_arrays([pa.array([], arrow_type), *results])

        return parse_batch(payload, *self.input_columns()[1:])

    def problem(self, parsed: Column) -> Column:
        return parsed["error"]

    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        return messages.select(*keep, F.inline(parsed["rows"]))

    def _reason(self, parsed: Column) -> Column:
        return self.problem(parsed)
