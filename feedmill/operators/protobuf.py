"""Decode protobuf payloads. Requires the ``protobuf`` package on the executors.

Message types are supplied as a descriptor set, the format written by ``protoc --descriptor_set_out`` and
used by Spark's built-in connector. The protobuf runtime deserializes payloads into a nested column;
flattening, enum name lookup and zero handling are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import accumulate, chain
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from feedmill.functions.codes import enum_name
from feedmill.functions.types import column, schema_table
from feedmill.operators.decoders import Decoder
from feedmill.operators.flatten import Flattening, Path, is_ignored

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message,
        message_factory,
        text_format,
    )
except ImportError:
    descriptor_pb2 = None

_MESSAGES_PER_BATCH = 256

# Spark type for each protobuf scalar type. Unsigned types are widened to avoid overflow.
_SCALAR_TYPES = {
    "TYPE_DOUBLE": DoubleType(),
    "TYPE_FLOAT": FloatType(),
    "TYPE_INT32": IntegerType(),
    "TYPE_SINT32": IntegerType(),
    "TYPE_SFIXED32": IntegerType(),
    "TYPE_UINT32": LongType(),
    "TYPE_FIXED32": LongType(),
    "TYPE_INT64": LongType(),
    "TYPE_SINT64": LongType(),
    "TYPE_SFIXED64": LongType(),
    "TYPE_UINT64": DecimalType(20, 0),
    "TYPE_FIXED64": DecimalType(20, 0),
    "TYPE_BOOL": BooleanType(),
    "TYPE_STRING": StringType(),
    "TYPE_BYTES": BinaryType(),
    "TYPE_ENUM": IntegerType(),
}


def parse_descriptor_set(text: str) -> bytes:
    """Convert a descriptor set from protobuf text format to binary, for use when ``protoc`` is unavailable."""
    _require_runtime()
    return text_format.Parse(
        text, descriptor_pb2.FileDescriptorSet()
    ).SerializeToString()


class ProtobufDecoder(Decoder):
    """Decodes one message type into flat rows. Rejects oneofs, maps, recursive types and duplicate leaf names.

    The wire format omits zeros and empty strings, so ``zero_as_null`` decodes both as null.
    """

    payload_column = "payload_bin"

    def __init__(
        self,
        descriptors: bytes,
        message_name: str,
        *,
        ignored: Collection[str] = (),
        as_arrays: bool = False,
        positions: Mapping[str, str] | None = None,
        zero_as_null: bool = True,
    ):
        self._descriptors = descriptors
        self._message_name = message_name
        self._zero_as_null = zero_as_null
        self._enums: dict[str, dict[int, str]] = {}
        self._nested = self._struct_of(
            get_message_class(descriptors, message_name).DESCRIPTOR, (), ignored, ()
        )
        self._flattening = Flattening(
            self._nested, as_arrays=as_arrays, positions=positions
        )
        self._positions = set((positions or {}).values())

    def flat_schema(self, spark: SparkSession) -> DataFrame:
        """Return the decoded schema as a DataFrame of column names and types."""
        return schema_table(
            spark, self.decode(spark.createDataFrame([], "payload_bin binary")).schema
        )

    def parse(self, payload: Column) -> Column:
        descriptors = self._descriptors
        message_name = self._message_name
        nested_schema = self._nested

        @F.arrow_udf(ArrayType(nested_schema))
        def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deserialize = get_message_class(descriptors, message_name).FromString
            arrow_type = to_arrow_type(ArrayType(nested_schema))

            def try_parse(data: bytes | None) -> list:
                try:
                    return [] if data is None else [deserialize(data)]
                except message.DecodeError:
                    return []

            for payloads in batches:
                starts = range(0, len(payloads) or 1, _MESSAGES_PER_BATCH)
                chunks = (
                    payloads.slice(start, _MESSAGES_PER_BATCH) for start in starts
                )
                yield pa.concat_arrays(
                    [
                        _to_arrow(list(map(try_parse, chunk.to_pylist())), arrow_type)
                        for chunk in chunks
                    ]
                )

        return F.get(parse_batches(payload), 0)

    def problem(self, parsed: Column) -> Column:
        return F.when(parsed.isNull(), "malformed")

    def unfold(
        self, messages: DataFrame, parsed: Column, keep: Sequence[str]
    ) -> DataFrame:
        normalized_columns = {
            field.name: self._present(column(field.name), field.name, field.dataType)
            for field in self._flattening.schema
            if field.name not in self._positions
        }
        return self._flattening.apply(messages, parsed, keep).withColumns(
            normalized_columns
        )

    def _present(self, value: Column, name: str, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value,
                lambda element: self._present(element, name, data_type.elementType),
            )
        if name in self._enums:
            return enum_name(value, self._enums[name])
        if not self._zero_as_null or isinstance(data_type, BooleanType):
            return value
        return F.when(
            (value if isinstance(data_type, NumericType) else F.length(value)) != 0,
            value,
        )

    def _struct_of(
        self,
        descriptor,
        parent_path: Path,
        ignored: Collection[str],
        ancestor_types: tuple[str, ...],
    ) -> StructType:
        if descriptor.full_name in ancestor_types:
            raise ValueError(
                f"the recursive type {descriptor.full_name} has no flat form"
            )
        message_proto = descriptor_pb2.DescriptorProto()
        descriptor.CopyToProto(message_proto)
        struct = StructType()
        for field_proto in message_proto.field:
            field, path = descriptor.fields_by_name[field_proto.name], (
                *parent_path,
                field_proto.name,
            )
            if is_ignored(path, ignored):
                continue
            if field_proto.HasField("oneof_index") and not field_proto.proto3_optional:
                raise ValueError(f"the oneof field {field.full_name} has no flat form")
            if field.message_type and field.message_type.GetOptions().map_entry:
                raise ValueError(f"the map field {field.full_name} has no flat form")
            if field.enum_type:
                self._enums[field.name] = {
                    value.number: value.name
                    for value in reversed(field.enum_type.values)
                }
            if field.message_type:
                data_type = self._struct_of(
                    field.message_type,
                    path,
                    ignored,
                    (*ancestor_types, descriptor.full_name),
                )
            else:
                data_type = _SCALAR_TYPES[field_proto.Type.Name(field_proto.type)]
            is_repeated = field_proto.label == field_proto.LABEL_REPEATED
            struct.add(field.name, ArrayType(data_type) if is_repeated else data_type)
        return struct


def get_message_class(descriptors: bytes, message_name: str) -> type:
    _require_runtime()
    pool = descriptor_pool.DescriptorPool()
    for file in descriptor_pb2.FileDescriptorSet.FromString(descriptors).file:
        pool.Add(file)
    try:
        return message_factory.GetMessageClass(pool.FindMessageTypeByName(message_name))
    except KeyError:
        raise ValueError(
            f"the descriptors have no message type {message_name!r}"
        ) from None


def _require_runtime() -> None:
    if descriptor_pb2 is None:
        raise ImportError("decoding protobuf payloads needs the protobuf package")


def _to_arrow(values: list, data_type: pa.DataType) -> pa.Array:
    """Convert parsed values to an Arrow array, extracting each field in bulk to avoid a Python call per value."""
    if pa.types.is_list(data_type):
        offsets = pa.array(accumulate(map(len, values), initial=0), pa.int32())
        elements = list(chain.from_iterable(map(itemgetter(slice(None)), values)))
        return pa.ListArray.from_arrays(
            offsets, _to_arrow(elements, data_type.value_type), data_type
        )
    if not pa.types.is_struct(data_type):
        return pa.array(values, data_type)
    if not data_type.num_fields:
        return pa.array([{}] * len(values), data_type)
    columns = [
        _to_arrow(list(map(attrgetter(field.name), values)), field.type)
        for field in data_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(data_type))
