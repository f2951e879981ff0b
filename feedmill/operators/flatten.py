"""Flatten nested messages into tables.

Nested struct fields become top-level columns named after their leaf field. Repeated fields are exploded
into rows if they form a single nested chain. Exploding independent repeated fields would produce a
Cartesian product, so they are rejected unless they are ignored or kept as array columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StructField,
    StructType,
)

Path = tuple[str, ...]


@dataclass(frozen=True)
class _Leaf:
    path: Path
    data_type: DataType
    lists: tuple[Path, ...]


class Flattening:
    """A plan for flattening a nested schema, validated on construction.

    ``ignored`` lists the dotted paths or bare field names to skip. ``positions`` maps the dotted path of
    a repeated field to the name of a column holding each element's 1-based position. An empty or null
    array produces a single row with position 0 and null values.
    """

    def __init__(
        self,
        nested: StructType,
        ignored: Collection[str] = (),
        as_arrays: bool = False,
        positions: Mapping[str, str] | None = None,
    ):
        self._leaves = list(_leaves(nested, (), (), ignored))
        self._as_arrays = as_arrays
        name_counts = Counter(leaf.path[-1].lower() for leaf in self._leaves)
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(f"duplicate leaf names {duplicates}")
        self._chain = (
            []
            if as_arrays
            else sorted({path for leaf in self._leaves for path in leaf.lists})
        )
        for outer, inner in pairwise(self._chain):
            if inner[: len(outer)] != outer:
                raise ValueError(
                    f"unrelated repeated fields {'.'.join(outer)} and {'.'.join(inner)}"
                )
        self._positions = {
            tuple(path.split(".")): name for path, name in (positions or {}).items()
        }
        if unknown_paths := [
            ".".join(path) for path in self._positions if path not in self._chain
        ]:
            raise ValueError(
                f"{unknown_paths} are not repeated fields that become rows"
            )

    @property
    def schema(self) -> StructType:
        fields = [StructField(name, IntegerType()) for name in self._positions.values()]
        for leaf in self._leaves:
            data_type = leaf.data_type
            for _ in leaf.lists if self._as_arrays else ():
                data_type = ArrayType(data_type)
            fields.append(StructField(leaf.path[-1], data_type))
        return StructType(fields)

    def apply(
        self, df: DataFrame, message: Column, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns followed by the flattened fields of the ``message`` struct."""
        if self._as_arrays:
            return df.select(
                *keep,
                *[
                    _collect_leaf_values(message, leaf, 0).alias(leaf.path[-1])
                    for leaf in self._leaves
                ],
            )
        element_cols = {(): message}
        position_cols = {}
        parent_path = ()
        for depth, path in enumerate(self._chain):
            array_col = _get_nested_field(
                element_cols[parent_path], path[len(parent_path) :]
            )
            df = df.select(
                "*",
                F.posexplode_outer(array_col).alias(
                    f"_place{depth}", f"_element{depth}"
                ),
            )
            element_cols[path], position_cols[path], parent_path = (
                F.col(f"_element{depth}"),
                F.col(f"_place{depth}"),
                path,
            )
        columns = [
            F.coalesce(position_cols[path] + 1, F.lit(0)).alias(name)
            for path, name in self._positions.items()
        ]
        for leaf in self._leaves:
            array_path = leaf.lists[-1] if leaf.lists else ()
            columns.append(
                _get_nested_field(
                    element_cols[array_path], leaf.path[len(array_path) :]
                ).alias(leaf.path[-1])
            )
        return df.select(*keep, *columns)


def is_ignored(path: Path, ignored: Collection[str]) -> bool:
    return path[-1] in ignored or ".".join(path) in ignored


def _leaves(
    struct: StructType,
    parent_path: Path,
    parent_arrays: tuple[Path, ...],
    ignored: Collection[str],
) -> Iterator[_Leaf]:
    for field in struct:
        path = (*parent_path, field.name)
        data_type = field.dataType
        array_paths = parent_arrays
        if is_ignored(path, ignored):
            continue
        if isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            array_paths = (*parent_arrays, path)
        if isinstance(data_type, MapType):
            raise ValueError(f"the map field {'.'.join(path)} has no flat form")
        if isinstance(data_type, StructType):
            yield from _leaves(data_type, path, array_paths, ignored)
        else:
            yield _Leaf(path, data_type, array_paths)


def _get_nested_field(value: Column, path: Path) -> Column:
    for name in path:
        value = value[name]
    return value


def _collect_leaf_values(value: Column, leaf: _Leaf, depth: int) -> Column:
    if depth == len(leaf.path):
        return value
    child = value[leaf.path[depth]]
    if leaf.path[: depth + 1] not in leaf.lists:
        return _collect_leaf_values(child, leaf, depth + 1)
    return F.coalesce(
        F.transform(
            child, lambda element: _collect_leaf_values(element, leaf, depth + 1)
        ),
        F.array(),
    )
