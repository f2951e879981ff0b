"""Read document collections stored as JSON Lines in objects under ``<root>/<collection>/...``."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values
from feedmill.functions.encodings import split_binary_lines, decode_utf8
from feedmill.functions.json_values import Shape
from feedmill.functions.types import let
from feedmill.plans.parallelism import spread
from feedmill.plans.storage import cached
from feedmill.sinks.partitioned import Table, Transform


def select_collection_objects(
    objects_df: DataFrame, collection: str | None = None, root: str = "docs"
) -> DataFrame:
    """Select the objects in a collection (all collections by default) and add a ``collection`` column."""
    key = F.col("object_key")
    pattern = rf"\A{re.escape(root)}/([^/]*)/"
    filtered_df = objects_df.filter(
        key.startswith(f"{root}/" if collection is None else f"{root}/{collection}/")
    )
    return filtered_df.filter(key.rlike(pattern)).withColumn(
        "collection", F.regexp_extract(key, pattern, 1)
    )


def read_document_lines(
    objects_df: DataFrame, collection: str | None = None, root: str = "docs"
) -> DataFrame:
    """Return non-empty lines as bytes. ``line_no`` is the index within the object, counting empty lines."""
    contents_df = spread(
        select_collection_objects(objects_df, collection, root).select(
            "collection", "object_key", "content"
        )
    )
    exploded_lines = F.posexplode(split_binary_lines(F.col("content"))).alias(
        "line_no", "line"
    )
    lines_df = contents_df.select("collection", "object_key", exploded_lines).filter(
        F.length("line") > 0
    )
    return lines_df.withColumn("line_no", F.col("line_no").cast("bigint"))


def parse_lines(lines_df: DataFrame, schema: Mapping[str, Shape]) -> DataFrame:
    """Parse each line into a typed ``document`` column, which is null unless the line is a JSON object."""
    json_values.check_duplicate_key_config(lines_df.sparkSession)
    parsed = json_values.parse_json_strict(decode_utf8(F.col("line")))
    document = let(
        parsed,
        lambda value: F.when(
            json_values.is_object(value), json_values.cast_variant(value, schema)
        ),
    )
    return lines_df.withColumn("document", document)


def flatten_documents(parsed_df: DataFrame) -> DataFrame:
    """Expand each document's top-level fields into columns, dropping rows with a null document."""
    metadata_columns = [
        name for name in parsed_df.columns if name not in ("line", "document")
    ]
    # Use a generator to block predicate pushdown, which would parse the JSON again for downstream filters.
    return parsed_df.select(
        *metadata_columns, F.inline(F.array_compact(F.array("document")))
    )


def field_catalog(objects_df: DataFrame, root: str = "docs") -> DataFrame:
    """Count documents by collection, top-level field and JSON type."""
    json_values.check_duplicate_key_config(objects_df.sparkSession)
    members = json_values.members(
        json_values.parse_json_strict(decode_utf8(F.col("line")))
    )
    fields_df = read_document_lines(objects_df, root=root).select(
        "collection", F.explode(members).alias("field", "value")
    )
    grouped = fields_df.groupBy(
        "collection",
        "field",
        json_values.get_json_type(F.col("value")).alias("json_kind"),
    )
    return grouped.agg(F.count("*").alias("document_count"))


def unwind(documents_df: DataFrame, field: str) -> DataFrame:
    """Explode an array of structs into one row per element, adding its fields and zero-based ``position``."""
    return documents_df.select(
        "*", F.posexplode(field).alias("position", "_element")
    ).select(*documents_df.columns, "position", "_element.*")


def load_collection(
    objects_df: DataFrame,
    collection: str,
    schema: Mapping[str, Shape],
    table: Table,
    reject_table: Table,
    *,
    where: Column | None = None,
    transform: Transform | None = None,
) -> Table:
    """Append documents matching ``where`` to ``table``, and lines that are not JSON objects to ``reject_table``."""
    with cached(
        parse_lines(
            read_document_lines(objects_df, collection).drop("collection"), schema
        )
    ) as parsed_df:
        documents_df = flatten_documents(parsed_df)
        table.append(
            documents_df if where is None else documents_df.filter(where), transform
        )
        reject_table.append(
            parsed_df.filter(F.col("document").isNull())
            .drop("document")
            .hint("rebalance")
        )
    return table
