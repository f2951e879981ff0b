"""Jobs that process plant tags and device data from the wide-column store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.codes import translate
from feedmill.functions.text_forms import TEMPORAL_FORMATS, with_temporal_parts
from feedmill.operators import tags
from feedmill.plans.storage import new_scratch_path
from feedmill.sinks.partitioned import Table
from feedmill.sources import cells
from feedmill.sources.tables import read_table

ASSET_SCHEMA = [
    ("cf:name", "STRING"),
    ("cf:active", "BOOL"),
    ("cf:slots", "INT"),
    ("cf:weight", "DOUBLE"),
    ("cf:since", "DATE"),
    ("cf:seen", "TIMESTAMP"),
]
UNIT_POINTS = {"temp": "DOUBLE", "speed": "LONG", "running": "BOOL", "mode": "STRING"}


def tags_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot tag readings to one row per unit and timestamp, with the value and quality of each point."""
    return tags.pivot_readings(read_table(spark, data_dir, "tag_readings"), UNIT_POINTS)


def tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a browsable tree of tag namespaces with counts under each node."""
    return tags.build_namespace_tree(read_table(spark, data_dir, "tag_readings"))


def cell_store_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and columns in the wide-column store, as a starting point for defining a schema."""
    return cells.column_catalog(read_table(spark, data_dir, "store_cells"))


def cell_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current text cells of the assets into a typed table."""
    assets = cells.load_rows(
        read_table(spark, data_dir, "store_cells"), "assets", ASSET_SCHEMA
    )
    renamed = assets.toDF(
        "row_key", "name", "active", "slots", "weight", "since_date", "seen_at"
    )
    return Table(spark, new_scratch_path(spark, "assets")).append(renamed).read()


def cell_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the asset record of each device that sent a plant message; ``found`` is false if it has none."""
    messages = read_table(spark, data_dir, "broker_messages")
    device_keys = messages.filter(
        F.col("topic").startswith("plant/") & F.col("msg_key").isNotNull()
    ).select("msg_key")
    store_cells = read_table(spark, data_dir, "store_cells")
    lookup_results = cells.get_rows(
        store_cells, "assets", device_keys, ["cf:name", "cf:active", "meta:note"]
    )
    return lookup_results.toDF("row_key", "found", "name", "active", "note")


def url_query_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each asset as a URL query string."""
    return cells.to_query_strings(read_table(spark, data_dir, "store_cells"), "assets")


def guid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize asset GUIDs to canonical form and count the assets per GUID."""
    return cells.count_rows_per_guid(
        read_table(spark, data_dir, "store_cells"), "assets", "cf:guid"
    )


def temporal_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored date and time strings in nine formats into a day and nanoseconds since midnight."""
    format_name = translate(
        F.col("col_name"),
        {f"t:{name.lower()}": name for name in TEMPORAL_FORMATS},
        F.lit(""),
    )
    timings = read_table(spark, data_dir, "store_cells").filter(
        F.col("store_table") == "timings"
    )
    parsed = with_temporal_parts(
        timings.withColumn("kind", format_name), F.col("cell_text"), F.col("kind")
    )
    return parsed.select(
        "row_key", "col_name", "written_at", "parsed", "day_value", "nanos_of_day"
    )
