"""Jobs that load and catalog files in an object store."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.temporal import from_nanos
from feedmill.plans.storage import new_scratch_path
from feedmill.session import allow_duplicate_json_keys
from feedmill.sinks.archives import parent_folder, gzip_objects, zip_folders
from feedmill.sinks.partitioned import Table
from feedmill.sources import columnar_objects, documents, text_objects
from feedmill.sources.archives import extract_archives, gunzip_objects
from feedmill.sources.objects import list_objects, filter_by_suffix
from feedmill.sources.tables import read_table

BAR_FILE_FORMAT = text_objects.TextFormat(
    {
        "symbol": "SYMBOL",
        "bar_time": "TIMESTAMP",
        "close_price": "DOUBLE",
        "volume": "LONG",
        "bid_prices": "DOUBLE[]",
    },
    skip_rows=2,
)
PROBE_SCHEMA = {
    "ok": "BOOL",
    "u8": "SHORT",
    "u16": "INT",
    "u32": "LONG",
    "u64": "LONG",
    "ratio": "FLOAT",
    "site": "SYMBOL",
    "made_on": "DATE",
    "taken": "NANOTIMESTAMP",
}
REPAIR_SHAPE = {
    "_id": "STRING",
    "site": "STRING",
    "status": "STRING",
    "opened": "TIMESTAMP",
    "cost": "DOUBLE",
    "device": {"id": "LONG", "model": "STRING"},
    "spares": [{"sku": "STRING", "units": "LONG"}],
}


def object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object with its position in key order, size, checksum and first 100 bytes."""
    return list_objects(_objects(spark, data_dir), prefix="", offset=0, length=100)


def object_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price bars from all valid CSV, gzip and zip objects into a table partitioned by day."""
    output_dir = new_scratch_path(spark, "bars")
    table = text_objects.load_text_objects(
        _read_bar_objects(spark, data_dir),
        BAR_FILE_FORMAT,
        Table(
            spark,
            f"{output_dir}/table",
            partition_by=["bar_day"],
            sort_by=["symbol", "bar_time"],
        ),
        Table(spark, f"{output_dir}/report"),
        transform=lambda bars: bars.withColumn(
            "bar_day", F.col("bar_time").cast("date")
        ),
    )
    return table.read().drop("bar_day")


def object_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an error code for each price bar object, so failed objects can be fixed and reloaded."""
    report = text_objects.load_report(
        _read_bar_objects(spark, data_dir), BAR_FILE_FORMAT
    )
    return Table(spark, new_scratch_path(spark, "load-report")).append(report).read()


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all zip archives to a directory and list their entries."""
    output_dir = new_scratch_path(spark, "archives")
    entries = extract_archives(
        filter_by_suffix(_objects(spark, data_dir), ".zip"), f"{output_dir}/files"
    )
    return entries.save(
        Table(spark, f"{output_dir}/entries"), Table(spark, f"{output_dir}/unreadable")
    ).read()


def archive_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder's small objects into zip archives, then read them back and list their entries."""
    archives = Table(spark, new_scratch_path(spark, "packed-folders")).append(
        zip_folders(_objects(spark, data_dir))
    )
    entries = extract_archives(archives.read(), folder=None).rows()
    return entries.select(
        parent_folder(F.col("object_key")).alias("folder"),
        "entry_name",
        "size_bytes",
        "sha256",
    )


def object_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gzip copy of every object and return its decompressed size and checksum, verified against the original."""
    objects = _objects(spark, data_dir).filter(F.col("content").isNotNull())
    gzip_table = Table(spark, new_scratch_path(spark, "packed-objects")).append(
        gzip_objects(objects)
    )
    size = F.length("content").cast("bigint").alias("size_bytes")
    etag = F.md5("content").alias("etag")
    listing = objects.select("object_key", F.struct(size, etag).alias("listed"))
    restored = (
        gunzip_objects(gzip_table.read())
        .rows()
        .select("object_key", F.struct(size, etag).alias("restored"))
    )
    mismatch_error = F.raise_error(
        F.concat(F.lit("decompressing does not restore "), "object_key")
    )
    verified = F.when(
        F.col("restored") == F.col("listed"), F.col("restored")
    ).otherwise(mismatch_error)
    return (
        listing.join(restored, "object_key", "left")
        .withColumn("checked", verified)
        .select("object_key", "checked.*")
    )


def feather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all Feather files of probe results into one typed table, preserving nanosecond precision."""

    def with_timestamp(probes: DataFrame) -> DataFrame:
        return probes.withColumnRenamed("taken", "taken_ns").withColumn(
            "taken_at", from_nanos(F.col("taken_ns"))
        )

    output_dir = new_scratch_path(spark, "probes")
    probes = columnar_objects.load_objects(
        filter_by_suffix(_objects(spark, data_dir), ".feather"), PROBE_SCHEMA
    )
    return probes.save(
        Table(spark, f"{output_dir}/table"),
        Table(spark, f"{output_dir}/unreadable"),
        with_timestamp,
    ).read()


def indexed_frame_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data frames saved as Parquet, restoring each row's index."""
    parquet_objects = filter_by_suffix(_objects(spark, data_dir), ".parquet")
    return columnar_objects.load_frames(
        parquet_objects, {"level": "DOUBLE", "units": "LONG"}
    ).rows()


def dataset_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns, types and dimensions of every columnar file."""
    return columnar_objects.schema_catalog(
        filter_by_suffix(_objects(spark, data_dir), ".feather", ".parquet")
    ).rows()


def rowgroup_map_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and sum of ``level`` per Parquet row group, and its sum per file."""

    def summarize_row_group(row_group: pa.Table) -> dict[str, float | None]:
        aggregations = {"level_min": pc.min, "level_max": pc.max, "level_sum": pc.sum}
        return {
            name: aggregate(row_group["level"]).as_py()
            for name, aggregate in aggregations.items()
        }

    return columnar_objects.map_reduce_pieces(
        filter_by_suffix(_objects(spark, data_dir), ".parquet"),
        inputs={"level": "DOUBLE"},
        map_piece=summarize_row_group,
        outputs={"level_min": "DOUBLE", "level_max": "DOUBLE", "level_sum": "DOUBLE"},
        reduce_file={"level_sum": F.sum},
    )


def document_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the document fields in each collection, as a starting point for defining a schema."""
    allow_duplicate_json_keys(spark)
    return documents.field_catalog(_objects(spark, data_dir))


def document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load open and completed repairs into a flat, typed table."""
    allow_duplicate_json_keys(spark)

    def flatten_repairs(repairs: DataFrame) -> DataFrame:
        return repairs.withColumnRenamed("_id", "doc_id").select(
            *["object_key", "line_no", "doc_id", "site", "status", "opened", "cost"],
            F.col("device.id").alias("device_id"),
            F.col("device.model").alias("device_model"),
            F.array_size("spares").alias("spare_count"),
        )

    output_dir = new_scratch_path(spark, "repairs")
    table = documents.load_collection(
        _objects(spark, data_dir),
        "repairs",
        REPAIR_SHAPE,
        Table(spark, f"{output_dir}/table"),
        Table(spark, f"{output_dir}/not_documents"),
        where=F.col("status").isin("done", "open"),
        transform=flatten_repairs,
    )
    return table.read()


def document_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spare part usage for completed work by collection, site and SKU."""
    allow_duplicate_json_keys(spark)
    lines = (
        documents.read_document_lines(_objects(spark, data_dir))
        .select("collection", "line")
        .distinct()
    )
    schema = {
        field: REPAIR_SHAPE[field] for field in ("site", "status", "cost", "spares")
    }
    completed = documents.flatten_documents(
        documents.parse_lines(lines, schema)
    ).filter(F.col("status") == "done")
    part_usage = documents.unwind(completed, "spares").filter(F.col("sku").isNotNull())
    is_first_in_document = (
        F.array_position("spares.sku", F.col("sku")) == F.col("position") + 1
    )
    return part_usage.groupBy(
        "collection", F.coalesce("site", F.lit("")).alias("site"), "sku"
    ).agg(
        F.count("*").alias("use_count"),
        F.count_if(is_first_in_document).alias("document_count"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("total_units"),
        F.max("cost").alias("max_cost"),
    )


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


def _read_bar_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _objects(spark, data_dir).filter(F.col("object_key").startswith("bars/"))
