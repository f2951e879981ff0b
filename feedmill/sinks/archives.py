"""Compress objects for cold storage, as individual gzip files or bundled into zip archives."""

from __future__ import annotations

import gzip
import io
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.temporal import integer_divide
from feedmill.plans.blocks import SampledBlocks
from feedmill.plans.parallelism import spread
from feedmill.plans.scans import running_count, running_sum, prefix_scan
from feedmill.plans.storage import materialize

DEFAULT_LEVEL = 6
DEFAULT_ARCHIVE_BYTES = 64 << 20
DEFAULT_MEMBER_BYTES = 4 << 20

# Upper bounds on a zip entry's header size (excluding its name) and on the fraction by which deflate can expand data.
_ENTRY_OVERHEAD_BYTES = 256
_COMPRESSION_OVERHEAD_RATIO = 1 / 1000


def gzip_objects(
    objects: DataFrame,
    level: int = DEFAULT_LEVEL,
    member_bytes: int = DEFAULT_MEMBER_BYTES,
) -> DataFrame:
    """Gzip every object with non-null content and append ``.gz`` to its key.

    Objects of up to ``member_bytes`` are compressed whole. Larger ones are split into chunks of that size,
    which are compressed in parallel and concatenated into a multi-member gzip file.
    """
    _check_level(level)
    if member_bytes < 1:
        raise ValueError("the member size must be positive")

    @F.arrow_udf("binary")
    def compress(contents: pa.Array) -> pa.Array:
        return pa.array(
            [gzip.compress(content.as_py(), level, mtime=0) for content in contents],
            pa.binary(),
        )

    files = objects.select("object_key", "content")
    size = F.length("content")
    small_files = spread(files.filter(size <= member_bytes)).withColumn(
        "content", compress("content")
    )
    starts = F.sequence(F.lit(1), size, F.lit(member_bytes))
    exploded_content = F.posexplode(
        F.transform(starts, lambda start: F.substring("content", start, member_bytes))
    )
    chunks = files.filter(size > member_bytes).select(
        "object_key", exploded_content.alias("member_no", "content")
    )
    members = chunks.repartition("object_key", "member_no").withColumn(
        "content", compress("content")
    )
    concatenated = F.expr("listagg(content) WITHIN GROUP (ORDER BY member_no)").alias(
        "content"
    )
    compressed = small_files.unionByName(
        members.groupBy("object_key").agg(concatenated)
    )
    return compressed.withColumn("object_key", F.concat("object_key", F.lit(".gz")))


def zip_folders(
    objects: DataFrame,
    level: int = DEFAULT_LEVEL,
    archive_bytes: int = DEFAULT_ARCHIVE_BYTES,
) -> DataFrame:
    """Zip each folder's objects into archives named ``<folder>part-N.zip``, using full object keys as entry names.

    Only single-object archives, named ``large-N.zip``, can exceed ``archive_bytes``. Objects are assigned to
    archives by a running sum of their sizes in key order. The content is then shuffled by archive, so a large
    folder is compressed in parallel.
    """
    _check_level(level)
    if archive_bytes < 1:
        raise ValueError("the archive size must be positive")

    def build_archive(members: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        members = members.sort_by("object_key")
        with zipfile.ZipFile(buffer, "w") as archive:
            for key, content in zip(members["object_key"], members["content"]):
                archive.writestr(
                    zipfile.ZipInfo(key.as_py()),
                    content.as_py(),
                    zipfile.ZIP_DEFLATED,
                    level,
                )
        return pa.table(
            {"object_key": members["archive"][:1], "content": [buffer.getvalue()]}
        )

    files = objects.filter(F.col("content").isNotNull()).select("object_key", "content")
    members = files.join(
        materialize(_assign_archive_names(files, archive_bytes), "archive-names"),
        "object_key",
    )
    return members.groupBy("archive").applyInArrow(
        build_archive, "object_key string, content binary"
    )


def _assign_archive_names(files: DataFrame, archive_bytes: int) -> DataFrame:
    """Map each object key to an archive name.

    Objects larger than a quarter of ``archive_bytes`` get their own archive. The rest are bucketed by start offset
    into ranges of three quarters of the limit, which leaves room for the last object in each bucket.
    """
    key = F.col("object_key")
    size = F.col("size")
    large_threshold = archive_bytes // 4
    entry_size = (
        F.ceil(F.length("content") * (1 + _COMPRESSION_OVERHEAD_RATIO))
        + 2 * F.octet_length(key)
        + _ENTRY_OVERHEAD_BYTES
    )
    sizes = materialize(
        files.select(key, parent_folder(key).alias("folder"), entry_size.alias("size")),
        "object-sizes",
    )
    is_large = size > large_threshold
    window_spec = (["folder"], ["object_key"])
    totals = {
        "large": running_count(is_large),
        "end": running_sum(F.when(~is_large, size)),
    }
    part_name = F.format_string(
        "part-%d.zip",
        integer_divide(F.col("end") - size, archive_bytes - large_threshold),
    )
    archive_name = F.when(
        is_large, F.format_string("large-%d.zip", F.col("large") - 1)
    ).otherwise(part_name)
    with_totals = prefix_scan(
        sizes, *window_spec, SampledBlocks(sizes, *window_spec), **totals
    )
    return with_totals.select(key, F.concat("folder", archive_name).alias("archive"))


def parent_folder(object_key: Column) -> Column:
    """Return the key's prefix up to and including the last slash, or an empty string if it has no slash."""
    return F.regexp_extract(object_key, r"(?s)\A.*/", 0)


def _check_level(level: int) -> None:
    if not 0 <= level <= 9:
        raise ValueError(f"the compression level must lie between 0 and 9, not {level}")
