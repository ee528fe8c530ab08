"""Derive the state of a volume from its write log and removal log.

A *version* is one write of a file, identified by ``path`` and ``modification_time``. Content hashes and MIME types
are computed at read time, so these operators shuffle only metadata.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.differences import change_kind
from leafmill.functions.filetypes import (
    Detector,
    content_hash,
    detect_mime_type,
    is_image,
    usual_extension,
)
from leafmill.functions.paths import enclosing_folders, name_extension, os_path
from leafmill.operators.skew import first_per_key, fits_broadcast, last_per_key
from leafmill.sources.staging import MeasuredDataFrame, measure

# Maps alternative spellings and subtypes to the extension of the detected type.
_EXTENSION_ALIASES = {
    "jpeg": "jpg",
    "tif": "tiff",
    "htm": "html",
    "md": "txt",
    "csv": "txt",
    "docx": "zip",
    "pptx": "zip",
}


def extract_file_metadata(
    files: DataFrame, detector: Detector = detect_mime_type
) -> DataFrame:
    """Replace ``content`` with its ``content_hash``, ``mime_type`` and ``extension``. Supports streaming."""
    content = F.col("content")
    with_metadata = files.withColumns(
        {"content_hash": content_hash(content), "mime_type": detector(content)}
    )
    return with_metadata.drop("content").withColumn(
        "extension", usual_extension(F.col("mime_type"))
    )


def get_earliest_versions(versions: DataFrame) -> DataFrame:
    """Return the earliest version of each path, which is the one recorded at ingestion."""
    return first_per_key(versions, ["path"], ["modification_time"])


def find_rewritten_paths(versions: DataFrame) -> MeasuredDataFrame:
    """Return ``path, first_written`` for paths with multiple rows, the only ones that can have been overwritten."""
    first_written = F.min("modification_time").alias("first_written")
    write_count = F.count("*").alias("writes")
    return measure(
        versions.groupBy("path")
        .agg(first_written, write_count)
        .filter(F.col("writes") > 1)
        .drop("writes")
    )


def skip_overwrites(
    versions: DataFrame, rewritten_paths: MeasuredDataFrame
) -> DataFrame:
    """Filter out later versions of each path before expensive processing, without shuffling file content.

    If the result of :func:`find_rewritten_paths` is too large to broadcast, all versions are kept. The caller must
    still select the earliest version.
    """
    if not fits_broadcast(rewritten_paths):
        return versions
    is_first = F.col("modification_time") == F.coalesce(
        "first_written", "modification_time"
    )
    return (
        versions.join(F.broadcast(rewritten_paths.rows), "path", "left")
        .filter(is_first)
        .drop("first_written")
    )


def get_ingested_files(versions: DataFrame) -> DataFrame:
    """Compute, in batch mode, the rows that the bronze table would contain for these versions."""
    return get_earliest_versions(extract_file_metadata(versions))


def _with_last_removals(
    files: DataFrame, removals: DataFrame, **conditions: Column
) -> DataFrame:
    """Add one column per named condition, containing the time of the path's latest matching removal."""
    aggs = [
        F.max(F.when(condition, F.col("removed_at"))).alias(name)
        for name, condition in conditions.items()
    ]
    last_removals = removals.groupBy(os_path(F.col("path")).alias("removed_path")).agg(
        *aggs
    )
    return files.join(
        last_removals, os_path(F.col("path")) == F.col("removed_path"), "left"
    ).drop("removed_path")


def _is_not_removed(written_at: Column, removed_at: Column) -> Column:
    return removed_at.isNull() | (removed_at < written_at)


def get_current_versions(
    versions: DataFrame, removals: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each path's latest version with any per-path aggregates, unless removed at or after that write."""
    latest = last_per_key(versions, ["path"], ["modification_time"], *extra_aggs)
    return (
        _with_last_removals(latest, removals, removed_at=F.lit(True))
        .filter(_is_not_removed(F.col("modification_time"), F.col("removed_at")))
        .drop("removed_at")
    )


def diff_listings(
    versions: DataFrame, removals: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return ``path, op, old_hash, new_hash`` for each path whose content differs between two timestamps.

    Both listings are computed in a single pass over the versions.
    """

    def latest_version_before(cutoff: datetime) -> Column:
        return F.max(
            F.when(
                F.col("modification_time") < cutoff,
                F.struct("modification_time", "content_hash"),
            )
        )

    def live_hash(version: Column, removed_at: Column) -> Column:
        return F.when(
            _is_not_removed(version["modification_time"], removed_at),
            version["content_hash"],
        )

    writes = (
        versions.filter(F.col("modification_time") < max(old_time, new_time))
        .groupBy("path")
        .agg(
            latest_version_before(old_time).alias("old"),
            latest_version_before(new_time).alias("new"),
        )
    )
    removed_at = F.col("removed_at")
    joined = _with_last_removals(
        writes,
        removals,
        old_removal=removed_at < old_time,
        new_removal=removed_at < new_time,
    )
    old = live_hash(F.col("old"), F.col("old_removal"))
    new = live_hash(F.col("new"), F.col("new_removal"))
    changes = joined.select(
        "path",
        change_kind(old, new).alias("op"),
        old.alias("old_hash"),
        new.alias("new_hash"),
    )
    return changes.filter(F.col("op").isNotNull())


def summarize_duplicates(files: DataFrame) -> DataFrame:
    """Return the earliest file, copy count and wasted bytes for each content hash among the ingested files."""
    earliest = first_per_key(
        files.select("content_hash", "path", "modification_time", "length"),
        ["content_hash"],
        ["modification_time", "path"],
        F.count("*").alias("copies"),
    )
    return earliest.withColumn(
        "wasted_bytes", F.col("length") * (F.col("copies") - 1)
    ).drop("length")


def compare_extensions_to_types(files: DataFrame) -> DataFrame:
    """Count ingested files by filename extension and detected MIME type, and flag whether the two match."""
    ext = F.col("name_extension")
    aliases = F.create_map(
        *(F.lit(name) for pair in _EXTENSION_ALIASES.items() for name in pair)
    )
    matches_type = F.coalesce(F.try_element_at(aliases, ext), ext).eqNullSafe(
        usual_extension(F.col("mime_type"))
    )
    return (
        files.groupBy(
            name_extension(F.col("path")).alias("name_extension"), "mime_type"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min("path").alias("example_path"),
        )
        .withColumn("agrees", matches_type)
    )


def compute_folder_totals(files: DataFrame) -> DataFrame:
    """Return file, byte, image and distinct content counts and the latest write per folder, including subfolders."""
    return (
        files.withColumn("folder", F.explode(enclosing_folders(F.col("path"))))
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            F.count_if(is_image(F.col("mime_type"))).alias("image_files"),
            F.count_distinct("content_hash").alias("distinct_contents"),
            F.max("modification_time").alias("newest"),
        )
    )
