"""Volume inventory queries: file types, duplicates, moves and folder totals."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions import filetypes
from leafmill.functions.paths import os_path
from leafmill.operators import files, lineage
from leafmill.operators.archives import extract_archives
from leafmill.sources.inputs import read_input


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.extract_file_metadata(read_input(spark, data_dir, "volume_files"))


def detect_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the MIME type and canonical extension of each file version from its content."""
    return (
        _read_versions(spark, data_dir)
        .select("path", "modification_time", "mime_type", "extension")
        .distinct()
    )


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized OS path to each file removal record."""
    return read_input(spark, data_dir, "file_removals").withColumn(
        "os_path", os_path(F.col("path"))
    )


def parse_mime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each MIME label into type and subtype, and flag whether the raw label passes the image filter."""
    mime_type = F.col("mime_type")
    labels = read_input(spark, data_dir, "type_labels")
    parsed = labels.withColumn("mime", filetypes.parse_mime(mime_type))
    return parsed.select(
        *labels.columns, "mime.*", filetypes.is_image(mime_type).alias("passes_filter")
    )


def current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that exist after all overwrites and removals, with their version counts."""
    versions = (
        _read_versions(spark, data_dir)
        .select("path", "modification_time", "length", "content_hash")
        .distinct()
    )
    removals = read_input(spark, data_dir, "file_removals")
    return files.get_current_versions(
        versions, removals, F.count("*").alias("versions")
    )


def dedup_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one path per content hash, with the bytes wasted by its duplicates."""
    return files.summarize_duplicates(
        files.get_earliest_versions(
            _read_versions(spark, data_dir).drop("mime_type", "extension")
        )
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_time: datetime = datetime(2025, 2, 15, tzinfo=timezone.utc),
    new_time: datetime = datetime(2025, 3, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the volume."""
    removals = read_input(spark, data_dir, "file_removals")
    return files.diff_listings(
        _read_versions(spark, data_dir), removals, old_time, new_time
    )


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect removals that were renames or moves, so citations can be updated without reparsing the file."""
    return lineage.detect_moves(
        _read_versions(spark, data_dir), read_input(spark, data_dir, "file_removals")
    )


def extension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file extensions with detected MIME types to find mismatches."""
    versions = _read_versions(spark, data_dir).drop("content_hash", "extension")
    return files.compare_extensions_to_types(files.get_earliest_versions(versions))


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingested file totals for every folder in the directory tree."""
    return files.compute_folder_totals(
        files.get_ingested_files(read_input(spark, data_dir, "volume_files"))
    )


def file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share lineage through copies and edits."""
    return lineage.group_file_families(_read_versions(spark, data_dir))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract files from nested zip and gzip archives, with their content hashes and MIME types."""
    return extract_archives(read_input(spark, data_dir, "volume_files"))
