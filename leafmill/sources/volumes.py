"""Volumes: file sources that stream new arrivals and reload file contents for parsing."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.filetypes import Detector, content_hash, detect_mime_type
from leafmill.functions.paths import os_path
from leafmill.operators.files import extract_file_metadata, get_current_versions
from leafmill.operators.skew import fits_broadcast, repartition_across_cores
from leafmill.sources.folders import (
    is_readable_in_tasks,
    read_files,
    small_file_settings,
    stream_folder,
)
from leafmill.sources.inputs import read_input, stream_input
from leafmill.sources.listings import stream_from_listing
from leafmill.sources.locations import Location
from leafmill.sources.reports import write_report
from leafmill.sources.staging import materialize, measure

_VERSION_KEY = ["path", "modification_time"]


class Volume(Protocol):
    """The file source interface used by the table stages."""

    # Recommended Spark settings for reading this volume's arrivals.
    settings: dict[str, str]
    # Maximum number of source files per micro-batch, or None for no limit.
    files_per_batch: int | None

    def arrivals(
        self, detect: Detector = detect_mime_type, seen: Location | None = None
    ) -> DataFrame:
        """Return a stream of ``path, modification_time, length, content_hash, mime_type, extension``.

        Callers that stop after the currently available files can pass ``seen``, a directory for tracking listed files.
        """

    def load(
        self, files: DataFrame, content_filter: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``content``, ``loaded_hash`` and ``read_error`` columns to a batch of ingested files.

        Content rejected by ``content_filter`` may be left null to avoid shuffling it. Its hash is still populated.
        """


class FolderVolume:
    """A volume backed by a directory tree. Content is read by path in the task that needs it and is never shuffled.

    If set, ``prefix`` replaces the root in stored paths, so they do not depend on where the tree is mounted.
    """

    def __init__(
        self,
        root: Location,
        prefix: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.root = root
        self.prefix = prefix
        self.files_per_batch = files_per_batch
        self.settings = small_file_settings(root.spark)

    def arrivals(
        self, detect: Detector = detect_mime_type, seen: Location | None = None
    ) -> DataFrame:
        if seen is not None and is_readable_in_tasks(self.root):
            return extract_file_metadata(
                stream_from_listing(self.root, seen, self.prefix, self.files_per_batch),
                detect,
            )
        return extract_file_metadata(
            stream_folder(self.root, self.prefix, self.files_per_batch), detect
        )

    def load(
        self, files: DataFrame, content_filter: Callable[[Column], Column]
    ) -> DataFrame:
        # Metadata rows are tiny, so without repartitioning Spark would read and parse too many files in one task.
        return load_file_contents(
            repartition_across_cores(files, "path"), self._location(F.col("path"))
        )

    def _location(self, path: Column) -> Column:
        if self.prefix is None:
            return os_path(path)
        return F.concat(
            F.lit(self.root.qualified()), F.substr(path, F.lit(len(self.prefix) + 1))
        )


def load_file_contents(files: DataFrame, location: Column) -> DataFrame:
    """Add each file's current ``content`` and ``loaded_hash``, or a ``read_error`` if the read fails."""
    return read_files(files, location).withColumn(
        "loaded_hash", content_hash(F.col("content"))
    )


def reload_files(
    ingested: DataFrame, location: Column, error_report_dir: Location
) -> DataFrame:
    """Reload the ingested files and return ``path, ingested_hash, content, content_changed``.

    Unreadable files keep their rows, with nulls, and their errors are reported in ``error_report_dir``.
    """
    loaded = materialize(
        load_file_contents(
            ingested.select("path", F.col("content_hash").alias("ingested_hash")),
            location,
        )
    )
    failures = loaded.filter(F.col("read_error").isNotNull()).select(
        "path", "read_error"
    )
    write_report(failures, error_report_dir, "files could not be read")
    has_changed = F.col("loaded_hash") != F.col("ingested_hash")
    return loaded.select(
        "path", "ingested_hash", "content", has_changed.alias("content_changed")
    )


class ArchivedVolume:
    """A volume backed by the ``volume_files`` table. It retains every version, so files load exactly as ingested."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch
        self.settings = {}

    def versions(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "volume_files")

    def arrivals(
        self, detect: Detector = detect_mime_type, seen: Location | None = None
    ) -> DataFrame:
        return extract_file_metadata(
            stream_input(
                self.spark, self.data_dir, "volume_files", self.files_per_batch
            ),
            detect,
        )

    def load(
        self, files: DataFrame, content_filter: Callable[[Column], Column]
    ) -> DataFrame:
        # Push the batch's time range down to the scan to skip data stored by earlier runs.
        micros = F.unix_micros("modification_time")
        start, end = (
            F.timestamp_micros(F.lit(bound or 0))
            for bound in files.agg(F.min(micros), F.max(micros)).first()
        )
        contents = (
            self.versions()
            .filter(
                F.col("modification_time").between(start, end)
                & content_filter(F.col("content"))
            )
            .select(*_VERSION_KEY, "content")
            .dropDuplicates(_VERSION_KEY)
        )
        loaded = files.join(contents, _VERSION_KEY, "left")
        return loaded.withColumns(
            {
                "loaded_hash": F.col("content_hash"),
                "read_error": F.lit(None).cast("string"),
            }
        )


class CurrentVolume(ArchivedVolume):
    """A view of ``volume_files`` with only current file versions, after applying overwrites and ``file_removals``."""

    def _present(self, versions: DataFrame) -> DataFrame:
        return get_current_versions(
            versions.select(*_VERSION_KEY),
            read_input(self.spark, self.data_dir, "file_removals"),
        )

    def arrivals(
        self, detect: Detector = detect_mime_type, seen: Location | None = None
    ) -> DataFrame:
        return (
            super()
            .arrivals(detect, seen)
            .join(self._present(self.versions()), _VERSION_KEY)
        )

    def load(
        self, files: DataFrame, content_filter: Callable[[Column], Column]
    ) -> DataFrame:
        versions = self.versions()
        content = F.col("content")
        requested = measure(
            self._present(versions.join(files.select("path"), "path", "left_semi"))
        )
        # Broadcast small batches to filter during the scan. For large ones, hashing first avoids shuffling unused content.
        if fits_broadcast(requested):
            versions = versions.join(F.broadcast(requested.rows), _VERSION_KEY)
        filtered_content = F.when(content_filter(content), content).alias("content")
        contents = versions.select(
            *_VERSION_KEY, filtered_content, content_hash(content).alias("loaded_hash")
        )
        current = (
            contents.dropDuplicates(_VERSION_KEY)
            .join(requested.rows, _VERSION_KEY)
            .drop("modification_time")
        )
        loaded = files.join(current, "path", "left")
        return loaded.withColumn(
            "read_error", F.when(F.col("loaded_hash").isNull(), "the file is gone")
        )
