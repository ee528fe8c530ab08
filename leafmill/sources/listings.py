"""Distributed file listing for streaming directory trees of any size.

Spark's file source collects the status of every file on the driver on each run, and tracks all paths there. This module
instead walks the tree in tasks, records the discovered paths in a manifest table and streams that table's new rows.
"""

from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.operators.skew import repartition_across_cores
from leafmill.settings import ROWS_PER_TILE, defaulting_to
from leafmill.sources.folders import FileSystems, read_files
from leafmill.sources.locations import Location, scratch_scope
from leafmill.sources.staging import materialize_observing
from leafmill.sources.tables import AppendTable

# A task recurses into subdirectories until it has listed this many tiles of entries, then defers the rest to a new pass.
_TILES_PER_LISTING_TASK = 2

# Suffix that Hadoop's tools add to a file while it is being written.
_IN_PROGRESS_SUFFIX = "._COPYING_"


def list_files(root: Location) -> DataFrame:
    """Return ``path, modification_time`` for all non-empty, non-hidden files. Paths are relative to ``root``."""
    root_uri = root.qualified()
    entry_budget = _TILES_PER_LISTING_TASK * ROWS_PER_TILE.value(root.spark)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"path": pa.string(), "millis": pa.int64()})
        directories = (
            directory for batch in batches for directory in batch["path"].to_pylist()
        )
        for rows in batched(_walk(root_uri, directories, entry_budget), entry_budget):
            yield pa.record_batch([list(column) for column in zip(*rows)], schema)

    file_dfs, is_dir = [], F.col("millis").isNull()
    pending_dirs = root.spark.range(0, 1, numPartitions=1).select(
        F.lit("").alias("path")
    )
    while True:
        listing = pending_dirs.mapInArrow(list_partition, "path string, millis bigint")
        entries, metrics = materialize_observing(listing, folders=F.count_if(is_dir))
        file_dfs.append(
            entries.filter(~is_dir).select(
                "path", F.timestamp_millis("millis").alias("modification_time")
            )
        )
        if not metrics["folders"]:
            return reduce(DataFrame.union, file_dfs)
        pending_dirs = repartition_across_cores(
            entries.filter(is_dir).select("path"), "path"
        )


def _walk(
    root_uri: str, directories: Iterator[str], entry_budget: int
) -> Iterator[tuple[str, int | None]]:
    """Recursively yield ``(path, mtime_millis)`` for each file and ``(path, None)`` for each deferred directory."""
    filesystem, root = FileSystems().resolve(root_uri)
    for start_dir in directories:
        pending_dirs = [start_dir]
        while pending_dirs:
            directory = pending_dirs.pop()
            for entry in filesystem.get_file_info(
                fs.FileSelector(root + directory, allow_not_found=True)
            ):
                entry_budget -= 1
                # Skip non-UTF-8 names: they can't be stored in a table and must not block the stream permanently.
                with suppress(UnicodeDecodeError):
                    name = entry.base_name
                    if name.startswith(("_", ".")) or name.endswith(
                        _IN_PROGRESS_SUFFIX
                    ):
                        continue
                    if entry.type == fs.FileType.Directory:
                        pending_dirs.append(f"{directory}/{name}")
                    elif entry.is_file and entry.size:
                        yield f"{directory}/{name}", entry.mtime_ns // 1_000_000
            if entry_budget <= 0:
                yield from ((deferred_dir, None) for deferred_dir in pending_dirs)
                break


def stream_from_listing(
    root: Location,
    manifest_dir: Location,
    prefix: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`stream_folder`, for the files present at call time. Their paths are tracked in ``manifest_dir``."""
    spark = root.spark
    root_uri = root.qualified()
    manifest = AppendTable(manifest_dir, "path string, modification_time timestamp")
    with scratch_scope(spark):
        new_files = list_files(root).join(
            manifest.read().select("path"), "path", "left_anti"
        )
        with defaulting_to(
            spark, {"spark.sql.files.maxRecordsPerFile": str(files_per_batch or 0)}
        ):
            if not new_files.isEmpty():
                manifest.append(new_files, manifest.last_batch() + 1)

    path_stream = manifest.stream(
        in_parts=False, files_per_batch=1 if files_per_batch else None
    )
    files = read_files(
        repartition_across_cores(path_stream, "path"), F.concat(F.lit(root_uri), "path")
    )
    # Skip files deleted or emptied since they were listed. Any other read error fails the batch so that it is retried.
    error = F.col("read_error")
    length = F.octet_length("content").cast("bigint")
    has_content = F.when(
        ~error.startswith(FileNotFoundError.__name__), F.raise_error(error)
    ).otherwise(length > 0)
    path = F.concat(F.lit(root_uri if prefix is None else prefix), "path")
    return files.filter(has_content).select(
        path.alias("path"), "modification_time", length.alias("length"), "content"
    )
