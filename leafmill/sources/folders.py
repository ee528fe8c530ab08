"""Raw file I/O: stream new files from a directory, and read and write files by path on the executors."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.paths import is_hidden
from leafmill.sources.locations import Location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a stream skips a new file whose timestamp is more than a week older than the latest it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "100000d"}

# Uploads can have arbitrary names and be deleted at any time, and one unreadable file would block the stream forever.
# Hadoop's default local file system can't open names containing a colon because it looks for a sidecar checksum file.
_READER_OPTIONS = {
    **NO_FILE_AGE_LIMIT,
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Bytes that a task buffers before yielding a batch of files to Spark.
BATCH_BYTES = 32 << 20


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for small files. By default, Spark runs a listing task per upload and a read task per 32."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }


def stream_folder(
    root: Location, prefix: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``path, modification_time, length, content`` for each new file under ``root``, recursively.

    Paths appear as they do on disk, with the root replaced by ``prefix`` if one is given. Empty files, hidden files
    and files in hidden directories are skipped, and a path that has already been processed is not read again.
    """
    if not root.exists():
        raise FileNotFoundError(f"The source folder {root} does not exist.")
    reader = (
        root.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_READER_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    root_uri = root.qualified()
    relative_path = F.substr("path", F.lit(len(root_uri) + 1))
    return (
        reader.load(root.path)
        .filter(~is_hidden(relative_path))
        .select(
            F.concat(
                F.lit(root_uri if prefix is None else prefix), relative_path
            ).alias("path"),
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


class FileSystems:
    """Resolves plain paths and URIs inside a task, caching one file system connection per store."""

    def __init__(self):
        self._stores = {"": fs.LocalFileSystem()}

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        store_uri, path = re.fullmatch(
            r"(?s)(?:file:(?://)?|(\w+://[^/]*))?(.*)", location
        ).groups("")
        if store_uri not in self._stores:
            filesystem, bucket = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", store_uri)
            )
            self._stores[store_uri] = fs.SubTreeFileSystem(bucket or "/", filesystem)
        return self._stores[store_uri], path.lstrip("/") if store_uri else path

    def read(self, location: str) -> bytes:
        filesystem, path = self.resolve(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()


def is_readable_in_tasks(location: Location) -> bool:
    """Return whether task code can open this existing location. Some stores are only accessible to Spark's readers."""
    try:
        filesystem, path = FileSystems().resolve(location.qualified())
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def read_bytes(location: str) -> bytes:
    """Read a file's contents from inside a task."""
    return FileSystems().read(location)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads from inside a task."""
    filesystem, path = FileSystems().resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file inside a task via a hidden temporary file, so a failed task leaves no visible partial output."""
    filesystem, path = FileSystems().resolve(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def read_files(df: DataFrame, location: Column) -> DataFrame:
    """Add the file ``content`` at each row's location, or a ``read_error`` if the read fails. Supports streaming."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = FileSystems()
        for batch in batches:
            contents, errors, buffered_bytes = [], [], 0
            for end, uri in enumerate(batch["_location"].to_pylist(), start=1):
                content, error = _read_file(filesystems, uri)
                contents.append(content)
                errors.append(error)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= BATCH_BYTES or end == batch.num_rows:
                    chunk = batch.slice(end - len(contents), len(contents))
                    chunk = chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield chunk.append_column(
                        "read_error", pa.array(errors, pa.string())
                    )
                    contents, errors, buffered_bytes = [], [], 0

    uri_df = df.withColumn("_location", location)
    return uri_df.mapInArrow(
        read_partition, f"{uri_df.schema.toDDL()}, content binary, read_error string"
    ).drop("_location")


def _read_file(
    filesystems: FileSystems, location: str | None
) -> tuple[bytes | None, str | None]:
    try:
        return filesystems.read(location or ""), None
    except (OSError, ValueError) as error:
        return None, f"{type(error).__name__}: {error}"


def write_files(df: DataFrame, location: Column) -> int:
    """Write each row's ``content`` to a file at its location and return the number of files written.

    Locations must be unique so that task retries are idempotent. On local and mounted storage, each file's mtime is
    set to its ``modification_time``.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = FileSystems()
        for batch in batches:
            for uri, content, mtime_micros in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                filesystem, path = filesystems.resolve(uri)
                filesystem.create_dir(path.rpartition("/")[0])
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content)
                if isinstance(filesystem, fs.LocalFileSystem):
                    os.utime(path, ns=(mtime_micros * 1000, mtime_micros * 1000))
            yield pa.record_batch({"written": [batch.num_rows]})

    files_df = df.select(
        location.alias("location"),
        "content",
        F.unix_micros("modification_time").alias("micros"),
    )
    return (
        files_df.mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )
