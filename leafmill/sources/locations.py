"""File and directory operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import get_ident

from pyspark.sql import SparkSession

# Scratch directories created in each active `scratch_scope`, keyed by thread ID. Unlike a context variable, a dict can
# be pickled, which matters because the whole module is pickled when a task references it.
_scoped_folders: dict[int, list[str]] = {}


class Location:
    """A path with the file system operations that jobs need beyond reading and writing DataFrames."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("A location is required, but none was given.")
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, as Spark's file sources report it."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename, failing if another writer has already created it."""
        fs, path = self._hadoop()
        if target.exists() or not fs.rename(path, target._hadoop()[1]):
            raise FileExistsError(f"Could not publish {self} as {target}.")

    def read_json(self) -> dict:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: dict) -> None:
        self.write_bytes(json.dumps(value, sort_keys=True).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small new file. An existing file is never overwritten."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def shared_folder(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach and which outlives them.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> Location:
    """Return the location of ``path`` if given, otherwise a unique location under the shared directory."""
    return (
        Location(spark, path)
        if path is not None
        else shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch directory under the shared directory. It is deleted when its scope or the application ends."""
    scratch_dir = output_folder(spark, None, "scratch")
    fs, path = scratch_dir._hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_folders.get(get_ident(), []).append(scratch_dir.path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block. Scopes cannot be nested."""
    _scoped_folders[get_ident()] = []
    try:
        yield
    finally:
        for scratch_dir in _scoped_folders.pop(get_ident()):
            fs, path = Location(spark, scratch_dir)._hadoop()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)
