"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

A commit is a plain Parquet directory, written under ``pending`` and then renamed into ``commits``. Like streaming
checkpoints, this requires a file system with atomic renames and a single writer per table. Files are never
overwritten or deleted, so a DataFrame stays valid after later commits.
"""

from __future__ import annotations

import math
import operator
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from leafmill.settings import BYTES_PER_BATCH
from leafmill.sources.locations import Location
from leafmill.sources.staging import write_and_observe

# Tombstone column that distinguishes deletes from upserts in a merge.
DELETED = "deleted"

_COMMIT_FILE = "_commit.json"
_TAGS_FILE = "tags.json"
_AMENDMENT_PREFIX = "amendment-"


class _Table:
    def __init__(self, location: Location, schema: str, **tags: str):
        self.spark = location.spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.tags = tags
        self._commits = location / "commits"
        self._partition_by: tuple[str, ...] = ()

    @property
    def progress(self) -> Location:
        """Checkpoint location of the stream that writes this table, stored with the data to keep the two in sync."""
        return self.location / "progress"

    def create(self) -> None:
        """Create an empty table with its tags if it does not exist."""
        self._commits.make_folder()
        if self.tags and not (self.location / _TAGS_FILE).exists():
            (self.location / _TAGS_FILE).write_json(self.tags)

    def _write(self, rows: DataFrame, **metrics: Column) -> tuple[Location, dict]:
        pending_dir = self.location / "pending" / uuid.uuid4().hex
        if self._partition_by:
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            rows = rows.hint("rebalance", *self._partition_by)
        return pending_dir, write_and_observe(
            rows, pending_dir, *self._partition_by, row_count=F.count("*"), **metrics
        )

    def _publish(self, pending_dir: Location, name: str, summary: dict) -> None:
        self.create()
        (pending_dir / _COMMIT_FILE).write_json(summary)
        pending_dir.move_to(self._commits / name)

    def _summary(self, name: str) -> dict:
        return (self._commits / name / _COMMIT_FILE).read_json()

    def _read(self, names: list[str], schema: StructType) -> DataFrame:
        if not names:
            # An always-false filter tells the optimizer the relation is empty, so it can eliminate joins with it.
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*nulls).filter(F.lit(False))
        reader = self.spark.read.schema(schema)
        paths = [(self._commits / name).path for name in names]
        # Spark's partition discovery supports only one root path at a time.
        rows = (
            reduce(DataFrame.union, map(reader.parquet, paths))
            if self._partition_by
            else reader.parquet(*paths)
        )
        return rows.select(*schema.names)


class AppendTable(_Table):
    """An append-only table written in numbered batches. Writes are idempotent per batch ID."""

    def batches(self) -> list[int]:
        """Return the committed batch IDs in order."""
        return [int(name) for name in self._commits.names() if name.isdigit()]

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max(self.batches(), default=-1)

    def has_batch(self, batch: int) -> bool:
        return (self._commits / _zero_pad(batch)).exists()

    def summary(self, batch: int) -> dict:
        """Return the metrics recorded when the batch was written."""
        return self._summary(_zero_pad(batch))

    def append(self, rows: DataFrame, batch: int, **metrics: Column) -> dict:
        """Append the rows as the given batch and return its row count and any additional ``metrics``."""
        if self.has_batch(batch):
            return self.summary(batch)
        pending_dir, summary = self._write(rows.select(*self.schema.names), **metrics)
        summary["rows_so_far"] = self.row_count() + summary["row_count"]
        self._publish(pending_dir, _zero_pad(batch), summary)
        return summary

    def read(self, after: int = -1, before: float = math.inf) -> DataFrame:
        """Read the batches between two IDs, exclusive. To read incrementally, pass the previous ``last_batch``."""
        return self._read(
            [_zero_pad(batch) for batch in self.batches() if after < batch < before],
            self.schema,
        )

    def row_count(self) -> int:
        """Return the total number of appended rows, from commit metadata."""
        last_batch = self.last_batch()
        return self.summary(last_batch)["rows_so_far"] if last_batch >= 0 else 0

    def stream(
        self, in_parts: bool = True, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the committed rows as a stream for a downstream stage.

        Micro-batches are limited by ``files_per_batch`` if set, otherwise by size if ``in_parts`` is true. With
        neither, the whole backlog is read as one batch.
        """
        self.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif in_parts:
            reader = reader.option(
                "maxBytesPerTrigger", BYTES_PER_BATCH.value(self.spark)
            )
        return reader.parquet(self._commits.path)

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog as ``name``, with its tags as table properties."""
        self.create()
        location = _quote_sql_string(self._commits.qualified())
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        tags = ", ".join(
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in self.tags.items()
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"LOCATION {location} {f'TBLPROPERTIES ({tags})' if tags else ''}"
        )


class AmendableTable(AppendTable):
    """An :class:`AppendTable` with one row per ``key`` that supports updating a small number of rows.

    An updated row must have a higher ``version``. Streams and the registered catalog table see it as a new row.
    """

    def __init__(
        self, location: Location, schema: str, key: str, version: str, **tags: str
    ):
        super().__init__(location, schema, **tags)
        self.key = key
        self.version = version

    def amend(self, rows: DataFrame, **metrics: Column) -> dict:
        """Update rows by key and return their count and any ``metrics``. Empty input creates no commit."""
        pending_dir, summary = self._write(rows.select(*self.schema.names), **metrics)
        if summary["row_count"]:
            self._publish(
                pending_dir,
                _AMENDMENT_PREFIX + _zero_pad(len(self._amendments())),
                summary,
            )
        return summary

    def read(self, after: int = -1, before: float = math.inf) -> DataFrame:
        """Read the latest version of each row in the batches between two IDs, exclusive."""
        appended = super().read(after, before)
        amendments = self._amendments()
        if not amendments:
            return appended
        row = F.struct(*self.schema.names)
        latest = (
            self._read(amendments, self.schema)
            .groupBy(self.key)
            .agg(F.max_by(row, self.version).alias("amended"))
        )
        return (
            appended.join(latest, self.key, "left")
            .select(F.coalesce("amended", row).alias("row"))
            .select("row.*")
        )

    def _amendments(self) -> list[str]:
        return [
            name for name in self._commits.names() if name.startswith(_AMENDMENT_PREFIX)
        ]


class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Each merge writes only the changed rows.

    Reads apply the merges on top of the latest snapshot, and the table is compacted into a new snapshot after
    ``max_merges`` merges. Every commit records a *position*: a small dictionary that tracks how much of the source has
    been processed. Commit summaries include the aggregates in ``noting``, and files are partitioned by ``partition_by``.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: list[str],
        max_merges: int = 16,
        noting: Mapping[str, Column] | None = None,
        partition_by: tuple[str, ...] = (),
        **tags: str,
    ):
        super().__init__(location, schema, **tags)
        self.key = key
        self.max_merges = max_merges
        self._noting = noting or {}
        self._partition_by = partition_by

    def commits(self) -> list[str]:
        """Return the names of all commits, oldest first."""
        return self._commits.names()

    def exists(self) -> bool:
        return bool(self.commits())

    def position(self) -> dict:
        """Return the source position of the latest commit, or an empty dict if there are no commits."""
        commits = self.commits()
        return self._summary(commits[-1])["position"] if commits else {}

    def summaries(self) -> list[dict]:
        """Return the commit summaries of the latest snapshot and each subsequent merge."""
        return [self._summary(name) for name in self._in_force()]

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch of the source stream has already been applied."""
        return self.position().get("batch", -1) >= batch

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. Later commits do not affect the returned DataFrame.

        ``key_filter`` filters the stored rows by key before they are merged, so excluded rows are never shuffled.
        """
        active_commits = self._in_force()
        snapshot = key_filter(self._read(active_commits[:1], self.schema))
        merges = active_commits[1:]
        if not merges:
            return snapshot
        metadata_fields = [
            StructField(DELETED, BooleanType()),
            StructField("commit", LongType()),
        ]
        changes = key_filter(
            self._read(merges, StructType(self.schema.fields + metadata_fields))
        )
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        if len(merges) > 1:
            latest = F.max_by(
                F.struct(*(name for name in changes.columns if name not in self.key)),
                "commit",
            )
            changes = (
                changes.groupBy(*self.key)
                .agg(latest.alias("row"))
                .select(*self.key, "row.*")
            )
        return (
            changes.filter(~F.col(DELETED))
            .select(*self.schema.names)
            .unionByName(unchanged)
        )

    def read_for_join(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the same rows as :meth:`read`, optimized for a join or other operation that shuffles by key.

        Commits are scanned once, and the latest row per key is selected within that same shuffle. Each key has at most
        one row per commit, so there are no hot keys.
        """
        active_commits = self._in_force()
        if len(active_commits) < 2:
            return self.read(key_filter)
        commit = F.col("commit")
        merge_schema = (
            StructType([*self.schema]).add(DELETED, "boolean").add("commit", "long")
        )
        versions = key_filter(self._read(active_commits, merge_schema)).fillna(
            {"commit": 0, DELETED: False}
        )
        # Null keys never match, so a merge cannot replace a snapshot row with a null in its key.
        is_null_key_snapshot_row = (commit == 0) & reduce(
            operator.or_, map(F.isnull, self.key)
        )
        is_current = (
            commit == F.max(commit).over(Window.partitionBy(*self.key))
        ) | is_null_key_snapshot_row
        return (
            versions.withColumn("_live", is_current & ~F.col(DELETED))
            .filter("_live")
            .select(*self.schema.names)
        )

    def read_versions(self) -> DataFrame:
        """Read all row versions from the latest snapshot and subsequent merges, including superseded ones."""
        return self._read(self._in_force(), self.schema)

    def read_commit(self, commit_number: int, schema: StructType) -> DataFrame:
        """Read one commit, returning no rows if it does not exist. Merge commits retain all their input columns."""
        return self._read(
            [
                name
                for name in self.commits()
                if name.startswith(_zero_pad(commit_number))
            ],
            schema,
        )

    def replace(self, rows: DataFrame, position: dict | None = None) -> dict:
        """Replace the table contents with ``rows``, which must have unique keys, and return the write metrics."""
        pending_dir, summary = self._write(
            rows.select(*self.schema.names), **self._noting
        )
        self._publish(
            pending_dir,
            f"{_zero_pad(self.next_number())}-snapshot",
            summary | {"position": position or {}},
        )
        return summary

    def merge(
        self,
        changes: DataFrame,
        position: dict | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
        **metrics: Column,
    ) -> dict:
        """Upsert rows with unique keys, or delete those whose optional ``deleted`` column is true.

        Returns the row count of the changes and any additional ``metrics``. ``position`` defaults to the previous
        position. A merge that changes neither the rows nor the position of an existing table creates no commit.

        ``before_commit`` receives the staged changes and must read them before returning. If it raises, the merge is
        aborted.
        """
        commit_number = self.next_number()
        previous_position = self.position()
        position = previous_position if position is None else position
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if commit_number == 0:
            changes = changes.filter(~F.col(DELETED))
        versioned_changes = changes.withColumn(
            "commit", F.lit(commit_number).cast("bigint")
        )
        pending_dir, summary = self._write(versioned_changes, **self._noting, **metrics)
        if before_commit:
            before_commit(
                self.spark.read.schema(changes.schema).parquet(pending_dir.path)
            )
        if commit_number == 0 or summary["row_count"] or position != previous_position:
            name = (
                f"{_zero_pad(commit_number)}-{'merge' if commit_number else 'snapshot'}"
            )
            self._publish(pending_dir, name, summary | {"position": position})
        if commit_number >= self.max_merges and len(self._in_force()) > self.max_merges:
            self.replace(self.read(), position)
        return summary

    def superseded(self) -> list[Location]:
        """Return the commits older than the latest snapshot. They can be deleted once active readers have finished."""
        commits = self.commits()
        return [
            self._commits / name
            for name in commits[: len(commits) - len(self._in_force())]
        ]

    def next_number(self) -> int:
        """Return the next commit number. Uses the maximum, not the count, as superseded commits may be deleted."""
        return (
            max((int(name.partition("-")[0]) for name in self.commits()), default=-1)
            + 1
        )

    def _in_force(self) -> list[str]:
        commits = self.commits()
        return commits[
            max(
                (i for i, name in enumerate(commits) if name.endswith("snapshot")),
                default=0,
            ) :
        ]


def _zero_pad(number: int) -> str:
    return f"{number:010d}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
