"""The change feed that a job publishes for its gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.operators.changes import as_inserts, diff_snapshots, get_live_rows
from leafmill.sources.inputs import SCHEMAS
from leafmill.sources.locations import Location
from leafmill.sources.tables import AppendTable


class GoldChangeFeed:
    """A change feed with the ``index_changes`` schema. Commits are numbered from 1 and record their gold offset."""

    def __init__(self, location: Location):
        self.table = AppendTable(location, SCHEMAS["index_changes"], quality="gold")

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        return max(self.table.last_batch(), 0)

    def read(self, after: int = 0) -> DataFrame:
        """Read the changes committed after the given version."""
        return self.table.read(after)

    def row_count(self, after: int = 0) -> int:
        """Return the row count of :meth:`read`, computed from commit metadata."""
        return sum(
            self.table.summary(version)["row_count"]
            for version in range(after + 1, self.version() + 1)
        )

    def only_grew(self, after: int) -> bool:
        """Return whether all commits after the given version are insert-only."""
        return not any(
            self.table.summary(version)["revisions"]
            for version in range(after + 1, self.version() + 1)
        )

    def publish(self, gold: AppendTable, generation: int) -> None:
        """Add a commit with what has changed since the last one, unless gold has not been written to since.

        Within a generation gold only gains paths, so its new batches are the changes and nothing is compared. A new
        generation is compared with what the feed has said so far.
        """
        version = self.version()
        current_offset = {"generation": generation, "gold_batch": gold.last_batch()}
        last_summary = (
            self.table.summary(version)
            if version
            else {"generation": generation, "gold_batch": -1}
        )
        if version and current_offset.items() <= last_summary.items():
            return
        if last_summary["generation"] == generation:
            changes = as_inserts(gold.read(after=last_summary["gold_batch"]))
        else:
            changes = diff_snapshots(get_live_rows(self.read()), gold.read())
        commit_cols = {
            "commit_version": F.lit(version + 1).cast("bigint"),
            "commit_timestamp": F.current_timestamp(),
        }
        offset_metadata = {name: F.lit(value) for name, value in current_offset.items()}
        revision_count = F.count_if(F.col("change_type") != "insert")
        self.table.append(
            changes.withColumns(commit_cols),
            version + 1,
            revisions=revision_count,
            **offset_metadata
        )
