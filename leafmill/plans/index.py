"""The persisted vector index and its create, sync and repair operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.embedding import Embedder, hashed_embedding
from leafmill.functions.vectors import DIMENSIONS, is_well_formed
from leafmill.operators.changes import get_live_rows
from leafmill.operators.entries import (
    SYNCED_COLUMNS,
    build_purge_plan,
    build_sync_plan,
    get_desired_entries,
)
from leafmill.operators.skew import build_key_prefilter
from leafmill.search.exact import nearest_entries
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize, materialize_observing
from leafmill.sources.tables import DELETED, KeyedTable
from leafmill.streaming.runner import run_available_batches

_ENTRY_COLUMNS = [
    "search_id string",
    "id bigint",
    "text string",
    "path string",
    "content_hash string",
]

# Prefiltering the index costs extra passes over the batch, so it only pays off above this index-to-batch size ratio.
_PREFILTER_RATIO = 3


class VectorIndex:
    """Vector index with one embedded entry per search key. Each update is a single atomic commit."""

    def __init__(
        self,
        location: Location,
        embed: Embedder = hashed_embedding,
        dimensions: int = DIMENSIONS,
        extra_columns: Sequence[str] = (),
    ):
        schema = ", ".join([*_ENTRY_COLUMNS, *extra_columns, "embedding array<float>"])
        self._lacks_vector = ~is_well_formed(F.col("embedding"), dimensions)
        unembedded_count = F.count_if(F.col("text").isNotNull() & self._lacks_vector)
        commit_metrics = {
            "unembedded": unembedded_count,
            "vectorless": F.count_if(self._lacks_vector),
        }
        self.table = KeyedTable(location, schema, ["search_id"], noting=commit_metrics)
        self.embed = embed
        self.dimensions = dimensions

    def exists(self) -> bool:
        return self.table.exists()

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        snapshot_size, *merge_sizes = [
            commit["row_count"] for commit in self.table.summaries()
        ] or [0]
        # Multiple merge commits need a shuffle anyway. Once they outgrow the snapshot, shuffling it too is cheaper.
        return (
            self.table.read_for_join()
            if len(merge_sizes) > 1 and sum(merge_sizes) > snapshot_size
            else self.table.read()
        )

    def size(self) -> int:
        """Return the number of entries, computed from the commit summaries."""
        snapshot, *merges = self.table.summaries() or [{"row_count": 0}]
        return snapshot["row_count"] + sum(
            merge["inserted"] - merge["removed"] for merge in merges
        )

    def search(self, questions_df: DataFrame, k: int) -> DataFrame:
        """Embed each ``question_id, text`` row with the index's embedder and return its k nearest entries."""
        if not self.exists():
            raise FileNotFoundError(f"There is no index at {self.table.location} yet.")
        embedded_df = questions_df.withColumn("embedding", self.embed(F.col("text")))
        return nearest_entries(embedded_df, self.entries(), k, self.dimensions)

    def adopt(self, entries_df: DataFrame) -> None:
        """Initialize the index from entries with precomputed embeddings, unless it already exists."""
        if not self.exists():
            self.table.replace(entries_df)

    def create(self, desired_df: DataFrame, position: dict) -> dict:
        """Embed and write the initial entries. Return the ``inserted``, ``updated`` and ``removed`` counts."""
        summary = self.table.replace(
            desired_df.withColumn("embedding", self.embed(F.col("text"))), position
        )
        return {"inserted": summary["row_count"], "updated": 0, "removed": 0}

    def plan(
        self, desired_df: DataFrame, stored_df: DataFrame, adding: bool = False
    ) -> DataFrame:
        """Diff the stored entries (all or part of the index) against the desired ones. See :func:`build_sync_plan`."""
        return build_sync_plan(
            desired_df, stored_df, self.embed, self.dimensions, adding
        )

    def apply(self, plan_df: DataFrame, position: dict | None = None) -> dict:
        """Merge a plan into the index, skipping unchanged rows. Return the same metrics as :meth:`create`."""
        action = F.col("action")
        return self.table.merge(
            plan_df.filter(action != "keep").withColumn(DELETED, action == "delete"),
            position,
            inserted=F.count_if(action == "insert"),
            updated=F.count_if(~action.isin("insert", "delete")),
            removed=F.count_if(action == "delete"),
        )

    def reconcile(self, gold_df: DataFrame, position: dict) -> DataFrame:
        """Sync the index to exactly match the given gold rows, and return the applied plan."""
        stored_df = self.entries()
        commit_number = self.table.next_number()
        plan_df = self.plan(get_desired_entries(gold_df), self.table.read_for_join())
        self.apply(plan_df, position)
        changed_df = self.table.read_commit(commit_number, plan_df.schema)
        unchanged_df = stored_df.join(
            changed_df.select("search_id"), "search_id", "left_anti"
        )
        return changed_df.unionByName(unchanged_df.withColumn("action", F.lit("keep")))

    def unembedded(self) -> DataFrame:
        """Return entries without a well-formed embedding, e.g. after a model outage. They are not searchable."""
        return self.entries().filter(self._lacks_vector)

    def count_unembedded(self) -> int:
        """Count :meth:`unembedded` entries. Scan the index only if any were written and it has merge commits."""
        commits = self.table.summaries()
        if not any(commit.get("unembedded", 1) for commit in commits):
            return 0
        if len(commits) == 1 and "vectorless" in commits[0]:
            return commits[0]["vectorless"]
        return self.unembedded().count()

    def embed_missing(self) -> int:
        """Retry embedding the :meth:`unembedded` entries, and return how many succeeded."""
        missing_count = self.count_unembedded()
        if not missing_count:
            return 0
        if missing_count > self.size() / 2:
            return self._embed_into_snapshot()
        retried_df = materialize(
            self.unembedded().withColumn("embedding", self.embed(F.col("text")))
        )
        return self.apply(
            retried_df.filter(~self._lacks_vector).withColumn(
                "action", F.lit("reembed")
            )
        )["updated"]

    def _embed_into_snapshot(self) -> int:
        """Backfill missing embeddings into a new snapshot, since a merge would make readers scan most entries twice."""
        retried_df = self.entries().withColumn(
            "fresh", self.embed(F.when(self._lacks_vector, F.col("text")))
        )
        is_repaired = self._lacks_vector & is_well_formed(
            F.col("fresh"), self.dimensions
        )
        updates = {
            "embedding": F.when(is_repaired, F.col("fresh")).otherwise(
                F.col("embedding")
            ),
            "mended": is_repaired,
        }
        df, counts = materialize_observing(
            retried_df.withColumns(updates).drop("fresh"), mended=F.count_if("mended")
        )
        if counts["mended"]:
            self.table.replace(df, self.table.position())
        return counts["mended"]

    def extend(
        self, new_gold_df: DataFrame, position: dict, row_count: int | None = None
    ) -> dict:
        """Upsert entries for rows appended to the gold table, creating the index if it does not exist.

        Each stored entry is already the top-ranked earlier row for its key, so earlier gold rows are not reread.
        Only entries for the incoming keys are shuffled, unless ``row_count`` is large relative to the index.
        """
        if not self.exists():
            return self.create(get_desired_entries(new_gold_df), position)
        if row_count is not None and row_count * _PREFILTER_RATIO >= self.size():
            stored_df = self.table.read_for_join()
        else:
            stored_df = self.table.read_for_join(
                build_key_prefilter(new_gold_df, ["search_id"])
            )
        return self.apply(
            self.plan(get_desired_entries(new_gold_df), stored_df, adding=True),
            position,
        )

    def create_from_feed(self, changes_df: DataFrame) -> None:
        """Create the index from the live gold rows of a change feed, unless it already exists."""
        if not self.exists():
            self.create(
                get_desired_entries(get_live_rows(changes_df)),
                _get_high_watermark(changes_df),
            )

    def sync_with_feed(self, changes_df: DataFrame) -> DataFrame:
        """Sync the index with the full change feed, also repairing stale entries. Return the applied plan."""
        return self.reconcile(
            get_live_rows(changes_df), _get_high_watermark(changes_df)
        )

    def catch_up(
        self, stream_df: DataFrame, read_feed: Callable[[], DataFrame]
    ) -> None:
        """Run an incremental :meth:`sync_with_feed` for the keys seen in the change stream since the last call.

        Those keys are recomputed from their full history, supplied by ``read_feed``. Progress is tracked by arrival
        rather than by commit version, so late, duplicate and out-of-order changes are safe.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            keys_df = batch_df.distinct()
            prefilter = build_key_prefilter(batch_df, ["search_id"])
            feed_df = read_feed()
            history_df = prefilter(
                feed_df.select(
                    "search_id", *SYNCED_COLUMNS, "change_type", "commit_version"
                )
            )
            # Apply the exact semi join last so it reuses the shuffle that the plan needs anyway.
            plan_inputs = get_desired_entries(
                get_live_rows(history_df)
            ), self.table.read(prefilter)
            plan_df = self.plan(
                *(df.join(keys_df, "search_id", "left_semi") for df in plan_inputs)
            )
            self.apply(plan_df, {"batch": batch_id} | _get_high_watermark(feed_df))

        run_available_batches(stream_df.select("search_id"), self.table, write_batch)

    def purge(self, removals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Repoint or delete the entries of removed files, and return the plan from :func:`build_purge_plan`."""
        stored_df = self.entries()
        plan_df = materialize(build_purge_plan(stored_df, removals_df, changes_df))
        self.apply(
            stored_df.join(plan_df, "search_id")
            .withColumn("path", F.col("new_path"))
            .drop("old_path", "new_path")
        )
        return plan_df


def _get_high_watermark(changes_df: DataFrame) -> dict:
    return (
        changes_df.agg(F.max("commit_version").alias("commit_version")).first().asDict()
    )
