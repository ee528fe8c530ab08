"""Sync a vector index from a streaming change feed.

The latest change for each ``(search_id, path)`` pair is retained, including deletes. This prevents late rows from
overwriting newer ones and allows the next duplicate to be promoted when the smallest path is deleted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.embedding import Embedder, hashed_embedding
from leafmill.functions.vectors import DIMENSIONS
from leafmill.operators.changes import (
    CHANGE_SALT_COLUMNS,
    CHANGE_KEY,
    is_live,
    get_live_rows,
    merge_with_history,
)
from leafmill.operators.entries import SYNCED_COLUMNS
from leafmill.operators.skew import first_per_key, lookup_join, build_key_prefilter
from leafmill.plans.index import VectorIndex
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize
from leafmill.sources.tables import KeyedTable
from leafmill.streaming.runner import run_available_batches

_RESOLVED_CHANGES_SCHEMA = (
    "search_id string, path string, id bigint, text string, content_hash string, "
    "change_type string, commit_version bigint"
)


def sync_index_from_changes(
    changes: DataFrame,
    location: Location,
    embed: Embedder = hashed_embedding,
    dimensions: int = DIMENSIONS,
) -> VectorIndex:
    """Merge batches of possibly out-of-order changes into an index that tracks a ``live_paths`` count per entry.

    Only the ``(search_id, path)`` pairs in each batch are recomputed, and only changed entries are written.
    """
    history_table = KeyedTable(
        location / "decided_changes", _RESOLVED_CHANGES_SCHEMA, CHANGE_KEY
    )
    index = VectorIndex(
        location / "index", embed, dimensions, extra_columns=["live_paths bigint"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Superseded changes never outrank newer ones, so skip the shuffle needed to deduplicate the history.
        history = history_table.read_versions()
        resolved = merge_with_history(
            batch_df,
            (
                history.transform(build_key_prefilter(batch_df, CHANGE_KEY))
                if history_table.exists()
                else history
            ),
        )

        def update_index(staged: DataFrame) -> None:
            if not index.table.has_batch(batch_id):
                index.apply(
                    _plan_index_changes(
                        index,
                        staged,
                        history.union(staged.select(*history_table.schema.names)),
                    ),
                    {"batch": batch_id},
                )

        # Commit the history last, so a batch replayed after a restart sees it unchanged.
        history_table.merge(resolved, {"batch": batch_id}, before_commit=update_index)

    run_available_batches(
        changes.select(*history_table.schema.names), history_table, write_batch
    )
    return index


def _plan_index_changes(
    index: VectorIndex, changes: DataFrame, history: DataFrame
) -> DataFrame:
    """Plan the index updates for a batch's resolved changes. ``history`` must already include those changes."""
    candidates = _contenders(changes, F.when(is_live(), 1).otherwise(2), F.col("gain"))
    if not index.exists():
        return index.plan(_build_updated_entries(candidates), index.entries())
    stored_entries = materialize(_get_affected_entries(index, changes))
    target_entries = _build_updated_entries(
        candidates.union(_get_existing_candidates(stored_entries, history))
    )
    return index.plan(target_entries, stored_entries.select(*index.table.schema.names))


def _get_affected_entries(index: VectorIndex, changes: DataFrame) -> DataFrame:
    """Return the index entries whose keys appear in ``changes``.

    ``ended`` counts the key's deleted paths, and ``vacant`` is true if the entry's own path was deleted.
    """
    is_removed = F.col("gain") < 0
    removal_stats = changes.groupBy("search_id").agg(
        F.count_if(is_removed).alias("ended"),
        F.min(F.when(is_removed, F.col("path"))).alias("first_ended"),
    )
    # An entry holds the smallest live path for its key, so if that path was deleted, it is the smallest deleted path.
    is_path_deleted = F.coalesce(F.col("path") == F.col("first_ended"), F.lit(False))
    entries = index.table.read_for_join(
        build_key_prefilter(changes, ["search_id"])
    ).hint("merge")
    return (
        entries.join(removal_stats, "search_id")
        .withColumn("vacant", is_path_deleted)
        .drop("first_ended")
    )


def _get_existing_candidates(
    stored_entries: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the candidates that existed before this batch.

    A stored entry represents all duplicates of its key. They are looked up only if the entry's own path was deleted,
    so adding a duplicate of a hot key, such as a logo, processes one row instead of scanning all its duplicates.
    """
    is_path_deleted = F.col("vacant")
    keys_to_reassign = stored_entries.filter(
        is_path_deleted & (F.col("live_paths") > F.col("ended"))
    ).select("search_id")
    replacements = get_live_rows(
        lookup_join(
            history,
            keys_to_reassign,
            ["search_id"],
            "left_semi",
            spread_by=CHANGE_SALT_COLUMNS,
        )
    )
    stored_candidates = _contenders(
        stored_entries,
        F.when(is_path_deleted, 2).otherwise(1),
        F.col("live_paths"),
        is_stored=True,
    )
    return stored_candidates.union(_contenders(replacements, F.lit(0), F.lit(0)))


def _contenders(
    df: DataFrame, priority: Column, live_paths_delta: Column, is_stored: bool = False
) -> DataFrame:
    candidate_columns = (
        priority.alias("tier"),
        F.lit(is_stored).alias("is_stored"),
        live_paths_delta.alias("gain"),
    )
    return df.select("search_id", *SYNCED_COLUMNS, *candidate_columns)


def _build_updated_entries(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked candidate for each affected key that still has live paths."""
    # Replacements rank first and deleted paths last. For the same path, a change ranks ahead of the stored entry.
    top_candidates = first_per_key(
        candidates,
        ["search_id"],
        ["tier", "path", "is_stored"],
        F.sum("gain").alias("live_paths"),
    )
    return top_candidates.filter(F.col("live_paths") > 0)
