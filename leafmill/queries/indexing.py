"""Queries for the gold table's change feed and for vector index maintenance."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.embedding import TEXT_DIMENSIONS, embed_tokens
from leafmill.functions.text import tokens
from leafmill.operators.audits import find_invalid_embeddings
from leafmill.operators.changes import (
    CHANGE_KEY,
    get_net_changes_since,
    compute_index_effects,
    compute_insert_statistics,
    get_live_rows,
)
from leafmill.operators.deployments import INDEX_NAME
from leafmill.operators.entries import find_unembedded_texts, get_desired_entries
from leafmill.plans.index import VectorIndex
from leafmill.sources.inputs import read_input, stream_input
from leafmill.sources.locations import output_folder


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "index_changes")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "index_entries")


def _open_index(spark: SparkSession, out: str | None) -> VectorIndex:
    return VectorIndex(output_folder(spark, out, "vector_index") / INDEX_NAME)


def replay_change_feed(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 2, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a point-in-time snapshot of the gold table as of ``moment``."""
    df = get_live_rows(
        _changes(spark, data_dir)
        .filter(F.col("commit_timestamp") <= moment)
        .drop("commit_timestamp")
    )
    return df.select(
        *CHANGE_KEY,
        "content_hash",
        "id",
        "type",
        "page_id",
        "page_number",
        "text",
        "commit_version"
    )


def net_changes(
    spark: SparkSession, data_dir: str, since_version: int = 1800
) -> DataFrame:
    """Return the net changes that a consumer at ``since_version`` must apply to catch up."""
    return get_net_changes_since(_changes(spark, data_dir), since_version)


def conditional_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each commit changes the index, so that no-op syncs can be skipped."""
    return compute_index_effects(_changes(spark, data_dir))


def approx_index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key counts, document counts and passage lengths, per month and overall, for index sizing."""
    return compute_insert_statistics(_changes(spark, data_dir))


def create_vector_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create the index from the change feed unless it exists, and return its entries."""
    index = _open_index(spark, out)
    index.create_from_feed(_changes(spark, data_dir))
    return index.entries()


def sync_vector_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync a copy of the input entries with the change feed, and return the action for each key."""
    index = _open_index(spark, out)
    index.adopt(_entries(spark, data_dir))
    return index.sync_with_feed(_changes(spark, data_dir))


def catch_up_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run an incremental sync: create the index if it is missing, otherwise recompute only keys with new changes."""
    index = _open_index(spark, out)
    index.catch_up(
        stream_input(spark, data_dir, "index_changes"),
        lambda: _changes(spark, data_dir),
    )
    return index.entries()


def purge_removed_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Purge removed files from a copy of the input entries, and return the action for each affected entry."""
    index = _open_index(spark, out)
    index.adopt(_entries(spark, data_dir))
    return index.purge(
        read_input(spark, data_dir, "file_removals"), _changes(spark, data_dir)
    )


def embed_text(
    spark: SparkSession, data_dir: str, dimensions: int = TEXT_DIMENSIONS
) -> DataFrame:
    """Re-embed every entry using signed feature hashing of its tokens. No model service is required."""
    words = F.col("words")
    return (
        _entries(spark, data_dir)
        .withColumn("words", tokens(F.col("text")))
        .withColumns(
            {
                "token_count": F.size(words).cast("bigint"),
                "embedding": embed_tokens(words, dimensions),
            }
        )
        .select("search_id", "token_count", "embedding")
    )


def embedding_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct texts that need embedding because no entry has a usable vector for them."""
    return find_unembedded_texts(
        get_desired_entries(get_live_rows(_changes(spark, data_dir))),
        _entries(spark, data_dir),
    )


def validate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose embedding is missing, malformed or not of unit length."""
    return find_invalid_embeddings(_entries(spark, data_dir))
