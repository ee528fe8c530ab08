"""Computing the desired state of the vector index and diffing it against the stored entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.embedding import Embedder
from leafmill.functions.paths import os_path
from leafmill.functions.vectors import DIMENSIONS, is_usable, is_well_formed
from leafmill.operators.changes import CHANGE_SALT_COLUMNS, CHANGE_KEY, get_live_keys
from leafmill.operators.skew import first_per_key, lookup_join
from leafmill.sources.staging import measure

# The non-key columns that the index copies from the gold table.
SYNCED_COLUMNS = ["id", "text", "path", "content_hash"]

# Deduplication order: the first gold row for each key becomes its index entry.
_ENTRY_ORDER = ["path", "text"]


def get_desired_entries(gold: DataFrame) -> DataFrame:
    """Deduplicate gold rows by search key, keeping the smallest path and then text, and add a ``copies`` count."""
    candidates = gold.select("search_id", *SYNCED_COLUMNS)
    return first_per_key(
        candidates, ["search_id"], _ENTRY_ORDER, F.count("*").alias("copies")
    )


def build_sync_plan(
    desired: DataFrame,
    stored: DataFrame,
    embed: Embedder,
    dimensions: int = DIMENSIONS,
    upsert_only: bool = False,
) -> DataFrame:
    """Return ``search_id, action``, the desired columns and ``embedding`` for every desired or stored key.

    The action is ``insert``, ``delete``, ``reembed`` (changed text or a malformed vector), ``update`` or ``keep``.
    Only ``insert`` and ``reembed`` texts are embedded; ``update`` and ``keep`` rows reuse their stored vector.

    With ``upsert_only``, the desired entries are merged into the stored ones: only their keys are planned, and a
    stored entry is kept unless the new one has a smaller path, or the same path and a smaller text.
    """
    synced_columns = [
        name for name in stored.columns if name not in ("search_id", "embedding")
    ]
    new, old = F.col("new"), F.col("old")
    how = "left" if upsert_only else "full"
    # Vectors take far more memory than their file sizes suggest, so the stored entries are never broadcast.
    joined = desired.select("search_id", F.struct(*synced_columns).alias("new")).join(
        stored.select(
            "search_id", F.struct(*synced_columns).alias("old"), "embedding"
        ).hint("merge"),
        "search_id",
        how,
    )
    if upsert_only:
        old_sort_key, new_sort_key = (
            F.struct(*(side[name] for name in _ENTRY_ORDER)) for side in (old, new)
        )
        joined = joined.withColumn(
            "new",
            F.when(old.isNull() | (new_sort_key < old_sort_key), new).otherwise(old),
        )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(
            (new["text"] != old["text"])
            | ~is_well_formed(F.col("embedding"), dimensions),
            "reembed",
        )
        .when(new != old, "update")
        .otherwise("keep")
    )
    new_embedding = embed(
        F.when(F.col("action").isin("insert", "reembed"), new["text"])
    )
    embedding = F.when(
        F.col("action").isin("update", "keep"), F.col("embedding")
    ).otherwise(new_embedding)
    return joined.withColumn("action", action).select(
        "search_id", "action", "new.*", embedding.alias("embedding")
    )


def find_unembedded_texts(desired: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the distinct desired texts that have no usable stored vector. Texts are compared by hash."""
    text_hash = F.sha2("text", 256).alias("text_hash")
    embedded_hashes = stored.filter(is_usable(F.col("embedding"))).select(text_hash)
    return (
        desired.select(
            text_hash, F.length("text").cast("bigint").alias("characters"), "search_id"
        )
        .unionByName(
            embedded_hashes.withColumn("covered", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("text_hash")
        .agg(
            F.max("characters").alias("characters"),
            F.count("search_id").alias("entries"),
            F.min("search_id").alias("first_search_id"),
            F.count("covered").alias("covering"),
        )
        .filter(F.col("covering") == 0)
        .drop("covering")
    )


def build_purge_plan(
    stored: DataFrame, removals: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return ``search_id, old_path, new_path, action`` for entries whose file was removed.

    The action is ``repoint`` if the change feed has a live copy that was not also removed, otherwise ``delete``.
    """
    normalized_path = os_path(F.col("path")).alias("plain")
    removed = measure(removals.select(normalized_path).distinct())

    def join_removals(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.select(*CHANGE_KEY, normalized_path),
            removed,
            ["plain"],
            how,
            spread_by=["search_id"],
        )

    affected = measure(
        join_removals(stored, "left_semi").select(
            "search_id", F.col("path").alias("old_path")
        )
    )
    live_keys = get_live_keys(
        lookup_join(
            changes, affected, ["search_id"], "left_semi", spread_by=CHANGE_SALT_COLUMNS
        )
    )
    replacement_paths = (
        join_removals(live_keys, "left_anti")
        .groupBy("search_id")
        .agg(F.min("path").alias("new_path"))
    )
    action = F.when(F.col("new_path").isNull(), "delete").otherwise("repoint")
    return affected.rows.join(replacement_paths, "search_id", "left").withColumn(
        "action", action
    )
