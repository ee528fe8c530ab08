"""Assistant discovery, knowledge freshness and refresh planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.polls import (
    SYNC_INTERVAL_MS,
    files_sources,
    knowledge_sources,
    last_update_ms,
    refresh_action,
)
from leafmill.operators.deployments import ASSISTANT_SUFFIX
from leafmill.operators.skew import last_per_key


def evaluate_polls(polls: DataFrame, interval_ms: int = SYNC_INTERVAL_MS) -> DataFrame:
    """Replace each poll's ``body`` with ``files_sources, last_update_ms, action``. Supports streaming DataFrames."""
    return (
        polls.withColumn("sources", files_sources(F.col("body")))
        .withColumns(
            {
                "files_sources": F.size("sources"),
                "last_update_ms": last_update_ms(F.col("sources")),
            }
        )
        .withColumn(
            "action",
            refresh_action(F.col("last_update_ms"), F.col("fetched_at"), interval_ms),
        )
        .drop("body", "sources")
    )


def get_assistant_status(polls: DataFrame) -> DataFrame:
    """Return one row per tile with its latest poll, that poll's action and the latest update reported by any poll.

    Both aggregates are maxima, so row order and duplicates don't matter. Streaming queries run in update mode.
    """
    return (
        evaluate_polls(polls)
        .groupBy("tile_id")
        .agg(
            F.max(F.struct("fetched_at", "poll_id", "action")).alias("latest"),
            F.max("last_update_ms").alias("last_known_update_ms"),
        )
        .select(
            "tile_id",
            "latest.poll_id",
            "latest.fetched_at",
            "latest.action",
            "last_known_update_ms",
        )
    )


def compute_source_statistics(polls: DataFrame) -> DataFrame:
    """Compute how often each tile's knowledge sources were observed and up to date, and their maximum staleness."""
    return (
        polls.select(
            "poll_id",
            "tile_id",
            "fetched_at",
            knowledge_sources(F.col("body")).alias("sources"),
        )
        .dropDuplicates(["poll_id"])
        .select("tile_id", "fetched_at", F.inline("sources"))
        .groupBy("tile_id", "kind", F.col("name").alias("source_name"))
        .agg(
            F.count("*").alias("sightings"),
            F.count_if("updated").alias("updated"),
            F.max("last_update_ms").alias("last_update_ms"),
            F.max(F.try_subtract(F.unix_millis("fetched_at"), "last_update_ms")).alias(
                "max_age_ms"
            ),
        )
    )


def _match_tiles_by_name(tiles: DataFrame) -> DataFrame:
    """Return ``assistant_name, ambiguous, tile_id`` for every assistant name contained in a tile name.

    Assistant names are snake case and share a suffix. The candidates are therefore the trailing substrings of the
    snake-case token that ends at each occurrence of that suffix, which turns a substring search into an equi-join.
    """
    name = F.col("tile_name")
    suffix = F.lit(ASSISTANT_SUFFIX)
    prefix = F.concat(
        F.call_function("substring_index", name, suffix, F.col("occurrence")), suffix
    )
    snake_case_token = F.reverse(F.regexp_extract(F.reverse(prefix), "^[a-z0-9_]*", 0))
    start_positions = F.sequence(
        F.lit(1), F.length("stretch") - len(ASSISTANT_SUFFIX) + 1
    )
    return (
        tiles.filter(name.contains(suffix))
        .withColumn(
            "occurrence", F.explode(F.sequence(F.lit(1), F.regexp_count(name, suffix)))
        )
        .withColumn("stretch", snake_case_token)
        .withColumn("start", F.explode(start_positions))
        .groupBy(F.substr("stretch", "start").alias("assistant_name"))
        .agg(
            (F.min("tile_id") < F.max("tile_id")).alias("ambiguous"),
            F.min("tile_id").alias("tile_id"),
        )
        .withColumn("tile_id", F.when(~F.col("ambiguous"), F.col("tile_id")))
    )


def plan_assistant_actions(
    deployments: DataFrame, tiles: DataFrame, polls: DataFrame
) -> DataFrame:
    """Add ``tile_id, last_update_ms, action`` to resolved deployments.

    The action is ``invalid``, ``create`` (no tile matches the name), ``ambiguous`` (multiple tiles match), or
    otherwise the refresh action for the tile's latest poll, given the deployment's sync interval.
    """
    evaluated_polls = evaluate_polls(polls).select(
        "tile_id", "fetched_at", "poll_id", "last_update_ms"
    )
    latest_polls = last_per_key(evaluated_polls, ["tile_id"], ["fetched_at", "poll_id"])
    matched_tiles = _match_tiles_by_name(tiles).join(
        deployments.select("assistant_name").distinct(), "assistant_name"
    )
    action = (
        F.when(~F.col("valid"), "invalid")
        .when(F.col("ambiguous").isNull(), "create")
        .when(F.col("ambiguous"), "ambiguous")
        .otherwise(
            refresh_action(
                F.col("last_update_ms"), F.col("fetched_at"), F.col("interval_ms")
            )
        )
    )
    joined = deployments.join(
        matched_tiles.join(latest_polls, "tile_id", "left"), "assistant_name", "left"
    )
    return joined.select(
        *deployments.columns, "tile_id", "last_update_ms", action.alias("action")
    )
