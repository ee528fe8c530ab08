"""File lineage: detect moves and group copies and edits into families. Both are inferred from content hashes alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.paths import os_path
from leafmill.functions.times import MINUTE
from leafmill.operators.asof import find_adjacent_events
from leafmill.operators.components import connected_components
from leafmill.operators.files import get_earliest_versions
from leafmill.operators.skew import first_per_key, lookup_join
from leafmill.sources.staging import materialize


def detect_moves(
    versions: DataFrame, removals: DataFrame, tolerance_us: int = MINUTE
) -> DataFrame:
    """Return ``old_path, removed_at, new_path, content_hash`` for removals identified as moves.

    A move is a removal whose non-empty content appears under a new path within ``tolerance_us`` microseconds, before
    or after. The path closest in time is selected, with ties broken by the smallest path.
    """
    versions = materialize(
        versions.select("path", "modification_time", "length", "content_hash")
    )
    earliest = materialize(get_earliest_versions(versions))
    removed = materialize(_get_removed_contents(versions, earliest, removals))

    # A file cannot be its own move target. Keeping two paths per timestamp leaves a candidate at its own arrival
    # time, and probing just before and after that time finds the candidates that a self-match would mask.
    rank = F.row_number().over(
        Window.partitionBy("content_hash", "modification_time").orderBy("path")
    )
    arrivals = (
        earliest.withColumn("rank", rank)
        .filter(F.col("rank") <= 2)
        .groupBy("content_hash", F.col("modification_time").alias("at"))
        .agg(F.array(F.min("path"), F.max("path")).alias("event"))
    )
    around_arrival = [
        F.timestamp_micros(F.unix_micros("arrived_at") + offset) for offset in (-1, 1)
    ]
    probes = removed.withColumn("at", F.explode(F.array("removed_at", *around_arrival)))
    adjacent_arrivals = find_adjacent_events(probes, arrivals, "content_hash")
    candidates = (
        lookup_join(
            probes, adjacent_arrivals, ["content_hash", "at"], spread_by=["old_path"]
        )
        .select(
            "old_path",
            "removed_at",
            "content_hash",
            F.inline(F.array("before", "after")),
        )
        .select(
            "old_path",
            "removed_at",
            F.explode("event").alias("new_path"),
            "content_hash",
            F.abs(F.unix_micros("at") - F.unix_micros("removed_at")).alias("gap"),
        )
        .filter(
            (F.col("gap") <= tolerance_us) & (F.col("new_path") != F.col("old_path"))
        )
    )
    return first_per_key(
        candidates, ["old_path", "removed_at"], ["gap", "new_path"]
    ).drop("gap")


def _get_removed_contents(
    versions: DataFrame, earliest: DataFrame, removals: DataFrame
) -> DataFrame:
    """Return ``old_path, removed_at, content_hash, arrived_at`` for each removal of a non-empty file."""
    writes = versions.select(
        "path",
        F.col("modification_time").alias("at"),
        F.struct("content_hash", "length").alias("event"),
    )
    removal_events = removals.select(
        os_path(F.col("path")).alias("plain"), F.col("removed_at").alias("at")
    ).distinct()
    arrivals = earliest.select(
        os_path(F.col("path")).alias("plain"),
        "path",
        F.col("modification_time").alias("arrived_at"),
    )
    arrivals = arrivals.join(
        removal_events.select("plain").distinct(), "plain", "left_semi"
    )
    probes = lookup_join(removal_events, arrivals, ["plain"], spread_by=["at"])
    return (
        probes.join(find_adjacent_events(probes, writes, "path"), ["path", "at"])
        .filter(F.col("before.event.length") > 0)
        .select(
            F.col("path").alias("old_path"),
            F.col("at").alias("removed_at"),
            "before.event.content_hash",
            "arrived_at",
        )
    )


def group_file_families(versions: DataFrame) -> DataFrame:
    """Return ``path, family, family_size, newest_path``, grouping paths transitively by shared non-empty content.

    Families are connected components of a graph whose nodes are content hashes, linked when they occur under the
    same path. Copies add no edges, so content duplicated across many paths is still a single node.
    """
    nonempty_hash = F.when(F.col("length") > 0, F.col("content_hash")).alias("content")
    path_hashes = materialize(
        versions.groupBy("path", nonempty_hash).agg(
            F.max("modification_time").alias("newest")
        )
    )
    paths = path_hashes.groupBy("path").agg(
        F.min("content").alias("node"), F.max("newest").alias("newest")
    )

    hash_counts = path_hashes.groupBy("path").agg(
        F.min("content").alias("node"), F.count("content").alias("contents")
    )
    edges = lookup_join(
        path_hashes,
        hash_counts.filter(F.col("contents") > 1),
        ["path"],
        spread_by=["content"],
    )
    components = connected_components(
        edges.select(F.col("node").alias("left"), F.col("content").alias("right"))
    )

    # A path that has always been empty gets an isolated node. The prefix prevents collisions with content hashes.
    paths = paths.withColumn(
        "node", F.coalesce("node", F.concat(F.lit("path:"), "path"))
    )
    members = lookup_join(
        paths, components, ["node"], "left", spread_by=["path"]
    ).select("path", "newest", F.coalesce("component", "node").alias("component"))
    families = members.groupBy("component").agg(
        F.min("path").alias("family"),
        F.count("*").alias("family_size"),
        F.min_by("path", F.struct(-F.unix_micros("newest"), "path")).alias(
            "newest_path"
        ),
    )
    multi_path_families = families.filter(F.col("family_size") > 1)
    return lookup_join(
        members, multi_path_families, ["component"], "left", spread_by=["path"]
    ).select(
        "path",
        F.coalesce("family", "path").alias("family"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        F.coalesce("newest_path", "path").alias("newest_path"),
    )
