"""Compute file arrival bursts and reply latency."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from leafmill.functions.paths import folder_of
from leafmill.functions.times import MILLISECOND, floor_div, time_bucket
from leafmill.operators.asof import find_adjacent_events
from leafmill.operators.skew import lookup_join


def as_single_file_bursts(versions: DataFrame) -> DataFrame:
    """Convert each version to a single-file burst: ``folder, first_at, last_at, files, total_bytes``."""
    return versions.select(
        folder_of(F.col("path")).alias("folder"),
        F.col("modification_time").alias("first_at"),
        F.col("modification_time").alias("last_at"),
        F.lit(1).cast("bigint").alias("files"),
        F.col("length").alias("total_bytes"),
    )


def merge_bursts(bursts: DataFrame, max_gap_us: int) -> DataFrame:
    """Sessionize bursts per folder, merging those that overlap or are at most ``max_gap_us`` microseconds apart.

    Bursts that start in the same time bucket of that length always merge, so they are pre-aggregated. Each folder's
    window partition then has at most one row per bucket, regardless of its file count.
    """

    def aggregate_bursts(groups: GroupedData) -> DataFrame:
        totals = groups.agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("files").alias("files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        return totals.drop("group")

    folder_window = Window.partitionBy("folder").orderBy("first_at")
    previous_end = F.max(F.unix_micros("last_at")).over(
        folder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        aggregate_bursts(
            bursts.groupBy(
                "folder", time_bucket(F.col("first_at"), max_gap_us).alias("group")
            )
        )
        .withColumn("opens", F.unix_micros("first_at") - previous_end > max_gap_us)
        .withColumn(
            "group",
            F.count_if("opens").over(
                folder_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return aggregate_bursts(sessionized.groupBy("folder", "group"))


def join_first_replies(
    files: DataFrame, replies: DataFrame, max_wait_us: int
) -> DataFrame:
    """Add ``reply_id, wait_ms`` of the first reply to each file's content within ``max_wait_us`` microseconds."""
    probes = files.withColumn("at", F.col("modification_time"))
    events = replies.select(
        "content_hash",
        F.col("replied_at").alias("at"),
        F.col("reply_id").alias("event"),
    )
    wait_us = F.unix_micros("after.at") - F.unix_micros("at")
    first_replies = (
        find_adjacent_events(probes, events, "content_hash")
        .filter(wait_us <= max_wait_us)
        .withColumns(
            {
                "reply_id": F.col("after.event"),
                "wait_ms": floor_div(wait_us, MILLISECOND),
            }
        )
        .drop("before", "after")
    )
    joined = lookup_join(
        probes, first_replies, ["content_hash", "at"], "left", spread_by=["path"]
    )
    return joined.select(*files.columns, "reply_id", "wait_ms")
