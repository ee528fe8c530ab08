"""Deduplicate a stream of file arrivals by content hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.times import DAY, utc_date, utc_floor
from leafmill.sources.locations import Location
from leafmill.sources.tables import AppendTable
from leafmill.streaming.runner import (
    append_first_per_key,
    run_available_batches,
    run_available_batches_stateful,
)


def record_new_contents(arrivals: DataFrame, location: Location) -> AppendTable:
    """Append one row per new content hash, deduplicating across the stream's entire history."""
    table = AppendTable(
        location,
        "content_hash string, length bigint, path string, modification_time timestamp",
    )
    append_first_per_key(
        arrivals.select(*table.schema.names),
        table,
        "content_hash",
        ["modification_time", "path"],
    )
    return table


def record_daily_contents(
    arrivals: DataFrame, location: Location, watermark_delay: str = "2 days"
) -> AppendTable:
    """Append one row per content hash and UTC day. A day's state expires after ``watermark_delay`` in event time.

    Each batch is pre-aggregated to one row per content hash and day, which also reduces skew from hot keys. All rows
    staged by a run are then deduplicated in one stateful batch, so the watermark does not depend on batch boundaries.
    Only rows more than ``watermark_delay`` behind an earlier run's rows are dropped as late; their count is logged.
    """
    staging_table = AppendTable(
        location / "gathered",
        "content_hash string, day timestamp, length bigint, path string",
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = utc_floor(F.col("modification_time"), DAY).alias("day")
        staging_table.append(
            batch_df.groupBy("content_hash", day, "length").agg(
                F.min("path").alias("path")
            ),
            batch_id,
        )

    run_available_batches(
        arrivals.select("content_hash", "modification_time", "length", "path"),
        staging_table,
        stage_batch,
    )

    table = AppendTable(
        location, "content_hash string, arrival_day date, length bigint, path string"
    )
    deduplicated = (
        staging_table.stream(in_parts=False)
        .withWatermark("day", watermark_delay)
        .dropDuplicates(["content_hash", "day"])
    )
    run_available_batches_stateful(
        deduplicated.withColumn("arrival_day", utc_date(F.col("day"))),
        table,
        table.append,
    )
    return table
