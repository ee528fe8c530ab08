"""As-of matching that avoids joining every probe to every event with the same key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.times import MINUTE, time_bucket


def find_adjacent_events(probes: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Find the previous and next event with the same key for each distinct ``(key, at)`` in ``probes``.

    Events have the columns ``key``, ``at`` and ``event``; timestamp ties resolve to the smallest event. The result
    adds ``before`` (the latest at or before the probe) and ``after`` (the earliest at or after it), each a
    ``struct(at, event)`` or null.

    Both sides are aggregated to one row per key and timestamp, and windows are partitioned by key and minute. Events
    in other minutes come from a per-minute summary, so a hot key is partitioned across its whole time range.
    """
    probe_times = probes.select(key, "at", F.lit(True).alias("asked"))
    timeline = (
        events.select(key, "at", F.struct("at", "event").alias("here"))
        .unionByName(probe_times, allowMissingColumns=True)
        .groupBy(key, "at")
        .agg(F.min("here").alias("here"), F.bool_or("asked").alias("asked"))
        .withColumn("minute", time_bucket(F.col("at"), MINUTE))
    )

    def running_window(partition_by: list[str], order_by, frame_end: int) -> Window:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )

    # Summary rows get a null timestamp, so they sort first within their minute in both directions.
    minute_summary = (
        timeline.groupBy(key, "minute")
        .agg(
            F.max("here").alias("latest"),
            F.min("here").alias("earliest"),
            F.bool_or("asked").alias("asked"),
        )
        .withColumn(
            "before", F.max("latest").over(running_window([key], F.asc("minute"), -1))
        )
        .withColumn(
            "after", F.min("earliest").over(running_window([key], F.desc("minute"), -1))
        )
        .filter("asked")
        .select(key, "minute", "before", "after")
    )
    return (
        timeline.select(
            key,
            "minute",
            "at",
            "asked",
            F.col("here").alias("before"),
            F.col("here").alias("after"),
        )
        .unionByName(minute_summary, allowMissingColumns=True)
        .withColumn(
            "before",
            F.max("before").over(
                running_window([key, "minute"], F.asc_nulls_first("at"), 0)
            ),
        )
        .withColumn(
            "after",
            F.min("after").over(
                running_window([key, "minute"], F.desc_nulls_first("at"), 0)
            ),
        )
        .filter("asked")
        .select(key, "at", "before", "after")
    )
