"""Stream monitoring tables: hourly volume, upload bursts, parser latency and assistant status.

Each table is up to date after every batch, although its latest rows may still change. Output never waits for a
watermark, so the latest hour, burst or image is included, and late rows are counted by their event time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.filetypes import is_image
from leafmill.functions.times import HOUR, MINUTE, utc_floor
from leafmill.operators.assistants import get_assistant_status
from leafmill.operators.timing import (
    merge_bursts,
    join_first_replies,
    as_single_file_bursts,
)
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize, materialize_observing
from leafmill.sources.tables import DELETED, KeyedTable
from leafmill.streaming.runner import (
    run_available_batches,
    run_available_batches_stateful,
    upsert_updates,
)

_VERSION_KEY = ["path", "modification_time"]


def _deduplicate_versions(
    arrivals: DataFrame, watermark_delay: str | None
) -> DataFrame:
    """Drop duplicate file versions.

    With a ``watermark_delay`` such as ``"14 days"``, older versions are evicted from state and ignored if they arrive
    late. Without one, state is kept indefinitely.
    """
    return (
        arrivals.withWatermark("modification_time", watermark_delay)
        if watermark_delay
        else arrivals
    ).dropDuplicates(_VERSION_KEY)


def _materialize_with_time_bounds(
    df: DataFrame, event_time: Column, margin: int
) -> tuple[DataFrame, Column, Column]:
    """Materialize ``df`` and return it with its time bounds, widened by ``margin``, as literals for scan pruning."""
    micros = F.unix_micros(event_time)
    df, bounds = materialize_observing(
        df, first=F.min(micros) - margin, last=F.max(micros) + margin
    )
    return (
        df,
        F.timestamp_micros(F.lit(bounds["first"] or 0)),
        F.timestamp_micros(F.lit(bounds["last"] or 0)),
    )


def count_arrivals(
    arrivals: DataFrame, location: Location, watermark_delay: str | None = None
) -> KeyedTable:
    """Maintain the count, total size and maximum size of file versions per UTC hour and MIME type."""
    schema = "hour_start timestamp, mime_type string, files bigint, total_bytes bigint, largest_bytes bigint"
    table = KeyedTable(location, schema, ["hour_start", "mime_type"])
    hourly_stats = (
        _deduplicate_versions(
            arrivals.select(*_VERSION_KEY, "mime_type", "length"), watermark_delay
        )
        .groupBy(
            utc_floor(F.col("modification_time"), HOUR).alias("hour_start"), "mime_type"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            F.max("length").alias("largest_bytes"),
        )
    )
    upsert_updates(hourly_stats, table)
    return table


def track_bursts(
    arrivals: DataFrame,
    location: Location,
    max_gap: int = MINUTE,
    watermark_delay: str | None = None,
) -> KeyedTable:
    """Maintain one row per burst: a session of uploads to one folder with gaps of at most ``max_gap`` microseconds."""
    schema = "folder string, first_at timestamp, last_at timestamp, files bigint, total_bytes bigint"
    table = KeyedTable(location, schema, ["folder", "first_at"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.merge(merge_bursts(batch_df, max_gap), {"batch": batch_id})
            return
        batch_df, start, end = _materialize_with_time_bounds(
            batch_df, F.col("first_at"), max_gap
        )
        existing = table.read().filter(
            (F.col("last_at") >= start) & (F.col("first_at") <= end)
        )
        merged = materialize(merge_bursts(batch_df.unionByName(existing), max_gap))
        deletes = existing.join(merged, table.key, "left_anti").withColumn(
            DELETED, F.lit(True)
        )
        upserts = merged.subtract(existing).withColumn(DELETED, F.lit(False))
        table.merge(upserts.unionByName(deletes), {"batch": batch_id})

    versions = _deduplicate_versions(
        arrivals.select(*_VERSION_KEY, "length"), watermark_delay
    )
    run_available_batches_stateful(as_single_file_bursts(versions), table, write_batch)
    return table


def track_parse_latency(
    arrivals: DataFrame, replies: DataFrame, location: Location, max_wait: int = HOUR
) -> KeyedTable:
    """Maintain one row per image version with its first reply within ``max_wait`` microseconds, or nulls if none yet.

    A stream-stream join would pair every duplicate of an image, such as a logo, with every reply to it. Instead, each
    batch reads the stored images and replies near its time range and finds the next reply for each image.
    """
    schema = "path string, modification_time timestamp, content_hash string, reply_id bigint, wait_ms bigint"
    matches_table = KeyedTable(location / "matches", schema, _VERSION_KEY)
    reply_schema = "reply_id bigint, content_hash string, replied_at timestamp"
    replies_table = KeyedTable(location / "replies", reply_schema, ["reply_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, start, end = _materialize_with_time_bounds(
            batch_df, F.coalesce("modification_time", "replied_at"), max_wait
        )
        if not replies_table.has_batch(batch_id):
            new_replies = batch_df.filter(F.col("reply_id").isNotNull()).select(
                *replies_table.schema.names
            )
            replies_table.merge(new_replies.distinct(), {"batch": batch_id})
        existing = matches_table.read().filter(
            F.col("modification_time").between(start, end)
        )
        images = batch_df.filter(F.col("path").isNotNull()).unionByName(
            existing, allowMissingColumns=True
        )
        images = images.select(*_VERSION_KEY, "content_hash").distinct()
        matches = join_first_replies(
            images,
            replies_table.read().filter(F.col("replied_at").between(start, end)),
            max_wait,
        )
        matches_table.merge(
            matches.subtract(existing) if matches_table.exists() else matches,
            {"batch": batch_id},
        )

    images = arrivals.filter(is_image(F.col("mime_type"))).select(
        *_VERSION_KEY, "content_hash"
    )
    run_available_batches(
        images.unionByName(
            replies.select(*replies_table.schema.names), allowMissingColumns=True
        ),
        matches_table,
        write_batch,
    )
    return matches_table


def track_assistants(polls: DataFrame, location: Location) -> KeyedTable:
    """Maintain one status row per tile from a stream of polls that may arrive out of order."""
    schema = "tile_id bigint, poll_id bigint, fetched_at timestamp, action string, last_known_update_ms bigint"
    table = KeyedTable(location, schema, ["tile_id"])
    upsert_updates(get_assistant_status(polls), table)
    return table
