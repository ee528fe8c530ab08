"""Parsing of assistant status responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.variants import (
    field,
    is_non_empty_object,
    parse_document,
    string_value,
    integer_value,
)

# The state of a knowledge source whose last sync has finished.
UPDATED = "KNOWLEDGE_SOURCE_STATE_UPDATED"

# Maximum staleness of an assistant's files unless its deployment overrides it: 23.5 hours, just under a daily schedule.
SYNC_INTERVAL_MS = 84_600_000

_SOURCES = "$.knowledge_assistant.knowledge_sources"
_SOURCE_FIELDS = "files_source:variant,index_source:variant,state:string,last_successful_update_timestamp_ms:variant"


def knowledge_sources(body: Column) -> Column:
    """Return ``struct(kind, name, updated, last_update_ms)`` for each files or index source in a response.

    A malformed response gives an empty array. ``last_update_ms`` is null unless the timestamp is a non-zero integer.
    """

    def parse_source(source: Column) -> Column:
        files = source["files_source"]
        index = source["index_source"]
        name = string_value(
            field(F.when(is_non_empty_object(files), files).otherwise(index), "$.name")
        )
        return F.struct(
            F.when(is_non_empty_object(files), "files")
            .when(is_non_empty_object(index), "index")
            .alias("kind"),
            F.coalesce(name, F.lit("")).alias("name"),
            source["state"].eqNullSafe(UPDATED).alias("updated"),
            _null_if_zero(
                integer_value(source["last_successful_update_timestamp_ms"])
            ).alias("last_update_ms"),
        )

    raw_sources = F.try_variant_get(
        parse_document(body), _SOURCES, f"array<struct<{_SOURCE_FIELDS}>>"
    )
    valid_sources = F.filter(
        F.transform(raw_sources, parse_source),
        lambda source: source["kind"].isNotNull(),
    )
    return F.coalesce(valid_sources, F.array())


def _null_if_zero(number: Column) -> Column:
    return F.when(number != 0, number)


def files_sources(body: Column) -> Column:
    """Return the file-based knowledge sources in a response. Index sources are synced by their index."""
    return F.filter(knowledge_sources(body), lambda source: source["kind"] == "files")


def last_update_ms(sources: Column) -> Column:
    """Return the latest successful update time, or null if there are no sources or any has not finished syncing."""
    all_updated = F.forall(
        sources, lambda source: source["updated"] & source["last_update_ms"].isNotNull()
    )
    return F.when(all_updated, F.array_max(sources["last_update_ms"]))


def refresh_action(
    last_update: Column, now: Column, interval_ms: Column | int = SYNC_INTERVAL_MS
) -> Column:
    """Return ``sync`` if the last update is older than the interval, ``unknown`` if it is null, otherwise ``skip``."""
    is_stale = last_update < F.unix_millis(now) - interval_ms
    return (
        F.when(last_update.isNull(), "unknown").when(is_stale, "sync").otherwise("skip")
    )
