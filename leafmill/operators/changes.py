"""Writing and reading the change feed of a gold table.

A *change key* is one ``(search_id, path)``. Its state is determined by its latest change, regardless of arrival order
or duplicates, so the same operators handle batches, streams and late-arriving rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.differences import change_kind
from leafmill.functions.times import utc_date
from leafmill.operators.intervals import OPEN_END, min_over_intervals
from leafmill.operators.skew import first_per_key

CHANGE_KEY = ["search_id", "path"]

# The gold columns included in each change record.
GOLD_COLUMNS = [
    "content_hash",
    "path",
    "id",
    "type",
    "page_id",
    "page_number",
    "search_id",
    "text",
]

# Columns that distinguish the changes of a hot key, used to salt skewed joins.
CHANGE_SALT_COLUMNS = ["path", "commit_version"]

# Change types that set a key's state, highest precedence first: a row deleted and written in one commit is kept.
_EFFECTIVE_CHANGE_TYPES = ["update_postimage", "insert", "delete"]

# Sketch sizes: distinct counts have a standard error of 0.8%, and quantiles have a rank error of at most 0.05%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000


def _precedence_order() -> list[Column | str]:
    """Return sort keys that put the latest change first, breaking ties by change type and then text."""
    type_rank = F.array_position(F.lit(_EFFECTIVE_CHANGE_TYPES), F.col("change_type"))
    return [F.bitwise_not("commit_version"), type_rank, "text"]


def _filter_effective_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_type").isin(_EFFECTIVE_CHANGE_TYPES))


def is_live() -> Column:
    """Return whether the row is still in the table after its latest change."""
    return F.col("change_type") != "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per change key, including deletes. Can be reapplied to merge partial results."""
    return first_per_key(
        _filter_effective_changes(changes), CHANGE_KEY, _precedence_order()
    )


def merge_with_history(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest change across both inputs for each incoming change key, using a single shuffle.

    ``gain`` is 1 if the key becomes live, -1 if it stops being live, and 0 otherwise.
    """
    is_history = F.col("earlier")
    combined = incoming.withColumn("earlier", F.lit(False)).unionByName(
        history.withColumn("earlier", F.lit(True))
    )
    was_live = F.min_by(
        is_live(), F.when(is_history, F.struct(*_precedence_order()[:2]))
    ).eqNullSafe(True)
    aggs = was_live.cast("int").alias("was_live"), F.bool_or(~is_history).alias(
        "touched"
    )
    latest = first_per_key(
        _filter_effective_changes(combined), CHANGE_KEY, _precedence_order(), *aggs
    ).filter("touched")
    return latest.select(
        *incoming.columns, (is_live().cast("int") - F.col("was_live")).alias("gain")
    )


def get_live_rows(changes: DataFrame) -> DataFrame:
    """Return the gold table that results from applying the changes."""
    return get_latest_changes(changes).filter(is_live())


def get_live_keys(changes: DataFrame) -> DataFrame:
    """Return only the ``search_id, path`` of :func:`get_live_rows`, without reading the text column."""
    last_write, last_delete = (
        F.max(F.when(cond, F.col("commit_version"))) for cond in (is_live(), ~is_live())
    )
    live = last_write >= F.coalesce(last_delete, last_write)
    return (
        _filter_effective_changes(changes)
        .groupBy(*CHANGE_KEY)
        .agg(live.alias("live"))
        .filter("live")
        .drop("live")
    )


def as_inserts(gold: DataFrame) -> DataFrame:
    """Convert gold rows to inserts, deduplicating each change key by its smallest text and then type."""
    return first_per_key(
        gold.select(*GOLD_COLUMNS), CHANGE_KEY, ["text", "type"]
    ).withColumn("change_type", F.lit("insert"))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes between two snapshots of the gold table. Keys whose text is unchanged are omitted."""

    def pack_snapshot(gold: DataFrame, side: str) -> DataFrame:
        return as_inserts(gold).select(*CHANGE_KEY, F.struct(*GOLD_COLUMNS).alias(side))

    def make_change(side: str, change_type: str) -> Column:
        return F.col(side).withField("change_type", F.lit(change_type))

    op = change_kind(F.col("old.text"), F.col("new.text"))
    changes = (
        F.when(op == "insert", F.array(make_change("new", "insert")))
        .when(op == "delete", F.array(make_change("old", "delete")))
        .when(
            op == "update",
            F.array(
                make_change("old", "update_preimage"),
                make_change("new", "update_postimage"),
            ),
        )
    )
    return (
        pack_snapshot(old, "old")
        .join(pack_snapshot(new, "new"), CHANGE_KEY, "full")
        .select(F.inline(changes))
    )


def get_net_changes_since(changes: DataFrame, version: int) -> DataFrame:
    """Return the net changes from commit ``version`` to the end of the feed, using a single aggregation."""
    live_text = F.when(is_live(), F.col("text"))
    sort_key = F.struct(*_precedence_order())
    op = change_kind(F.col("old_text"), F.col("new_text")).alias("op")
    return (
        _filter_effective_changes(changes)
        .groupBy(*CHANGE_KEY)
        .agg(
            F.min_by(
                live_text, F.when(F.col("commit_version") <= version, sort_key)
            ).alias("old_text"),
            F.min_by(live_text, sort_key).alias("new_text"),
            F.max("commit_version").alias("commit_version"),
        )
        .select(*CHANGE_KEY, op, "old_text", "new_text", "commit_version")
        .filter(F.col("op").isNotNull())
    )


def compute_index_effects(changes: DataFrame) -> DataFrame:
    """Return each commit's effect on the vector index as ``commit_version, inserted, updated, deleted, sync_needed``.

    A change key is live over intervals of versions, and a search key's entry at any version is its smallest live
    path. The boundaries of the entries' intervals are exactly where the index changes, so no snapshot is built.
    """
    effective_changes = _filter_effective_changes(changes).select(
        *CHANGE_KEY, "commit_version", "change_type", "text"
    )
    row_versions = first_per_key(
        effective_changes, [*CHANGE_KEY, "commit_version"], _precedence_order()
    )
    live_digest = F.when(is_live(), F.unhex(F.sha2("text", 256)))
    next_version = F.lead("start", default=OPEN_END).over(
        Window.partitionBy(*CHANGE_KEY).orderBy("start")
    )
    live_intervals = (
        row_versions.select(
            *CHANGE_KEY,
            F.col("commit_version").alias("start"),
            live_digest.alias("digest"),
        )
        .withColumn("end", next_version)
        .filter(F.col("digest").isNotNull())
    )
    entries = min_over_intervals(live_intervals, "search_id", ["path", "digest"])

    boundaries = F.create_map(
        F.lit("begins"), F.col("start"), F.lit("ends"), F.col("end")
    )
    is_start, is_end = F.col("begins"), F.col("ends")
    change_counts = (
        entries.select(
            "search_id", F.explode(boundaries).alias("edge", "commit_version")
        )
        .groupBy("search_id", "commit_version")
        .agg(
            *(
                F.bool_or(F.col("edge") == boundary).alias(boundary)
                for boundary in ("begins", "ends")
            )
        )
        .groupBy("commit_version")
        .agg(
            F.count_if(is_start & ~is_end).alias("inserted"),
            F.count_if(is_start & is_end).alias("updated"),
            F.count_if(is_end & ~is_start).alias("deleted"),
        )
    )
    commits = (
        changes.select("commit_version")
        .distinct()
        .join(change_counts, "commit_version", "left")
    )
    return commits.withColumn("sync_needed", F.col("inserted").isNotNull()).fillna(0)


def compute_insert_statistics(changes: DataFrame) -> DataFrame:
    """Estimate distinct keys, distinct contents and text length quantiles of inserts, per UTC month and for ``all``."""
    inserts = changes.filter(F.col("change_type") == "insert").select(
        F.left(utc_date(F.col("commit_timestamp")).cast("string"), F.lit(7)).alias(
            "month"
        ),
        "search_id",
        "content_hash",
        F.length("text").cast("bigint").alias("chars"),
    )

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS))

    stats = inserts.rollup("month").agg(
        F.count("*").alias("row_count"),
        approx_distinct("search_id").alias("distinct_keys"),
        approx_distinct("content_hash").alias("distinct_contents"),
        F.percentile_approx("chars", [0.5, 0.99], _QUANTILE_ACCURACY).alias("chars"),
    )
    return stats.select(
        F.coalesce("month", F.lit("all")).alias("period"),
        "row_count",
        "distinct_keys",
        "distinct_contents",
        F.col("chars")[0].alias("median_chars"),
        F.col("chars")[1].alias("p99_chars"),
    )
