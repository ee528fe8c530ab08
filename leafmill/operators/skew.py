"""Skew-resistant aggregations and joins for data with hot keys, such as the content hash of a company logo."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.settings import BROADCAST_BYTES, ROWS_PER_SALT_BUCKET, SHUFFLE_PARTITIONS
from leafmill.sources.staging import MeasuredDataFrame, measure

# Any key outside the 10,000 most frequent accounts for under 0.01% of the rows and does not need salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000


def fits_broadcast(measured: MeasuredDataFrame) -> bool:
    """Return whether the measured size is within the broadcast threshold."""
    return measured.size <= BROADCAST_BYTES.value(measured.rows.sparkSession)


def repartition_across_cores(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition rows with distinct keys across all cores, before work that is expensive relative to their size."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS, "1")),
    )
    # Hash the key, or Spark would reuse an earlier shuffle on the same key and coalesce its small partitions.
    return rows.repartition(num_partitions, F.xxhash64(*key))


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the row with the smallest ``order_by`` for each key, plus any aggregates over all rows of the key.

    Unlike a window function, an aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _select_row_per_key(F.min_by, rows, key, order_by, extra_aggs)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the largest ``order_by``."""
    return _select_row_per_key(F.max_by, rows, key, order_by, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in key))
    aggregated = rows.groupBy(*key).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    columns = [name if name in key else f"_row.{name}" for name in rows.columns]
    return aggregated.select(*columns, *aggregated.columns[len(key) + 1 :])


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MeasuredDataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key. Supports inner and all left joins.

    The lookup table is materialized and measured first. If it is small, it is broadcast to avoid shuffling ``rows``.
    Otherwise each hot key is salted with a hash of ``spread_by``, which should distinguish rows within a key, and
    its lookup rows are replicated to each salt bucket. Salting requires an extra scan of the keys to find hot ones.
    """
    measured = lookup if isinstance(lookup, MeasuredDataFrame) else measure(lookup)
    if fits_broadcast(measured):
        return rows.join(F.broadcast(measured.rows), list(key), how)
    return _salted_join(rows, measured.rows, list(key), how, spread_by)


def build_key_prefilter(
    target_keys: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-shuffle filter for rows matching ``target_keys``. False positives must be removed downstream.

    The filter is a broadcast semi join on key hashes, so it needs no shuffle. It is a no-op if the hashes are too
    large to broadcast.
    """
    hashes = measure(target_keys.select(F.xxhash64(*key).alias("_hash")).distinct())
    if not fits_broadcast(hashes):
        return lambda rows: rows
    return lambda rows: rows.join(
        F.broadcast(hashes.rows), F.xxhash64(*key) == F.col("_hash"), "left_semi"
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    rows_per_bucket = ROWS_PER_SALT_BUCKET.value(rows.sparkSession)
    hot_keys = F.broadcast(
        rows.groupBy(*key)
        .agg(
            F.least(
                F.ceil(F.count("*") / rows_per_bucket), F.lit(_MAX_SALT_BUCKETS)
            ).alias("_shares")
        )
        .filter(F.col("_shares") > 1)
        .orderBy(F.desc("_shares"), *key)
        .limit(_MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("_shares", F.lit(1))
    # Null join keys never match, so any salt is safe. Spread these rows across partitions to avoid skew.
    has_null_key = reduce(operator.or_, map(F.isnull, key))
    salt = F.xxhash64(*spread_by)
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_share", F.when(has_null_key, salt).otherwise(F.pmod(salt, num_buckets))
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    joined = salted.drop("_shares").join(
        replicated.drop("_shares").hint("merge"), [*key, "_share"], how
    )
    return joined.drop("_share")
