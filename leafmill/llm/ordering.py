"""Distributed prefix sums over ordered data that is too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.sources.staging import materialize


def add_prefix_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over the preceding rows of the same group.

    Rows are ordered by ``bucket_col`` and then by ``order_cols``. Each bucket is summed independently and only bucket
    totals are combined, so a group of any size is spread over many tasks. Group and bucket columns must not be null.
    """
    keys = [*group_cols, bucket_col]
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = rows.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets_df = totals_df.select(
        *keys,
        *(F.sum(name).over(bucket_window).alias(f"{name}_carried") for name in values),
    )
    prefix_sums = (
        (
            F.zeroifnull(f"{name}_carried")
            + F.zeroifnull(F.sum(value).over(row_window))
        ).alias(name)
        for name, value in values.items()
    )
    return rows.join(offsets_df, keys).select(*rows.columns, *prefix_sums)


def assign_range_buckets(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add an ascending range bucket id, ``stretch``. Buckets have similar row counts, even with skewed values.

    Range boundaries are sampled, so the result is materialised to give every downstream step the same buckets.
    """
    return materialize(
        rows.repartitionByRange(*order_cols).withColumn(
            "stretch", F.spark_partition_id()
        )
    )


def add_global_prefix_sums(
    rows: DataFrame, order_cols: Sequence[str], **values: Column
) -> DataFrame:
    """Apply :func:`add_prefix_sums` to all rows as a single group."""
    return add_prefix_sums(
        assign_range_buckets(rows, order_cols), [], "stretch", order_cols, **values
    ).drop("stretch")
