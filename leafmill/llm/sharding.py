"""Range sharding along a Hilbert curve over several metadata columns, so a filter on any of them can skip files.

Each column is quantised by the exact rank of its values. This preserves sort order, which file-level min/max statistics
rely on, and spreads skewed values over the grid. Only built-in functions are used. Rows that share a frequent value
are split by row key like any other range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm.columns import let, named
from leafmill.llm.hilbert import hilbert_index
from leafmill.llm.ordering import add_global_prefix_sums
from leafmill.sources.staging import materialize, materialize_observing

# Cell boundaries are embedded in the query plan as literals, so their number must stay small.
MAX_BITS = 12

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def fit_curve(df: DataFrame, dimensions: Sequence[str], bits: int = 8) -> Column:
    """Fit a grid of ``2**bits`` cells per dimension to ``df`` and return an expression for a row's Hilbert index.

    Dimensions may have any orderable type. Nulls map to the first cell.
    """
    if not 1 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 1 to {MAX_BITS}.")
    cells = F.array(*(_fit_cells(df, name, 1 << bits) for name in dimensions))
    return let(
        cells,
        lambda point: hilbert_index(
            [point[axis] for axis in range(len(dimensions))], bits
        ),
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the zero-based row number within the shard.

    Shard row counts differ by at most one. With ``weight``, each shard's sum of that column is instead within one row's
    weight of the mean; weights that are null or below 1 count as 1. All columns are shuffled, so pass only metadata,
    or use :func:`write_shards`.

    Ties on the curve are broken by ``key``, nulls first. Duplicate rows each get a slot. With fewer rows than shards,
    some shards are empty, and empty input returns no rows. Existing columns with the three output names are replaced.
    """
    df = materialize(df.drop(*_SHARD_COLUMNS))
    return _split_into_shards(
        df, fit_curve(df, dimensions, bits), num_shards, key, weight
    )


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    key: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Write new ``shard=N`` Parquet partitions in curve order, and return their :func:`shard_bounds`.

    Shard boundaries match :func:`assign_shards`, except that rows with the same key and curve index stay together.
    Boundaries are computed from the metadata alone, so the other columns are shuffled only once.
    """
    df = df.drop(*_SHARD_COLUMNS)
    metadata_df = materialize(
        df.select(*map(named, dict.fromkeys([key, *dimensions, weight or key])))
    )
    curve_index = fit_curve(metadata_df, dimensions, bits)
    sort_key = F.struct("curve_index", named(key).alias("key"))
    assigned_df = _split_into_shards(metadata_df, curve_index, num_shards, key, weight)
    first_rows = (
        assigned_df.filter(F.col("slot") == 0)
        .select("shard", sort_key.alias("place"))
        .orderBy("shard")
        .collect()
    )

    key_type = df.schema[key].dataType
    lower_bounds = [
        F.struct(
            F.lit(index).cast("bigint").alias("curve_index"),
            F.lit(first_key).cast(key_type).alias("key"),
        )
        for _, (index, first_key) in first_rows
    ]
    shard = _step_function(
        sort_key, lower_bounds, [shard_id for shard_id, _ in first_rows]
    )
    partitioned_df = df.withColumn("curve_index", curve_index).repartitionByRange(
        "curve_index", named(key)
    )
    sharded_df = partitioned_df.withColumn("shard", shard).sortWithinPartitions(
        "shard", "curve_index", named(key)
    )
    sharded_df.write.partitionBy("shard").parquet(path)
    return shard_bounds(
        df.sparkSession.read.schema(sharded_df.schema).parquet(path), dimensions
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and the ``min`` and ``max`` of every dimension."""
    bounds = (
        F.struct(
            F.min(named(name)).alias("min"), F.max(named(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def _split_into_shards(
    df: DataFrame, curve_index: Column, num_shards: int, key: str, weight: str | None
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_weight = (
        F.greatest(named(weight).cast("bigint"), F.lit(1)) if weight else F.lit(1)
    )
    indexed_df = df.select(F.struct("*"), curve_index, named(key), row_weight).toDF(
        "given", "curve_index", "key", "load"
    )
    indexed_df, metrics = materialize_observing(indexed_df, total=F.sum("load"))
    ranked_df = add_global_prefix_sums(
        indexed_df, ["curve_index", "key", "load"], rank=F.lit(1), before=F.col("load")
    )
    sharded_df = ranked_df.withColumn(
        "shard", _bucket_index(F.col("before"), metrics["total"], num_shards)
    )
    offsets_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = F.col("rank") - F.col("first_rank")
    return sharded_df.join(F.broadcast(offsets_df), "shard").select(
        "given.*", "curve_index", "shard", slot.alias("slot")
    )


def _fit_cells(df: DataFrame, dimension: str, num_cells: int) -> Column:
    """Return an expression that maps each value to a grid cell by the midpoint rank of its rows in sort order."""
    counts_df = df.groupBy(named(dimension).alias("value")).agg(
        F.count("*").alias("rows")
    )
    counts_df, metrics = materialize_observing(counts_df, total=F.sum("rows"))
    ranked_df = add_global_prefix_sums(
        counts_df, ["value"], before=F.col("rows")
    ).filter(F.col("value").isNotNull())
    cell = _bucket_index(
        F.col("before") + F.shiftright("rows", 1), metrics["total"], num_cells
    )
    boundary_rows = sorted(
        ranked_df.groupBy(cell.alias("cell"))
        .agg(F.min("value").alias("least"))
        .collect()
    )
    lower_bounds = [
        F.lit(row.least).cast(df.schema[dimension].dataType) for row in boundary_rows
    ]
    return _step_function(
        named(dimension), lower_bounds, [row.cell for row in boundary_rows]
    )


def _bucket_index(offset: Column, total: int | None, num_buckets: int) -> Column:
    """Map an offset within ``total`` to an equal-width bucket, using exact arithmetic to avoid rounding errors."""
    return F.call_function(
        "div", offset.cast("decimal(20)") * num_buckets, F.lit(total or 1)
    ).cast("int")


def _step_function(
    value: Column, lower_bounds: Sequence[Column], results: Sequence[int]
) -> Column:
    """Binary-search ascending ``lower_bounds`` for the last bound <= ``value``. Return its result, or 0 if none."""
    if not lower_bounds:
        return F.lit(0)
    bounds_array = F.array(*lower_bounds)
    insertion_point = F.aggregate(
        F.lit(
            [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
        ),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
    return F.lit([0, *results])[insertion_point]
