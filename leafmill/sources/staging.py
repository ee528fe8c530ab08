"""Materialize intermediate results in the shared directory so that they survive executor loss."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from leafmill.sources.locations import Location, scratch_folder

_WORD_BYTES = 8


class MeasuredDataFrame(NamedTuple):
    """A DataFrame with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int


def write_and_observe(
    rows: DataFrame, target: Location, *partition_by: str, **aggregates: Column
) -> dict:
    """Write new Parquet files and return the named aggregates, computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    observed_df.write.partitionBy(*partition_by).parquet(target.path)
    return observation.get


def store(rows: DataFrame, target: Location, **options: int | str) -> DataFrame:
    """Write the rows to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, truncating lineage and giving the planner a known size."""
    return store(rows, scratch_folder(rows.sparkSession) / "rows")


def materialize_observing(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregates."""
    target = scratch_folder(rows.sparkSession) / "rows"
    metrics = write_and_observe(rows, target, **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path), metrics


def measure(rows: DataFrame) -> MeasuredDataFrame:
    """Materialize and count the rows and estimate their in-memory size, which compressed Parquet sizes don't show."""
    rows, metrics = materialize_observing(
        rows, count=F.count("*"), size=_estimate_total_bytes(rows)
    )
    return MeasuredDataFrame(rows, metrics["count"], metrics["size"] or 0)


def measure_in_place(rows: DataFrame) -> MeasuredDataFrame:
    """Like :func:`measure`, but without writing, for rows that are already materialized."""
    count, size = rows.agg(F.count("*"), _estimate_total_bytes(rows)).first()
    return MeasuredDataFrame(rows, count, size or 0)


def _estimate_total_bytes(rows: DataFrame) -> Column:
    return F.sum(
        sum(_estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * word_bytes
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (MapType, VariantType)):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return word_bytes
    return word_bytes + F.coalesce(payload_bytes, F.lit(0))
