"""Partitioning of a vector index into cells of similar passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.matrices import to_matrix, to_vectors
from leafmill.functions.vectors import DIMENSIONS, is_usable
from leafmill.learning.kmeans import (
    improve,
    find_nearest_centres,
    select_seeds,
    unit_vectors,
)
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize
from leafmill.sources.tables import DELETED, KeyedTable

_SCHEMAS_FILE = "schemas.json"
_ASSIGNMENT_SCHEMA = "struct<cell:int,distance:double>"


class Partitioning(NamedTuple):
    """The non-empty cells as ``cell, entries, centre``, and the entries with their ``cell`` and ``distance``."""

    centres: DataFrame
    entries: DataFrame


class PartitioningStore:
    """Persists a partitioning as two tables: ``centres``, and ``entries`` partitioned by cell within each commit."""

    def __init__(self, location: Location):
        schemas = (location / _SCHEMAS_FILE).read_json()
        self.centres = location.spark.read.schema(schemas["centres"]).parquet(
            (location / "centres").path
        )
        self.table = _entry_table(location, schemas["entries"])

    @staticmethod
    def exist(location: Location) -> bool:
        return (location / _SCHEMAS_FILE).exists()

    @classmethod
    def save(cls, partitioning: Partitioning, location: Location) -> PartitioningStore:
        schemas = {
            name: table.schema.toDDL() for name, table in partitioning._asdict().items()
        }
        partitioning.centres.write.parquet((location / "centres").path)
        _entry_table(location, schemas["entries"]).replace(partitioning.entries)
        (location / _SCHEMAS_FILE).write_json(schemas)
        return cls(location)

    def read(self) -> Partitioning:
        """Read the current partitioning, recomputing cell sizes if a sync has modified the entries."""
        centres, entries = self.centres, self.table.read()
        if self.table.position():
            sizes = entries.groupBy("cell").agg(F.count("*").alias("entries"))
            centres = (
                centres.drop("entries").join(sizes, "cell").select(*centres.columns)
            )
        return Partitioning(centres, entries)

    def sync(self, plan: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
        """Apply an index sync plan, assigning new vectors to the nearest centre without updating the centres.

        Returns ``search_id, action, old_cell, new_cell, distance`` for the planned entries that had or have a valid
        vector. Only entries that differ from the stored ones are written, so applying a plan is idempotent.
        """
        cells = self.centres.toArrow()
        stored = self.table.read()
        centres = to_matrix(cells["centre"])
        data_cols = [
            name
            for name in stored.columns
            if name not in ("search_id", "cell", "distance")
        ]
        old = F.col("old")
        valid = is_usable(F.col("embedding"), dimensions)
        reuse = valid & F.col("embedding").eqNullSafe(old["embedding"])
        nearest = _assign_cell(
            F.when(valid & ~reuse, F.col("embedding")),
            centres,
            centres,
            cells["cell"].to_numpy(),
        )
        old_entries = stored.select(
            "search_id", F.struct(*data_cols, "cell", "distance").alias("old")
        )
        synced = materialize(
            plan.join(old_entries, "search_id", "left")
            .filter(valid | old.isNotNull())
            .withColumn(
                "new",
                F.when(reuse, F.struct("old.cell", "old.distance")).otherwise(nearest),
            )
            .select("search_id", "action", "old", *data_cols, "new.*")
        )

        new = F.when(
            F.col("cell").isNotNull(), F.struct(*data_cols, "cell", "distance")
        )
        changes = synced.filter(~new.eqNullSafe(old)).withColumn(DELETED, new.isNull())
        changes = changes.withColumn("cell", F.coalesce("cell", "old.cell")).select(
            *stored.columns, DELETED
        )
        if not changes.isEmpty():
            self.table.merge(changes, {"synced": True})
        cell_cols = old["cell"].alias("old_cell"), F.col("cell").alias("new_cell")
        return synced.select("search_id", "action", *cell_cols, "distance")


def partition(
    entries: DataFrame,
    n_cells: int = 64,
    unsettled: float = 0.025,
    dimensions: int = DIMENSIONS,
    most_passes: int = 1_000,
) -> Partitioning:
    """Cluster the valid entries until the fraction that would be reassigned is at most ``unsettled``.

    Each centre is exactly the mean of its cell's unit vectors, and ``distance`` is measured from it. Raises
    ``RuntimeError`` if clustering does not converge within ``most_passes`` iterations.
    """
    valid_entries = entries.filter(is_usable(F.col("embedding"), dimensions))
    assignment_centres = means = select_seeds(
        valid_entries, F.col("search_id"), n_cells
    )[None]
    sizes = np.zeros((1, 0), dtype=np.int64)
    if assignment_centres.size:
        means, sizes, _ = improve(valid_entries, assignment_centres)
        for _ in range(most_passes):
            next_means, next_sizes, n_reassigned = improve(
                valid_entries, means, assignment_centres
            )
            if n_reassigned <= unsettled * sizes.sum():
                break
            assignment_centres = means
            means = next_means
            sizes = next_sizes
        else:
            raise RuntimeError(
                f"The cells have not settled after {most_passes} passes."
            )

    cell_ids = np.arange(sizes.size, dtype=np.int32)
    centres = pa.table(
        {"cell": cell_ids, "entries": sizes[0], "centre": to_vectors(means[0])}
    )
    assignment = _assign_cell(
        F.col("embedding"), assignment_centres[0], means[0], cell_ids
    )
    assigned_entries = valid_entries.withColumn("_place", assignment).select(
        *valid_entries.columns, "_place.*"
    )
    return Partitioning(
        entries.sparkSession.createDataFrame(centres).filter(F.col("entries") > 0),
        assigned_entries,
    )


def _assign_cell(
    embedding: Column, centres: np.ndarray, means: np.ndarray, cell_ids: np.ndarray
) -> Column:
    """Return the nearest centre's ``cell`` and the ``distance`` to its mean; null for a null embedding or no cells."""
    if not len(cell_ids):
        return F.lit(None).cast(_ASSIGNMENT_SCHEMA)

    @F.arrow_udf(_ASSIGNMENT_SCHEMA)
    def assign(embeddings: pa.Array) -> pa.Array:
        not_null = embeddings.is_valid().to_numpy(zero_copy_only=False)
        cell = np.zeros(len(not_null), np.int32)
        distance = np.zeros(len(not_null))
        if not_null.any():
            vectors = unit_vectors(embeddings.drop_null())
            nearest = find_nearest_centres(vectors, centres)
            cell[not_null], distance[not_null] = cell_ids[nearest], np.linalg.norm(
                vectors - means[nearest], axis=1
            )
        return pa.StructArray.from_arrays(
            [cell, distance], ["cell", "distance"], mask=embeddings.is_null()
        )

    return assign(embedding)


def _entry_table(location: Location, schema: str) -> KeyedTable:
    return KeyedTable(
        location / "entries", schema, ["search_id"], partition_by=("cell",)
    )
