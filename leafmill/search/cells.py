"""A two-level inverted file (IVF) index: entries are clustered into small cells, and cells are grouped into regions.

A query is compared with all region centroids, then with the cell centroids in its nearest regions, and then with the
entries in its nearest cells. Only the region centroids are broadcast without a size check: they grow with the square
root of the index size, and take 128 MB for a trillion entries. Cells are stored in a table, so each can stay small
however large the index is.

Queries and entries have an ``embedding`` and an ``owner``, a numeric ID for a document or an entry. A query never
matches entries with the same owner.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafmill.functions.matrices import (
    sum_by_label,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from leafmill.functions.vectors import is_usable
from leafmill.learning.kmeans import (
    iter_affinities,
    improve,
    find_nearest_centres,
    select_random_seeds,
    unit_vectors,
)
from leafmill.search.matching import (
    FEATURES,
    Ranking,
    with_feature_struct,
    find_top_matches_by_group,
    cosine,
    rank_matches,
)
from leafmill.search.probing import QueryBlock, Stored, rebatch
from leafmill.settings import BROADCAST_BYTES, ROWS_PER_TILE
from leafmill.sources.folders import is_readable_in_tasks
from leafmill.sources.locations import Location
from leafmill.sources.staging import MeasuredDataFrame, materialize, measure, store

log = logging.getLogger(__name__)

_CELL_SIZE = 64
_REGIONS_PER_ROOT = 0.5

# Regions are trained on a sample of this many entries per region. Cells are trained on all entries.
_SAMPLE_PER_REGION = 128
_REGION_PASSES = 3
_CELL_PASSES = 4

# A region with more than this many tiles of entries is split into shards, each clustered into cells independently.
_TILES_PER_SHARD = 32

# A task holds this many tiles of queries in memory at a time, or fewer if they would exceed the probes per block.
_TILES_PER_BLOCK = 8
_PROBES_PER_BLOCK = 1 << 22

# Small row groups let a task read the cells that it probes and skip most other data.
_SMALL_ROW_GROUPS = {"parquet.block.size": 1 << 20}

_MANIFEST = "index.json"

# Sentinel owners. The first two let any question match any entry; the third marks a cell or region with mixed owners.
THE_INDEX, A_QUESTION, SEVERAL = 0, 1, 2


def select_embedded_with_owner(
    rows: DataFrame, owner: Column | int, dimensions: int
) -> DataFrame:
    """Filter to rows with a valid embedding and add the ``owner`` column."""
    return rows.filter(is_usable(F.col("embedding"), dimensions)).withColumn(
        "owner", F.lit(owner).cast("bigint")
    )


def limit_duplicate_vectors(
    entries: DataFrame, max_copies: int, id_column: str, *group_columns: str
) -> DataFrame:
    """Keep the first ``max_copies`` entries per vector and group, ordered by ``id_column``.

    Duplicates tie on every query, so later ones could never be selected. Dropping them loses no matches, and stops
    boilerplate such as a footer on a billion pages from skewing a cell. Each task applies the limit before the
    shuffle. The window is partitioned by two hashes of the vector, because sorting by arrays is slow.
    """
    window = Window.partitionBy(
        F.xxhash64("embedding"), F.hash("embedding"), *group_columns
    ).orderBy(id_column)
    return (
        entries.withColumn("_copy", F.row_number().over(window))
        .filter(F.col("_copy") <= max_copies)
        .drop("_copy")
    )


def cosine_of_others(
    queries: pa.StructArray, entries: pa.StructArray
) -> Callable[[slice], np.ndarray]:
    """Return a cosine scoring function for ``embedding, owner`` features that excludes pairs with the same owner."""
    score_fn = cosine(queries.field("embedding"), entries.field("embedding"))
    query_owners = queries.field("owner").to_numpy()
    entry_owners = entries.field("owner").to_numpy()
    return lambda rows: np.where(
        query_owners[rows, None] == entry_owners, -np.inf, score_fn(rows)
    )


@dataclass(frozen=True)
class Regions:
    """A set of region centroids small enough to broadcast, with each region's entry count and owner."""

    centres: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_one_owner(cls, centroids: DataFrame, owner: int, dimensions: int) -> Regions:
        """Create single-owner regions from a table of ``cell, entries, centre``. Missing IDs become empty regions."""
        centroid_table = centroids.toArrow()
        cell_ids = centroid_table["cell"].to_numpy()
        sizes = np.zeros(cell_ids.max(initial=0) + 1, np.int64)
        means = np.zeros((len(sizes), dimensions))
        sizes[cell_ids], means[cell_ids] = centroid_table["entries"], to_matrix(
            centroid_table["centre"]
        ).reshape(-1, dimensions)
        return cls(means, sizes, np.full_like(sizes, owner))

    def route(self, spark: SparkSession, probes: int, k: int) -> Column:
        """Return a column of each query's nearest region IDs, extended as needed to guarantee k eligible entries."""
        broadcast_regions = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("array<int>")
        def route(embeddings: pa.Array, owners: pa.Array) -> pa.Array:
            return Regions(**broadcast_regions.value).routes(
                unit_vectors(embeddings), owners.to_numpy(), probes, k
            )

        return route("embedding", "owner")

    def routes(
        self, vectors: np.ndarray, owners: np.ndarray, probes: int, k: int
    ) -> pa.ListArray:
        """Compute the same result as :meth:`route` for in-memory queries, for use inside a task."""
        max_regions = min(max(probes, k), len(self.centres))
        routes = []
        for _, affinity in self._offers(vectors, owners):
            nearest = np.argpartition(affinity, -max_regions, axis=1)[:, -max_regions:]
            nearest = np.take_along_axis(
                nearest,
                np.lexsort(
                    (nearest, -np.take_along_axis(affinity, nearest, 1)), axis=1
                ),
                1,
            )
            is_eligible = np.take_along_axis(affinity, nearest, 1) > -np.inf
            min_entries = is_eligible * np.where(
                self.owners[nearest] == SEVERAL, 1, self.sizes[nearest]
            )
            is_probed = is_eligible & (
                (np.arange(max_regions) < probes)
                | (min_entries.cumsum(axis=1) - min_entries < k)
            )
            offsets = np.r_[0, is_probed.sum(axis=1).cumsum()].astype(np.int32)
            routes.append(
                pa.ListArray.from_arrays(offsets, nearest[is_probed].astype(np.int32))
            )
        return pa.concat_arrays(routes)

    def probes_needed(
        self, vectors: np.ndarray, owners: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the number of regions each query must probe to include its target region."""
        probe_counts = np.empty(len(vectors), np.int64)
        for rows, affinity in self._offers(vectors, owners):
            probe_counts[rows] = (
                affinity >= np.take_along_axis(affinity, targets[rows, None], axis=1)
            ).sum(axis=1)
        return probe_counts

    def _offers(
        self, vectors: np.ndarray, owners: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query slices and their affinities to all regions, with ``-inf`` where no entry is eligible."""
        for rows, affinity in iter_affinities(vectors, self.centres):
            affinity[(self.sizes == 0) | (owners[rows, None] == self.owners)] = -np.inf
            yield rows, affinity


class ProbeLimits(NamedTuple):
    """The number of regions, and of cells within them, to probe per query. ``cells=None`` probes all their cells."""

    regions: int
    cells: int | None


@dataclass(frozen=True)
class CellIndex:
    """A stored index. Cells have ``region, cell, size, owner, embedding``; entries have ``region, cell, place``."""

    folder: Location
    regions: Regions
    cells: MeasuredDataFrame
    entries: DataFrame

    @staticmethod
    def is_saved(folder: Location) -> bool:
        return (folder / _MANIFEST).exists()

    @classmethod
    def load(cls, folder: Location) -> CellIndex:
        def read_table(name: str) -> DataFrame:
            reader = folder.spark.read.schema(StructType.fromJson(manifest[name]))
            return reader.parquet((folder / manifest["build"] / name).path)

        manifest = (folder / _MANIFEST).read_json()
        centroids, (sizes, owners, cell_counts) = np.array(
            manifest["centres"], np.float32
        ), np.array(manifest["regions"])
        num_cells = int(cell_counts.sum())
        measured_cells = MeasuredDataFrame(
            read_table("cells"), num_cells, num_cells * 8 * (centroids.shape[1] + 5)
        )
        return cls(
            folder,
            Regions(centroids, sizes, owners),
            measured_cells,
            read_table("entries"),
        )

    @classmethod
    def build(
        cls, entries: DataFrame, id_column: str, dimensions: int, folder: Location
    ) -> CellIndex:
        """Cluster the entries by spherical k-means, first into regions and then each region into cells."""
        entries, num_entries, _ = measure(entries)
        centroids, shard_counts = _fit_regions(
            entries, id_column, num_entries, dimensions
        )
        broadcast_regions = entries.sparkSession.sparkContext.broadcast(
            (centroids, shard_counts)
        )

        @F.arrow_udf("struct<region:int,share:int>")
        def assign_shard(embeddings: pa.Array, hashes: pa.Array) -> pa.Array:
            region = find_nearest_centres(
                unit_vectors(embeddings), broadcast_regions.value[0]
            )
            shard = hashes.to_numpy() % broadcast_regions.value[1][region]
            return pa.StructArray.from_arrays(
                [region.astype(np.int32), shard.astype(np.int32)], ["region", "share"]
            )

        hashed = entries.withColumn("draw", F.xxhash64(F.lit("cell"), id_column))
        sharded = hashed.withColumn("home", assign_shard("embedding", "draw")).select(
            *hashed.columns, "home.*"
        )
        cell_ddl = "cell bigint, place bigint, summary struct<size:bigint,owner:bigint,embedding:array<float>>"
        clustered = sharded.groupBy("region", "share").applyInArrow(
            _cluster_into_cells, f"{sharded.schema.toDDL()}, {cell_ddl}"
        )

        # A build is only committed once its manifest is written, so an interrupted build does not block the next one.
        build_id = uuid.uuid4().hex
        saved_entries = store(
            clustered.drop("draw", "share"),
            folder / build_id / "entries",
            **_SMALL_ROW_GROUPS,
        )
        summaries = saved_entries.filter(F.col("place") == 0).select(
            "region", "cell", "summary.*"
        )
        cells = store(summaries, folder / build_id / "cells", **_SMALL_ROW_GROUPS)
        owner = F.when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(
            SEVERAL
        )
        aggregates = (
            cells.groupBy("region").agg(F.sum("size"), owner, F.count("*")).toArrow()
        )
        region_stats = np.zeros((3, len(centroids)), np.int64)
        region_stats[:, aggregates["region"].to_numpy()] = [
            column.to_numpy() for column in aggregates.columns[1:]
        ]
        schemas = {
            "cells": cells.schema.jsonValue(),
            "entries": saved_entries.drop("summary").schema.jsonValue(),
        }
        manifest = {
            "build": build_id,
            "centres": centroids.tolist(),
            "regions": region_stats.tolist(),
            **schemas,
        }
        (folder / _MANIFEST).write_json(manifest)
        return cls.load(folder)

    def nearest_cells(
        self, queries: DataFrame, limits: ProbeLimits, k: int = 0
    ) -> DataFrame:
        """Return the query keys with ``cell, size, rank`` for the cells within the limits, or more if needed for k."""
        route = self.regions.route(queries.sparkSession, limits.regions, k)
        query_regions = with_feature_struct(
            queries.withColumn("region", F.explode(route)), "embedding", "owner"
        )
        centroids = self.cells._replace(
            rows=with_feature_struct(self.cells.rows, "embedding", "owner")
        )
        ranking = Ranking(
            limits.cells and max(limits.cells, k), cosine_of_others, ties=("cell",)
        )
        return find_top_matches_by_group(
            query_regions, centroids, "region", ranking
        ).drop("score")

    def search(
        self, queries: DataFrame, ranking: Ranking, limits: ProbeLimits
    ) -> DataFrame:
        """Return the top matches for each query within its nearest cells.

        For a small query set, the query-cell pairs are broadcast and the index is scanned once. A large set is
        partitioned into blocks whose tasks read the probed cells directly, because a join would shuffle a copy of
        each query for every cell it probes.
        """
        log.info(
            "Searching %s of %d regions and %d cells",
            limits,
            len(self.regions.centres),
            self.cells.count,
        )
        num_queries = queries.count()
        probes = min(
            max(limits.cells or self.cells.count, ranking.k or 0), self.cells.count
        )
        if num_queries * probes * self._visit_bytes > max(
            BROADCAST_BYTES.value(queries.sparkSession), 0
        ):
            if is_readable_in_tasks(self.folder):
                return self._search_in_blocks(
                    queries, num_queries, ranking, ProbeLimits(limits.regions, probes)
                )
            log.warning(
                "Tasks can't open %s, so each query is shuffled to each of its %d cells",
                self.folder,
                probes,
            )
        probed_cells = self.nearest_cells(queries, limits, ranking.k or 0).drop("size")
        return self._visit(
            with_feature_struct(queries, "embedding", "owner"), probed_cells, ranking
        )

    @property
    def _visit_bytes(self) -> int:
        return 8 * (self.regions.centres.shape[1] + 4)

    def _search_in_blocks(
        self,
        queries: DataFrame,
        num_queries: int,
        ranking: Ranking,
        limits: ProbeLimits,
    ) -> DataFrame:
        spark = queries.sparkSession
        key_schema = queries.drop("embedding", "owner").schema
        broadcast_regions = spark.sparkContext.broadcast(vars(self.regions))
        candidates = self.entries.drop("region", "place")
        cells = Stored.of(self.cells.rows.drop("size"))
        entries = Stored.of(candidates)
        block_size = max(
            1,
            min(
                _TILES_PER_BLOCK * ROWS_PER_TILE.value(spark),
                _PROBES_PER_BLOCK // max(limits),
            ),
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_batch in rebatch(batches, block_size):
                block = QueryBlock(query_batch)
                query_keys = query_batch.select(key_schema.names).combine_chunks()
                routes = Regions(**broadcast_regions.value).routes(
                    block.vectors, block.owners, limits.regions, ranking.k or 0
                )
                for matches in block.matches(
                    block.nearest_cells(routes, cells, limits.cells), entries, ranking
                ):
                    columns = [
                        *query_keys.take(matches["_asker"]).columns,
                        *matches.columns[1:],
                    ]
                    yield from pa.table(
                        columns, [*key_schema.names, *matches.column_names[1:]]
                    ).to_batches(block_size)

        # Co-locate queries with the same nearest region, as they probe mostly the same cells. Range boundaries are
        # estimated from a sample, so aim for less than a full block per partition.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(1.25 * num_queries / block_size),
        )
        routed = queries.withColumn("_home", F.get(self.regions.route(spark, 1, 0), 0))
        partitioned = routed.repartitionByRange(
            num_partitions, "_home", F.xxhash64(*key_schema.names)
        ).drop("_home")
        output_schema = StructType(
            [*key_schema, *candidates.drop("cell", "embedding", "owner").schema]
        ).add("score", "double")
        return rank_matches(
            partitioned.mapInArrow(search_partition, output_schema.toNullable()),
            key_schema.names,
            ranking,
        )

    def _visit(
        self, queries: DataFrame, probed_cells: DataFrame, ranking: Ranking
    ) -> DataFrame:
        # Features have a fixed size, so the joined size can be computed without materializing a vector per probe.
        probed_cells, num_probes, size_bytes = measure(probed_cells.drop("rank"))
        size_bytes += num_probes * self._visit_bytes
        query_cells = MeasuredDataFrame(
            queries.join(probed_cells, queries.drop(FEATURES).columns),
            num_probes,
            size_bytes,
        )
        entries = with_feature_struct(
            self.entries.drop("region", "place"), "embedding", "owner"
        )
        return find_top_matches_by_group(query_cells, entries, "cell", ranking)


def _fit_regions(
    entries: DataFrame, id_column: str, num_entries: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the region centroids and return them with the number of shards each region needs."""
    if not num_entries:
        return np.zeros((1, dimensions), np.float32), np.ones(1, np.int64)
    num_regions = math.ceil(_REGIONS_PER_ROOT * math.sqrt(num_entries))
    centroids = select_random_seeds(
        entries, id_column, num_regions, num_entries
    ).astype(np.float32)
    downsample_factor = max(1, num_entries // (_SAMPLE_PER_REGION * len(centroids)))
    sample = entries.filter(
        F.xxhash64(F.lit("sample"), id_column) % downsample_factor == 0
    ).select("embedding")
    if downsample_factor > 1:
        # Avoid rescanning all entries for the same sample on every iteration.
        sample = materialize(sample)
    for _ in range(_REGION_PASSES):
        means, sizes, _ = improve(sample, centroids[None])
        previous_centroids = centroids
        centroids = normalize_rows(means[0])
    rows_per_shard = _TILES_PER_SHARD * ROWS_PER_TILE.value(entries.sparkSession)
    # Return the centroids used in the last assignment step, since the sizes were computed for those.
    return previous_centroids, sizes[0] * downsample_factor // rows_per_shard + 1


def _cluster_into_cells(rows: pa.Table) -> pa.Table:
    """Cluster one shard of a region. The entry at ``place`` 0 of each cell holds the cell's ``summary``."""
    rows = rows.sort_by("draw")
    vectors = unit_vectors(rows["embedding"])
    centroids = vectors[: math.ceil(len(vectors) / _CELL_SIZE)].astype(np.float32)
    for _ in range(_CELL_PASSES):
        _, labels, sizes = np.unique(
            find_nearest_centres(vectors, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = normalize_rows(
            sum_by_label(labels, vectors, np.zeros((len(sizes), vectors.shape[1])))
        ).astype(np.float32)

    order = np.argsort(labels, kind="stable")
    offsets = sizes.cumsum() - sizes
    rows, labels = rows.take(order), labels[order]
    min_owners, max_owners = (
        ufunc.reduceat(rows["owner"].to_numpy(), offsets)
        for ufunc in (np.minimum, np.maximum)
    )
    summary_fields = [
        sizes,
        np.where(min_owners == max_owners, min_owners, SEVERAL),
        to_vectors(centroids),
    ]
    positions = np.arange(len(labels)) - offsets[labels]
    summary = pa.StructArray.from_arrays(
        summary_fields, ["size", "owner", "embedding"]
    ).take(pa.array(labels, mask=positions > 0))
    base_cell_id = (rows["region"][0].as_py() << 42) + (rows["share"][0].as_py() << 21)
    labelled = rows.append_column("cell", pa.array(base_cell_id + labels))
    return labelled.append_column("place", pa.array(positions)).append_column(
        "summary", summary
    )
