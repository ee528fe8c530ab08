"""Find the top entries for each query without materializing their cross join.

Both sides have a ``features`` column that a scorer turns into blocks of scores inside a task. Their other columns
are passed through to each match; a query's other columns must uniquely identify it. Each block emits only its top
matches, and a window with a rank limit merges them, first within each task and then across tasks. Scores are rounded
to six decimals before they are compared.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leafmill.functions.matrices import to_matrix, normalize_rows
from leafmill.operators.skew import fits_broadcast, lookup_join
from leafmill.settings import ROWS_PER_TILE
from leafmill.sources.staging import MeasuredDataFrame, measure

FEATURES = "features"

# Takes query features and entry features. Returns a function that maps a slice of the queries to a score matrix,
# with one column per entry and -inf where an entry is not eligible.
Scorer = Callable[[pa.Array, pa.Array], Callable[[slice], np.ndarray]]

SCORE_SCALE = 1_000_000
SMALLEST_POSITIVE_SCORE = 1 / SCORE_SCALE

# Rounds half away from zero, and stops floating-point summation error from changing how halfway values round.
_ROUNDING_CORRECTION = 1 + 1e-13

# Maximum number of scores a task holds in memory at a time.
MAX_SCORES_PER_BATCH = 1 << 19


def with_feature_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Pack the given columns into a ``features`` struct, for scorers that need more than one column."""
    return df.withColumn(FEATURES, F.struct(*columns)).drop(*columns)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round the scores in place to whole millionths for comparison."""
    scores *= SCORE_SCALE * _ROUNDING_CORRECTION
    return np.rint(scores, out=scores)


def cosine(queries: pa.Array, entries: pa.Array) -> Callable[[slice], np.ndarray]:
    """Return a cosine scoring function for vector features."""
    query_vectors = normalize_rows(to_matrix(queries))
    entry_vectors = normalize_rows(to_matrix(entries))
    return lambda rows: query_vectors[rows] @ entry_vectors.T


@dataclass(frozen=True)
class Ranking:
    """Ranking options: each query gets the top ``k`` entries scoring at least ``min_score``, or all if k is None.

    Ties are broken by the entry columns in ``ties``. With ``distinct``, matches are deduplicated on the first of
    these columns, keeping the best entry for each value.
    """

    k: int | None
    scorer: Scorer = cosine
    min_score: float = -math.inf
    ties: tuple[str, ...] = ("search_id",)
    distinct: bool = False


def find_top_matches(
    queries: DataFrame, entries: DataFrame, ranking: Ranking
) -> DataFrame:
    """Match every query against all entries. Returns the columns of both with ``score`` and ``rank``.

    The query set is measured first. If it is small, it is broadcast and the entries are scanned once without a
    shuffle. Otherwise both sides are split into blocks, and each pair of blocks is scored as a tile.
    """
    measured_queries = measure(queries)
    if measured_queries.count <= ROWS_PER_TILE.value(
        queries.sparkSession
    ) and fits_broadcast(measured_queries):
        return find_top_matches_broadcast(
            measured_queries.rows.toArrow(), entries, ranking
        )
    sizes = {
        "_queries": F.lit(measured_queries.count),
        "_entries": F.lit(max(entries.count(), 1)),
    }
    return _match_in_tiles(
        measured_queries.rows.withColumns(sizes),
        entries.withColumns(sizes),
        [],
        ranking,
    )


def find_top_matches_broadcast(
    queries: pa.Table, entries: DataFrame, ranking: Ranking
) -> DataFrame:
    """Like :func:`find_top_matches`, but always broadcasts the queries. The caller must bound their size."""
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(queries)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_block(
                broadcast_queries.value, pa.Table.from_batches([batch]), ranking
            )

    key_schema = from_arrow_schema(queries.drop_columns(FEATURES).schema)
    return rank_matches(
        entries.mapInArrow(match_partition, _match_schema(key_schema, entries.schema)),
        key_schema.names,
        ranking,
    )


def find_top_matches_by_group(
    queries: DataFrame | MeasuredDataFrame,
    entries: DataFrame | MeasuredDataFrame,
    group_column: str,
    ranking: Ranking,
) -> DataFrame:
    """Match each query against the entries with the same ``group_column`` value. A query may be in several groups.

    If one side is measured as small enough, it is broadcast and the other is not shuffled. Otherwise each side is read
    twice, first to compute the group sizes, so that large groups can be split into many tiles.
    """
    if isinstance(entries, MeasuredDataFrame):
        if fits_broadcast(entries):
            queries_df = (
                queries.rows if isinstance(queries, MeasuredDataFrame) else queries
            )
            return _match_with_broadcast(
                queries_df, entries.rows, group_column, ranking, few_queries=False
            )
        entries = entries.rows
    measured_queries = (
        queries if isinstance(queries, MeasuredDataFrame) else measure(queries)
    )
    queries = measured_queries.rows
    if fits_broadcast(measured_queries):
        candidates = entries.join(
            F.broadcast(queries.select(group_column)), group_column, "left_semi"
        )
        return _match_with_broadcast(
            queries, candidates, group_column, ranking, few_queries=True
        )

    combined = queries.select(group_column, F.lit(True).alias("asks")).union(
        entries.select(group_column, F.lit(False))
    )
    group_sizes = measure(
        combined.groupBy(group_column)
        .agg(
            F.count_if("asks").alias("_queries"),
            F.count_if(~F.col("asks")).alias("_entries"),
        )
        .where((F.col("_queries") > 0) & (F.col("_entries") > 0))
    )
    queries = lookup_join(
        queries, group_sizes, [group_column], spread_by=queries.drop(FEATURES).columns
    )
    entries = lookup_join(entries, group_sizes, [group_column], spread_by=ranking.ties)
    return _match_in_tiles(queries, entries, [group_column], ranking)


def rank_matches(
    matches: DataFrame, key_columns: Sequence[str], ranking: Ranking
) -> DataFrame:
    """Merge partial results into the top matches for each query and add a ``rank`` column."""

    def rank_within(*columns: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*columns).orderBy(F.desc("score"), *ranking.ties)
        )

    if ranking.distinct:
        matches = matches.withColumn(
            "rank", rank_within(*key_columns, ranking.ties[0])
        ).where(F.col("rank") == 1)
    matches = matches.withColumn("rank", rank_within(*key_columns))
    return matches if ranking.k is None else matches.where(F.col("rank") <= ranking.k)


def _match_with_broadcast(
    queries: DataFrame,
    entries: DataFrame,
    group_column: str,
    ranking: Ranking,
    few_queries: bool,
) -> DataFrame:
    """Broadcast the side that the caller measured as small, and match each batch of the other without a shuffle."""
    small_side, large_side = (queries, entries) if few_queries else (entries, queries)
    broadcast_table = large_side.sparkSession.sparkContext.broadcast(
        small_side.toArrow()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _split_by_group(broadcast_table.value, group_column)
        for batch in batches:
            for key, rows in _split_by_group(
                pa.Table.from_batches([batch]), group_column
            ).items():
                if key in lookup:
                    yield from _match_block(
                        *((lookup[key], rows) if few_queries else (rows, lookup[key])),
                        ranking,
                    )

    matches = large_side.mapInArrow(
        match_partition,
        _match_schema(
            queries.drop(group_column).schema, entries.drop(group_column).schema
        ),
    )
    return rank_matches(matches, queries.drop(FEATURES, group_column).columns, ranking)


def _split_by_group(table: pa.Table, group_column: str) -> dict[object, pa.Table]:
    sorted_table = table.filter(table[group_column].is_valid()).sort_by(group_column)
    runs = pc.run_end_encode(sorted_table[group_column].combine_chunks())
    payload = sorted_table.drop_columns(group_column)
    ends = runs.run_ends.to_pylist()
    return {
        key: payload[start:end]
        for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends)
    }


def _match_in_tiles(
    queries: DataFrame, entries: DataFrame, group_columns: list[str], ranking: Ranking
) -> DataFrame:
    """Match the two sides tile by tile. Both must have their group's row counts in ``_queries`` and ``_entries``."""
    rows_per_tile = ROWS_PER_TILE.value(queries.sparkSession)
    tile_columns = [*group_columns, "_queries", "_entries"]
    key_columns = queries.drop(FEATURES, *tile_columns).columns

    def assign_tiles(
        df: DataFrame,
        side: str,
        size_column: str,
        other_size_column: str,
        hash_columns: Sequence[str],
    ) -> DataFrame:
        """Replace sizes with block IDs: hash each row to one block, and replicate it for each block of the other side."""
        num_blocks = F.ceil(F.col(size_column) / rows_per_tile)
        num_other_blocks = F.ceil(F.col(other_size_column) / rows_per_tile)
        tiled = df.withColumn(
            size_column, F.pmod(F.xxhash64(*hash_columns), num_blocks)
        )
        tiled = tiled.withColumn(
            other_size_column, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
        )
        return tiled.select(
            *tile_columns, F.struct(*df.drop(*tile_columns).columns).alias(side)
        )

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile_queries, tile_entries = (
            tile.select([side]).drop_null()[side].combine_chunks()
            for side in ("asked", "known")
        )
        yield from _match_block(
            pa.Table.from_struct_array(tile_queries),
            pa.Table.from_struct_array(tile_entries),
            ranking,
        )

    matches = (
        assign_tiles(queries, "asked", "_queries", "_entries", key_columns)
        .unionByName(
            assign_tiles(entries, "known", "_entries", "_queries", ranking.ties),
            allowMissingColumns=True,
        )
        .groupBy(*tile_columns)
        .applyInArrow(
            match_tile,
            _match_schema(
                queries.drop(*tile_columns).schema, entries.drop(*tile_columns).schema
            ),
        )
    )
    return rank_matches(matches, key_columns, ranking)


def _match_schema(queries: StructType, entries: StructType) -> str:
    passthrough_fields = [
        field for field in (*queries, *entries) if field.name != FEATURES
    ]
    return ", ".join(
        [
            *(
                f"{field.name} {field.dataType.simpleString()}"
                for field in passthrough_fields
            ),
            "score double",
        ]
    )


def _match_block(
    queries: pa.Table, entries: pa.Table, ranking: Ranking
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches within one block of queries and entries, in batches of bounded size."""
    if not (queries.num_rows and entries.num_rows):
        return
    entries = entries.sort_by([(name, "descending") for name in ranking.ties])
    for query_indices, sort_keys in _select_top_pairs(queries, entries, ranking):
        quantized_scores, entry_indices = np.divmod(
            sort_keys.astype(np.int64), entries.num_rows
        )
        query_rows = queries.drop_columns(FEATURES).take(query_indices)
        entry_rows = entries.drop_columns(FEATURES).take(entry_indices)
        columns = [
            *query_rows.columns,
            *entry_rows.columns,
            quantized_scores / SCORE_SCALE,
        ]
        yield from pa.table(
            columns, [*query_rows.column_names, *entry_rows.column_names, "score"]
        ).to_batches()


def _select_top_pairs(
    queries: pa.Table, entries: pa.Table, ranking: Ranking
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and sort keys of the top pairs. A key packs the quantized score, then the entry index.

    Sort keys are unique within a query, so a block yields k pairs per query even if all of its entries tie.
    """
    score_fn = ranking.scorer(
        queries[FEATURES].combine_chunks(), entries[FEATURES].combine_chunks()
    )
    num_entries = entries.num_rows
    min_sort_key = np.rint(ranking.min_score * SCORE_SCALE) * num_entries
    if ranking.distinct:
        group_ids = (
            entries[ranking.ties[0]].combine_chunks().dictionary_encode().indices
        )
        group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))

    batch_size = max(1, MAX_SCORES_PER_BATCH // num_entries)
    for start in range(0, queries.num_rows, batch_size):
        sort_keys = quantize_scores(score_fn(slice(start, start + batch_size)))
        sort_keys *= num_entries
        sort_keys += np.arange(num_entries, dtype=np.float64)
        if ranking.distinct:
            sort_keys = np.maximum.reduceat(sort_keys, group_offsets, axis=1)
        if ranking.k is not None and ranking.k < sort_keys.shape[1]:
            sort_keys.partition(-ranking.k, axis=1)
            sort_keys = sort_keys[:, -ranking.k :]
        query_indices, column_indices = np.nonzero(sort_keys > min_sort_key - 1)
        yield start + query_indices, sort_keys[query_indices, column_indices]
