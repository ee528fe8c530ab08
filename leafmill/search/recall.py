"""Measure the recall of approximate search against exact search."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafmill.functions.vectors import DIMENSIONS
from leafmill.learning.kmeans import unit_vectors
from leafmill.search.approximate import build_knn_index
from leafmill.search.cells import (
    A_QUESTION,
    THE_INDEX,
    CellIndex,
    ProbeLimits,
    select_embedded_with_owner,
)
from leafmill.search.matching import (
    Ranking,
    with_feature_struct,
    find_top_matches_by_group,
    rank_matches,
)
from leafmill.sources.locations import Location


def recall_by_budget(
    questions: DataFrame,
    entries: DataFrame,
    k: int,
    budget_percents: Sequence[int],
    dimensions: int = DIMENSIONS,
    store: Location | None = None,
) -> DataFrame:
    """Return ``question_id, budget_percent, found, recall`` for searches that score only a percentage of the entries.

    Each question scans the entries in a fixed order, nearest cell first. Each pair is scored once, in the interval
    between the two budgets that it falls into. A budget's result is the top k over all intervals up to that budget,
    and the top k over every interval is the exact result.
    """
    num_entries = select_embedded_with_owner(entries, THE_INDEX, dimensions).count()
    budgets = {
        percent: max(k, math.ceil(num_entries * percent / 100))
        for percent in [*budget_percents, 100]
    }
    queries = select_embedded_with_owner(
        questions.select("question_id", "embedding"), A_QUESTION, dimensions
    )
    top_k = _top_k_per_budget_interval(
        queries,
        build_knn_index(entries, k, dimensions, store),
        k,
        sorted({*budgets.values()}),
    )

    budget_cols = F.explode(
        F.map_from_arrays(F.lit(list(budgets)), F.lit(list(budgets.values())))
    )
    matches = top_k.select("*", budget_cols.alias("budget_percent", "budget")).filter(
        F.col("limit") <= F.col("budget")
    )
    exact_score = F.when(F.col("budget_percent") == 100, F.col("score"))
    return (
        rank_matches(matches, ["question_id", "budget_percent"], Ranking(k))
        .withColumn(
            "lowest", F.min(exact_score).over(Window.partitionBy("question_id"))
        )
        .filter(F.col("budget_percent").isin(*budget_percents))
        .groupBy("question_id", "budget_percent")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "search_id")))[
                "search_id"
            ].alias("found"),
            F.avg((F.col("score") >= F.col("lowest")).cast("int")).alias("recall"),
        )
    )


def _top_k_per_budget_interval(
    questions: DataFrame, index: CellIndex, k: int, limits: list[int]
) -> DataFrame:
    """Return each question's top k matches among the entries scanned after one ``limit`` and up to the next."""
    scan_offset = F.sum("size").over(
        Window.partitionBy("question_id").orderBy("rank")
    ) - F.col("size")
    intervals = F.explode(F.map_from_arrays(F.lit([0, *limits[:-1]]), F.lit(limits)))
    probes = (
        index.nearest_cells(questions, ProbeLimits(len(index.regions.centres), None))
        .withColumn("seen_before", scan_offset)
        .select("*", intervals.alias("start", "limit"))
        .withColumn(
            "first", F.greatest(F.col("start") - F.col("seen_before"), F.lit(0))
        )
        .withColumn("end", F.least(F.col("limit") - F.col("seen_before"), "size"))
        .filter(F.col("first") < F.col("end"))
        .join(questions, "question_id")
        .select("question_id", "limit", "cell", "embedding", "first", "end")
    )
    entries = with_feature_struct(
        index.entries.select("search_id", "cell", "embedding", "place"),
        "embedding",
        "place",
    )
    ranking = Ranking(k, _cosine_in_range)
    return find_top_matches_by_group(
        with_feature_struct(probes, "embedding", "first", "end"),
        entries,
        "cell",
        ranking,
    )


def _cosine_in_range(
    queries: pa.StructArray, entries: pa.StructArray
) -> Callable[[slice], np.ndarray]:
    """Build a cosine scorer restricted to entries whose ``place`` is in the query's ``[first, end)`` range."""
    query_vectors = unit_vectors(queries.field("embedding"))
    entry_vectors = unit_vectors(entries.field("embedding"))
    spans = np.column_stack([queries.field("first"), queries.field("end")])
    offsets = entries.field("place").to_numpy()

    def compute_scores(rows: slice) -> np.ndarray:
        scores = np.full((len(spans[rows]), len(entry_vectors)), -np.inf)
        for start, end in np.unique(spans[rows], axis=0):
            query_mask = (spans[rows] == (start, end)).all(axis=1)
            entry_mask = (start <= offsets) & (offsets < end)
            scores[np.ix_(query_mask, entry_mask)] = (
                query_vectors[rows][query_mask] @ entry_vectors[entry_mask].T
            )
        return scores

    return compute_scores
