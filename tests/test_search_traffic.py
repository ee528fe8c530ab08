"""Tests that bulk searches shuffle only a few rows per query, regardless of how many cells they probe."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafmill.search.cells import CellIndex, ProbeLimits, cosine_of_others
from leafmill.search.matching import Ranking
from leafmill.settings import BROADCAST_BYTES, ROWS_PER_TILE, defaulting_to
from leafmill.sources.locations import Location
from tests.comparison import assert_rows, collect_rows
from tests.traffic import traffic

SIZE = 600


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> CellIndex:
    """Build an index of unclustered vectors, each included twice to produce tied scores."""
    vectors = np.random.default_rng(0).standard_normal((SIZE // 2, 64)).tolist() * 2
    rows = [(f"{i:03}", 10 + i // 3, vector) for i, vector in enumerate(vectors)]
    entries_df = spark.createDataFrame(
        rows, "search_id string, owner bigint, embedding array<float>"
    )
    return CellIndex.build(
        entries_df,
        "search_id",
        64,
        Location(spark, f"{tmp_path_factory.mktemp('cells')}/a b+c"),
    )


def check_bulk_search(
    index: CellIndex, ranking: Ranking, probe_limits: ProbeLimits, owner: str = "owner"
) -> tuple[int, int]:
    """Assert that the bulk and small-batch search paths agree. Return the match count and shuffled row count."""
    spark = index.entries.sparkSession
    queries_df = index.entries.select(
        F.col("search_id").alias("asking_id"), F.expr(owner).alias("owner"), "embedding"
    )
    expected = collect_rows(index.search(queries_df, ranking, probe_limits))
    with defaulting_to(
        spark, {BROADCAST_BYTES.name: "-1", ROWS_PER_TILE.name: "16"}
    ), traffic(spark) as metrics:
        assert_rows(index.search(queries_df, ranking, probe_limits), expected)
    # Counting the queries shuffles one row per partition, so exclude those rows.
    return len(expected), metrics["shuffled_rows"] - queries_df.rdd.getNumPartitions()


def test_nearest_neighbour_search_shuffles_each_entry_once(index):
    match_count, shuffled_rows = check_bulk_search(
        index, Ranking(5, cosine_of_others), ProbeLimits(12, 10)
    )
    assert match_count == 5 * SIZE and shuffled_rows <= SIZE + match_count


def test_similarity_threshold_search_shuffles_only_entries_and_matches(index):
    match_count, shuffled_rows = check_bulk_search(
        index, Ranking(None, cosine_of_others, 0.9), ProbeLimits(12, 10)
    )
    assert match_count == SIZE and shuffled_rows <= SIZE + match_count


def test_higher_probe_limits_do_not_increase_shuffled_rows(index):
    for probe_limits in (ProbeLimits(2, 2), ProbeLimits(13, None)):
        assert check_bulk_search(
            index, Ranking(3, cosine_of_others), probe_limits, owner="1L"
        ) == (3 * SIZE, 4 * SIZE)
