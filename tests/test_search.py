"""Tests for searches that have no reference SQL, using brute force as the baseline."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from leafmill.learning.kmeans import improve
from leafmill.search import matching
from leafmill.search.cells import CellIndex
from tests.brute_force import group_by, kth_best_score, table
from tests.comparison import collect_rows
from tests.samples import make_timestamp, generate_skewed_index, entry, sha256, write


@pytest.fixture(params=["given", "crowded", "formless"])
def index_dir(request, data_dir, inputs) -> str:
    """Return a directory of default data, skewed data (a hot footer and invalid vectors) or unclustered vectors."""
    if request.param == "given":
        return data_dir
    request.getfixturevalue("as_if_large")
    if request.param == "crowded":
        return inputs.add(**generate_skewed_index(9, size=400))
    vectors = np.random.default_rng(0).standard_normal((1_300, 64))
    vectors[1::13] = vectors[::13] + 0.45 * vectors[1::13]
    return inputs.add(
        index_entries=[
            entry(f"{i:04}", str(i), "/a", list(vector))
            for i, vector in enumerate(vectors[50:])
        ],
        question_log=[
            (i, make_timestamp(), None, None, list(vector))
            for i, vector in enumerate(vectors[:50])
        ],
    )


def check_and_compute_recall(
    results: list[dict], exact_scores: dict, query_col: str, match_col: str, k: int
) -> float:
    """Assert that each query has k distinct, ranked matches (if available) with exact scores, and return recall@k."""
    results_by_query = group_by(results, query_col)
    in_top_k = []
    assert set(results_by_query) == set(exact_scores)
    for query_id, rows in results_by_query.items():
        rows.sort(key=lambda row: (-row["score"], row[match_col]))
        assert [row["rank"] for row in rows] == list(
            range(1, min(k, len(exact_scores[query_id])) + 1)
        )
        assert len(group_by(rows, match_col)) == len(rows)
        assert [row["score"] for row in rows] == pytest.approx(
            [exact_scores[query_id][row[match_col]] for row in rows], abs=1e-9
        )
        threshold = kth_best_score(exact_scores[query_id].values(), k)
        in_top_k += [row["score"] >= threshold for row in rows]
    return np.mean(in_top_k)


def test_skewed_region_is_split_without_losing_entries(spark, out, as_if_large):
    vector = F.array(F.lit(1.0), F.greatest(F.col("id") - 1_800, F.lit(0))).cast(
        "array<float>"
    )
    entries_df = spark.range(2_000).select(
        "id", F.col("id").alias("owner"), vector.alias("embedding")
    )
    index = CellIndex.build(entries_df, "id", 2, out)
    cell_sizes = [row["size"] for row in collect_rows(index.cells.rows)]
    assert (
        sum(cell_sizes) == index.entries.select("id").distinct().count() == 2_000
        and max(cell_sizes) < 600
    )


def test_index_trains_on_materialized_sample_and_includes_all_entries(
    spark, out, monkeypatch
):
    scanned_row_counts = []

    def spy_on_improve(sample_df, centroids):
        scanned_row_counts.append(spark.read.parquet(*sample_df.inputFiles()).count())
        return improve(sample_df, centroids)

    monkeypatch.setattr("leafmill.search.cells.improve", spy_on_improve)
    embedding = F.array(*(F.hash("id", F.lit(dim)) for dim in range(4))).cast(
        "array<float>"
    )
    entries_df = spark.range(20_000).withColumns(
        {"owner": F.col("id"), "embedding": embedding}
    )
    assert (
        CellIndex.build(entries_df, "id", 4, out)
        .entries.select("id")
        .distinct()
        .count()
        == 20_000
    )
    assert 9_000 < max(scanned_row_counts) < 11_000


def test_dense_block_emits_matches_in_bounded_batches():
    identical_vectors = [[1.0, 0.0]] * 2_000
    queries, entries = (
        pa.table({name: range(2_000), matching.FEATURES: identical_vectors})
        for name in ("asking_id", "search_id")
    )
    batch_sizes = [
        batch.num_rows
        for batch in matching._match_block(
            queries, entries, matching.Ranking(None, min_score=0.9)
        )
    ]
    assert sum(batch_sizes) == 2_000**2 and max(batch_sizes) < 600_000


@pytest.fixture
def help_desk(inputs) -> str:
    # These documents and questions are synthetic test data.
    handbook = b"Offices open at nine. Travel needs approval! Ask early."
    questions = ["Does travel need approval?", "xyzzy", "When do offices open?"]
    return inputs.add(
        volume_files=[write("/handbook", handbook), write("/old handbook", handbook)],
        index_entries=[entry("scan", "Form 7\nTravel costs", "/form.png", None)],
        question_log=[
            (i, make_timestamp(), None, text, None) for i, text in enumerate(questions)
        ],
    )
