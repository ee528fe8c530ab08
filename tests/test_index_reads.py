"""Tests that index updates minimize scans and handle duplicates and nulls."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.plans.index import VectorIndex
from leafmill.sources.staging import materialize
from leafmill.sources.tables import KeyedTable
from tests.comparison import assert_rows
from tests.traffic import traffic

SIZE = 300


def gold(spark, rows: list[tuple]) -> DataFrame:
    """Build a materialized gold DataFrame from ``(search_id, path, text)`` tuples."""
    df = spark.createDataFrame(
        rows, "search_id string, path string, text string"
    ).coalesce(1)
    return materialize(df.selectExpr("*", "0L AS id", "'hash' AS content_hash"))


def make_numbered_rows(start: int, stop: int, path: str = "/1") -> list[tuple]:
    return [(str(i), path, f"text {i}") for i in range(start, stop)]


def test_sync_reads_new_rows_and_each_commit_once(spark, out):
    index = VectorIndex(out)
    rows = make_numbered_rows(0, 3 * SIZE)
    for end in (SIZE, 2 * SIZE, 3 * SIZE):
        batch_df = gold(spark, rows[end - SIZE : end])
        with traffic(spark) as metrics:
            index.extend(batch_df, {}, SIZE)
        assert metrics["read_rows"] == end

    full_df = gold(spark, rows)
    with traffic(spark) as metrics:
        index.reconcile(full_df, {})
    assert metrics["read_rows"] == 2 * len(rows)

    small_batch_df = gold(spark, make_numbered_rows(0, 5, "/0"))
    with traffic(spark) as metrics:
        index.extend(small_batch_df, {}, 5)
    assert metrics["shuffled_rows"] < SIZE / 10
    assert_rows(
        index.entries().select("search_id", "path", "text"),
        make_numbered_rows(0, 5, "/0") + rows[5:],
    )


@pytest.mark.parametrize("row_count", [(), (14,)], ids=["sifted", "whole"])
def test_extend_handles_duplicates_and_nulls(spark, out, row_count):
    index = VectorIndex(out)
    index.extend(
        gold(
            spark,
            [
                (key, "/m", "old")
                for key in ("stays", "moves", "edit", "lost", "alone", None)
            ],
        ),
        {},
    )
    upserts = [
        ("moves", "/a", "old"),
        ("edit", "/m", ""),
        ("lost", None, "old"),
        ("blank", "/m", None),
    ]
    upserts += [(None, "/z", "new")]
    batch_df = gold(
        spark, [*upserts, ("stays", "/z", "new"), ("moves", "/b", "new")] * 2
    )
    counts = index.extend(batch_df, {}, *row_count)
    assert (counts["inserted"], counts["updated"], counts["removed"]) == (2, 3, 0)
    assert index.extend(gold(spark, []), {})["row_count"] == 0
    unchanged = [(key, "/m", "old") for key in ("stays", "alone", None)]
    assert_rows(
        index.entries().select("search_id", "path", "text"), upserts + unchanged
    )


def test_read_for_join_matches_read(spark, out):
    table = KeyedTable(out, "key string, value int", ["key"])
    schema = "key string, value int, deleted boolean"
    table.replace(
        spark.createDataFrame(
            [(key, 0, False) for key in ("twice", "twice", "gone", "back", None)],
            schema,
        )
    )
    batches = [("gone", 1, True), ("back", 1, True), (None, 1, False)], [
        ("back", None, False),
        (None, 2, False),
    ]
    for batch in batches:
        table.merge(spark.createDataFrame(batch, schema))
        assert_rows(table.read_for_join(), table.read().collect())


def model_is_down(text):
    return F.lit(None).cast("array<float>")


def test_index_backfilled_after_outage_is_counted_without_scan_and_read_once(
    spark, out
):
    VectorIndex(out, model_is_down).extend(
        gold(spark, make_numbered_rows(0, SIZE)), {"commit_version": 1}
    )
    index = VectorIndex(out)
    with traffic(spark) as metrics:
        assert (
            index.count_unembedded(),
            index.embed_missing(),
            index.count_unembedded(),
        ) == (SIZE, SIZE, 0)
    assert metrics["read_rows"] == 2 * SIZE
    with traffic(spark) as metrics:
        assert len(index.entries().collect()) == index.size() == SIZE
    assert metrics["read_rows"] == SIZE and index.table.position() == {
        "commit_version": 1
    }


def test_only_missing_embeddings_are_retried_and_failed_retry_does_not_commit(
    spark, out
):
    calls = spark.sparkContext.accumulator(0)

    def make_index(vectors_by_text: dict) -> VectorIndex:
        model = F.udf(
            lambda text: calls.add(int(text is not None)) or vectors_by_text.get(text),
            "array<float>",
        )
        return VectorIndex(out, model, dimensions=1)

    rows = [
        (str(key), "/1", text)
        for key, text in enumerate(["sound", "late", "", "never", None])
    ]
    make_index({"sound": [1.0]}).extend(gold(spark, rows * 2), {})
    outage_index = make_index({})
    recovered_index = make_index(
        {"sound": [2.0], "late": [2.0], "": [2.0], "never": [2.0, 2.0]}
    )
    assert (
        outage_index.count_unembedded(),
        outage_index.embed_missing(),
        len(outage_index.table.commits()),
    ) == (4, 0, 1)

    calls.value = 0
    assert (
        recovered_index.embed_missing(),
        calls.value,
        recovered_index.count_unembedded(),
    ) == (2, 3, 2)
    expected = [
        ("sound", [1.0]),
        ("late", [2.0]),
        ("", [2.0]),
        ("never", None),
        (None, None),
    ]
    assert_rows(recovered_index.entries().select("text", "embedding"), expected)
