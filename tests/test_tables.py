"""Tests for persisted tables and the shared storage location."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leafmill.sources.locations import Location, output_folder, shared_folder
from leafmill.sources.staging import measure, measure_in_place
from leafmill.sources.tables import DELETED, AppendTable, KeyedTable
from tests.comparison import assert_rows


def test_append_is_idempotent_and_supports_incremental_reads(spark, out):
    table = AppendTable(out, "id bigint")
    assert_rows(table.read(), [])
    table.append(spark.range(2), 0)
    last_seen_batch = table.last_batch()
    table.append(spark.range(5, 6), 1)
    assert table.append(spark.range(100), 1)["row_count"] == 1

    assert_rows(table.read(), [(0,), (1,), (5,)])
    assert_rows(table.read(after=last_seen_batch), [(5,)])
    assert_rows(table.read(before=1), [(0,), (1,)])
    assert table.row_count() == 3


def test_failed_append_leaves_no_partial_data(spark, out):
    table = AppendTable(out, "id bigint")
    failing_df = spark.range(0, 8, 1, 4).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        table.append(failing_df.toDF("id"), 0)
    table.append(spark.range(1), 0)
    assert_rows(table.read(), [(0,)])


def test_merges_accumulate_and_preserve_snapshot_isolation(spark, out):
    def merge_row(key: int, value: str | None) -> None:
        row_df = spark.range(key, key + 1).withColumn(
            "value", F.lit(value).cast("string")
        )
        table.merge(row_df.withColumn(DELETED, F.lit(value is None)), {"last": key})

    table = KeyedTable(out, "id bigint, value string", ["id"], max_merges=4)
    table.replace(spark.range(3).withColumn("value", F.lit("old")))
    snapshot_df = table.read()
    merge_row(0, None)
    merge_row(0, "back")
    merge_row(1, None)
    assert_rows(table.read(), [(0, "back"), (2, "old")])
    assert table.superseded() == []

    merge_row(7, "new")
    assert len(table.superseded()) == len(table.commits()) - 1
    assert table.position() == {"last": 7}
    assert_rows(table.read(), [(0, "back"), (2, "old"), (7, "new")])
    assert_rows(snapshot_df, [(0, "old"), (1, "old"), (2, "old")])


def test_merge_is_visible_after_superseded_commits_are_removed(spark, out):
    table = KeyedTable(out / "whole", "id bigint", ["id"], max_merges=2)
    for key in range(3):
        table.merge(spark.range(key, key + 1))
    superseded = [Path(commit.path).name for commit in table.superseded()]
    shutil.copytree(
        table.location.path,
        (out / "tidied").path,
        ignore=shutil.ignore_patterns(*superseded),
    )

    vacuumed_table = KeyedTable(out / "tidied", "id bigint", ["id"], max_merges=2)
    vacuumed_table.merge(spark.range(3, 4))
    assert_rows(vacuumed_table.read(), zip(range(4)))
    assert len(superseded) == 3 and vacuumed_table.superseded() == []


def test_read_commit_returns_merged_changes_with_all_columns(spark, out):
    table = KeyedTable(out, "id bigint", ["id"], max_merges=1)
    table.replace(spark.range(2))
    changes_df = spark.range(1, 3).withColumn("reason", F.lit("late"))
    for batch_df, expected in (
        (changes_df, [(1, "late"), (2, "late")]),
        (changes_df.filter("id < 0"), []),
    ):
        commit_number = table.next_number()
        table.merge(batch_df)
        assert_rows(table.read_commit(commit_number, changes_df.schema), expected)


@pytest.mark.parametrize("way", [measure, measure_in_place])
def test_measure_reports_uncompressed_in_memory_size(spark, way):
    measured = way(spark.range(100).select(F.repeat(F.lit("a"), 10_000).alias("text")))
    assert measured.count == 100
    assert 1_000_000 <= measured.size < 1_010_000


def test_output_folder_defaults_to_session_configured_directory(spark):
    expected_root = (
        spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark).path
    )
    assert output_folder(spark, None, "job").path.startswith(expected_root)


def test_location_rejects_empty_path(spark):
    with pytest.raises(ValueError, match="location is required"):
        Location(spark, "")
