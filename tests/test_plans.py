"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from leafmill.operators.flattening import flatten_to_gold, with_document
from leafmill.queries import indexing, volume
from leafmill.sources import volumes
from leafmill.sources.inputs import read_input
from leafmill.streaming.questions import find_best_passages
from tests.comparison import assert_rows
from tests.samples import write


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_flattening_parses_json_once_without_shuffles_or_python_udfs(
    spark, data_dir, plan_of
):
    plan = plan_of(
        flatten_to_gold(with_document(read_input(spark, data_dir, "parsed_files")))
    )
    assert (
        plan.count("parseJson") == 1 and "Exchange" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "query", [volume.current_files, volume.dedup_content, volume.folder_inventory]
)
def test_file_content_is_not_shuffled(spark, data_dir, plan_of, query):
    shuffles = shuffled_columns(plan_of(query(spark, data_dir)))
    assert shuffles and all("content" not in columns for columns in shuffles)


def test_replay_pushes_down_filter_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(indexing.replay_change_feed(spark, data_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(commit_timestamp", plan)
    assert "partial_min_by" in plan and len(shuffled_columns(plan)) == 1


def test_small_question_batch_does_not_shuffle_index(spark, data_dir, plan_of):
    questions_df, entries_df = (
        read_input(spark, data_dir, name) for name in ("question_log", "index_entries")
    )
    plan = plan_of(find_best_passages(questions_df, entries_df))
    assert all(
        "score" in columns
        for columns in shuffled_columns(plan)
        if "search_id" in columns
    )
    assert (
        "FlatMapGroupsInArrow" not in plan and plan.count("index_entries.parquet") == 1
    )


def test_small_batch_hashes_only_requested_files(spark, inputs, monkeypatch):
    def hash_requested_content_only(content):
        return F.when(content == b"new", F.lit("hashed")).otherwise(
            F.raise_error("hashed needlessly")
        )

    monkeypatch.setattr(volumes, "content_hash", hash_requested_content_only)
    inputs.add(
        volume_files=[
            write("asked", b"old"),
            write("asked", b"new", 1),
            write("other", b"other", 1),
        ]
    )
    loaded_df = volumes.CurrentVolume(spark, inputs.path).load(
        spark.sql("SELECT 'asked' AS path"), F.isnotnull
    )
    assert_rows(loaded_df, [("asked", b"new", "hashed", None)])
