"""Tests for creating, syncing and purging the vector index."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafmill.operators.deployments import INDEX_NAME
from leafmill.plans.index import VectorIndex
from leafmill.queries import indexing
from leafmill.queries.indexing_sql import CREATED_INDEX_SQL
from leafmill.sources.inputs import read_input
from tests.brute_force import group_by, table
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.samples import (
    make_timestamp,
    make_axis_vector,
    make_change_row,
    generate_skewed_change_feed,
    entry,
)

STORED = make_axis_vector(0)
FRESH = make_axis_vector(1)


def make_strict_embedder(*allowed_texts: str):
    """Return an embedder that fails the job on any non-null text outside ``allowed_texts``."""

    def embed(text):
        error_expr = F.when(
            text.isNotNull(),
            F.raise_error(F.concat(F.lit("embedded needlessly: "), text)),
        )
        return F.when(
            text.isin(*allowed_texts), F.lit(FRESH).cast("array<float>")
        ).otherwise(error_expr)

    return embed


def select_index_entries(index: VectorIndex):
    return index.entries().select("search_id", "text", "path", "embedding")


def test_index_is_created_once_and_records_source_commit_version(spark, inputs, out):
    index = VectorIndex(out, make_strict_embedder("first"))
    inputs.add(
        index_changes=[
            make_change_row("a", "/2", "copy", "insert", 3),
            make_change_row("a", "/1", "first", "insert", 7),
        ]
    )
    index.create_from_feed(read_input(spark, inputs.path, "index_changes"))
    inputs.add(index_changes=[make_change_row("b", "/3", "later", "insert", 9)])
    index.create_from_feed(read_input(spark, inputs.path, "index_changes"))

    assert_rows(select_index_entries(index), [("a", "first", "/1", FRESH)])
    assert index.table.position() == {"commit_version": 7}


def test_sync_embeds_incrementally_and_is_idempotent(spark, inputs, out):
    existing_entries = [
        entry(key, key, "/1", STORED)
        for key in ("same", "moved", "edited", "removed", "orphan")
    ]
    changes = [
        make_change_row(key, "/1", key, "insert", 1)
        for key in ("same", "moved", "edited", "removed", "short", "new")
    ]
    changes += [
        make_change_row("moved", "/0", "moved", "insert", 2),
        make_change_row("edited", "/1", "Edited", "update_postimage", 2),
        make_change_row("removed", "/1", "removed", "delete", 2),
    ]
    inputs.add(
        index_entries=[*existing_entries, entry("short", "short", "/1", [1.0])],
        index_changes=changes,
    )
    index = VectorIndex(out, make_strict_embedder("Edited", "short", "new"))
    feed_df = read_input(spark, inputs.path, "index_changes")
    index.adopt(read_input(spark, inputs.path, "index_entries"))
    before_sync_df = index.entries()

    actions = {
        "same": "keep",
        "moved": "update",
        "edited": "reembed",
        "short": "reembed",
        "new": "insert",
    }
    actions |= {"removed": "delete", "orphan": "delete"}
    assert_rows(
        index.sync_with_feed(feed_df).select("search_id", "action"), actions.items()
    )
    expected = [
        ("same", "same", "/1", STORED),
        ("moved", "moved", "/0", STORED),
        ("edited", "Edited", "/1", FRESH),
    ]
    assert_rows(
        select_index_entries(index),
        [*expected, ("short", "short", "/1", FRESH), ("new", "new", "/1", FRESH)],
    )
    assert_rows(before_sync_df, table(inputs.path, "index_entries"))

    commits = index.table.commits()
    assert_rows(
        index.sync_with_feed(feed_df).select("action"), [("keep",)] * index.size()
    )
    assert index.table.commits() == commits


def test_catch_up_with_late_arriving_changes_matches_full_rebuild(
    spark, inputs, out, as_if_large
):
    feed = generate_skewed_change_feed(14)
    random.Random(0).shuffle(feed)
    for batch in range(3):
        indexing.catch_up_index(
            spark, inputs.add(index_changes=feed[batch::3]), out.path
        )

    index = VectorIndex(out / INDEX_NAME)
    commits = index.table.commits()
    assert_matches_sql(
        indexing.catch_up_index(spark, inputs.path, out.path),
        CREATED_INDEX_SQL,
        inputs.path,
    )
    assert index.table.commits() == commits


def test_catch_up_processes_only_changed_keys(spark, inputs, out):
    changes = [
        make_change_row("old", "/1", "old", "insert", 9),
        make_change_row("late", "/1", "late", "insert", 2),
    ]
    indexing.catch_up_index(spark, inputs.add(index_changes=changes[:1]), out.path)
    index = VectorIndex(out / INDEX_NAME)
    index.apply(
        index.entries().withColumns(
            {"action": F.lit("update"), "text": F.lit("left alone")}
        )
    )
    entries_df = indexing.catch_up_index(
        spark, inputs.add(index_changes=changes[1:]), out.path
    )
    assert_rows(
        entries_df.select("search_id", "text"),
        [("old", "left alone"), ("late", "late")],
    )


def test_purge_repoints_to_remaining_copy_and_is_idempotent(
    spark, inputs, out, as_if_large
):
    copies = [
        make_change_row("copied", f"dbfs:/{name}", "changed since", "insert", 1)
        for name in "abcde"
    ]
    deletes = [
        make_change_row("copied", "dbfs:/c", "x", "delete", 2),
        make_change_row("copied", "dbfs:/d", "x", "delete", 1),
    ]
    paths = {"copied": "dbfs:/a", "lone": "dbfs:/b", "safe": "dbfs:/z"}
    inputs.add(
        index_entries=[entry(key, key, path, STORED) for key, path in paths.items()],
        index_changes=copies + deletes,
        file_removals=[
            ("/a", make_timestamp()),
            ("dbfs:///b", make_timestamp()),
            ("DBFS:/z", make_timestamp()),
            (None, make_timestamp()),
        ],
    )
    index = VectorIndex(out)
    index.adopt(read_input(spark, inputs.path, "index_entries"))
    log_dfs = [
        read_input(spark, inputs.path, name)
        for name in ("file_removals", "index_changes")
    ]

    assert_rows(
        index.purge(*log_dfs),
        [
            ("copied", "dbfs:/a", "dbfs:/d", "repoint"),
            ("lone", "dbfs:/b", None, "delete"),
        ],
    )
    assert_rows(
        select_index_entries(index),
        [("copied", "copied", "dbfs:/d", STORED), ("safe", "safe", "dbfs:/z", STORED)],
    )
    commits = index.table.commits()
    assert_rows(index.purge(*log_dfs), [])
    assert index.table.commits() == commits


@pytest.mark.parametrize("crowded", [False, True])
def test_approx_index_stats_are_within_tolerance(spark, data_dir, inputs, crowded):
    data_dir = (
        inputs.add(index_changes=generate_skewed_change_feed(5))
        if crowded
        else data_dir
    )
    inserts = [
        row
        for row in table(data_dir, "index_changes")
        if row["change_type"] == "insert"
    ]
    rows_by_period = group_by(
        [row | {"month": f"{row['commit_timestamp']:%Y-%m}"} for row in inserts],
        "month",
    )
    rows_by_period["all"] = inserts

    estimates = collect_rows(indexing.approx_index_stats(spark, data_dir))
    assert sorted(row["period"] for row in estimates) == sorted(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate["period"]]
        assert estimate["row_count"] == len(rows)
        for metric, column in (
            ("distinct_keys", "search_id"),
            ("distinct_contents", "content_hash"),
        ):
            assert estimate[metric] == pytest.approx(
                len(group_by(rows, column)), rel=0.05, abs=2
            )
        lengths = np.array([len(row["text"]) for row in rows])
        for metric, quantile in (("median_chars", 0.5), ("p99_chars", 0.99)):
            assert estimate[metric] in lengths
            assert (
                np.mean(lengths < estimate[metric]) - 0.005
                <= quantile
                <= np.mean(lengths <= estimate[metric]) + 0.005
            )
