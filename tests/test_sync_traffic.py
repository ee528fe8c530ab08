"""Tests that syncing a small batch of changes shuffles only that batch, not the stored index or history."""

from collections.abc import Callable

from leafmill.queries import indexing, streams
from leafmill.settings import BROADCAST_BYTES, defaulting_to
from tests.comparison import assert_rows
from tests.samples import make_change_row
from tests.traffic import traffic

SIZE = 1_000

# This broadcast threshold is large enough for 20 key hashes but too small for the keys themselves.
SMALL_BROADCASTS = {
    BROADCAST_BYTES.name: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_incremental_sync_shuffled_rows(spark, inputs, out, sync: Callable) -> int:
    texts = {f"{i:064}": "old" for i in range(SIZE)}
    sync(
        spark,
        inputs.add(
            index_changes=[
                make_change_row(key, "/1", "old", "insert", 1) for key in texts
            ]
        ),
        out.path,
    )
    updates = dict.fromkeys(list(texts)[:20], "new")
    inputs.add(
        index_changes=[
            make_change_row(key, "/1", "new", "update_postimage", 2) for key in updates
        ]
    )
    with defaulting_to(spark, SMALL_BROADCASTS), traffic(spark) as metrics:
        entries_df = sync(spark, inputs.path, out.path)
    assert_rows(entries_df.select("search_id", "text"), (texts | updates).items())
    return metrics["shuffled_rows"]


def test_streaming_sync_does_not_shuffle_history_or_index(spark, inputs, out):
    assert (
        count_incremental_sync_shuffled_rows(
            spark, inputs, out, streams.stream_sync_index
        )
        < SIZE / 2
    )


def test_catch_up_does_not_shuffle_change_feed_or_index(spark, inputs, out):
    assert (
        count_incremental_sync_shuffled_rows(
            spark, inputs, out, indexing.catch_up_index
        )
        < SIZE / 2
    )


def test_streaming_sync_limits_scans_per_batch(spark, inputs, out):
    for version, max_scans in enumerate([2, 9, 11], start=1):
        inputs.add(
            index_changes=[
                make_change_row(f"{version}-{key}", "/1", "text", "insert", version)
                for key in range(SIZE)
            ]
        )
        with traffic(spark) as metrics:
            entries_df = streams.stream_sync_index(spark, inputs.path, out.path)
        assert metrics["read_rows"] <= max_scans * SIZE
    with traffic(spark) as metrics:
        assert entries_df.count() == 3 * SIZE
    assert metrics["read_rows"] == 3 * SIZE


def test_streaming_sync_handles_duplicate_rows_and_nulls(spark, inputs, out):
    paths_by_key = {
        "heir": ["/a", "/b", "/c"],
        "moved": ["/a"],
        "gone": ["/a"],
        "stays": ["/a", "/b"],
        "odd": [None, "/a"],
    }
    first_batch = [
        make_change_row(key, path, "old", "insert", 1)
        for key in paths_by_key
        for path in paths_by_key[key]
    ]
    deleted = [
        ("heir", "/a"),
        ("heir", "/b"),
        ("moved", "/a"),
        ("gone", "/a"),
        ("stays", "/b"),
        ("odd", "/a"),
    ]
    second_batch = [make_change_row(*pair, "old", "delete", 2) for pair in deleted]
    second_batch += [
        make_change_row("moved", "/z", None, "insert", 2),
        make_change_row(None, "/a", "", "insert", 2),
    ]
    for batch in (first_batch, second_batch):
        entries_df = streams.stream_sync_index(
            spark, inputs.add(index_changes=batch * 2), out.path
        )
    expected = [
        ("heir", "/c", "old"),
        ("moved", "/z", None),
        ("stays", "/a", "old"),
        ("odd", None, "old"),
    ]
    expected += [(None, "/a", "")]
    assert_rows(
        entries_df.select("search_id", "path", "text", "live_paths"),
        [(*row, 1) for row in expected],
    )
