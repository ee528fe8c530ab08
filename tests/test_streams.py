"""Tests that streaming jobs produce the same table regardless of how input is split across micro-batches and runs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leafmill.queries import streams, streams_sql
from leafmill.sources.inputs import stream_input
from leafmill.sources.locations import Location, shared_folder
from leafmill.sources.tables import AppendTable, KeyedTable
from leafmill.streaming.change_feed import sync_index_from_changes
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.samples import (
    make_timestamp,
    make_change_row,
    generate_skewed_change_feed,
    generate_skewed_index,
    generate_skewed_volume,
    sha256,
    make_knowledge_source,
    status,
)

VOLUME = generate_skewed_volume(6)
INDEX = generate_skewed_index(7)
POLLS = [
    (
        i,
        i % 4,
        make_timestamp(days=i * 7 % 5),
        status(make_knowledge_source(i * 13 % 6 * 10**12)) if i % 5 else None,
    )
    for i in [*range(30), 3, 4]
]


@pytest.fixture
def run_in_parts(spark, inputs, out, monkeypatch):
    """Return a runner that adds the input tables in three chunks and runs the query after each.

    The second run fails once, after writing to the sink but before committing its checkpoint.
    """

    def run(query, patch_target=(KeyedTable, "merge"), **tables):
        original_write = getattr(*patch_target)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        for chunk in range(3):
            for name, rows in tables.items():
                inputs.add(
                    **{
                        name: rows[
                            len(rows) * chunk // 3 : len(rows) * (chunk + 1) // 3
                        ]
                    }
                )
            if chunk == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="by the test"
                ):
                    patch.setattr(*patch_target, write_then_fail)
                    query(spark, inputs.path, out.path)
            else:
                result_df = query(spark, inputs.path, out.path)
        return result_df

    return run


def sync_pair_by_pair(spark, data_dir: str, out: str, **options):
    changes = stream_input(spark, data_dir, "index_changes")
    return sync_index_from_changes(changes, Location(spark, out), **options).entries()


@pytest.mark.parametrize(
    "query, sql, tables",
    [
        (streams.stream_arrival_counts, streams_sql.ARRIVAL_COUNTS_SQL, VOLUME),
        (streams.stream_upload_bursts, streams_sql.UPLOAD_BURSTS_SQL, VOLUME),
        (streams.stream_parse_latency, streams_sql.PARSE_LATENCY_SQL, VOLUME),
        (
            streams.stream_assistant_state,
            streams_sql.ASSISTANT_STATUS_SQL,
            {"assistant_polls": POLLS},
        ),
        (
            streams.stream_sync_index,
            streams_sql.STREAMED_INDEX_SQL,
            {"index_changes": generate_skewed_change_feed(8)},
        ),
    ],
    ids=["counts", "bursts", "latency", "assistants", "index"],
)
def test_stream_matches_sql_despite_late_rows_duplicates_and_restart(
    run_in_parts, inputs, query, sql, tables
):
    assert_matches_sql(run_in_parts(query, **tables), sql, inputs.path)


def test_delete_promotes_next_duplicate_without_recomputing_embedding(
    spark, inputs, out
):
    def apply_changes(model_version: float, *changes: tuple):
        model = {
            "embed": lambda text: F.array(F.lit(model_version).cast("float")),
            "dimensions": 1,
        }
        entries_df = sync_pair_by_pair(
            spark, inputs.add(index_changes=list(changes)), out.path, **model
        )
        return entries_df.select("path", "text", "live_paths", "embedding")

    inserts = [
        make_change_row("logo", path, "leaf", "insert", 1)
        for path in ("/a", "/b", "/c")
    ]
    assert_rows(apply_changes(1, *inserts), [("/a", "leaf", 3, [1.0])])
    deletion = make_change_row("logo", "/a", "leaf", "delete", 5)
    late_insert = make_change_row("logo", "/d", "leaf", "insert", 2)
    assert_rows(apply_changes(2, deletion, late_insert), [("/b", "leaf", 3, [1.0])])
    assert_rows(
        apply_changes(
            3, inserts[0], make_change_row("logo", "/b", "Leaf", "update_postimage", 6)
        ),
        [("/b", "Leaf", 3, [3.0])],
    )


def test_stream_search_processes_each_question_exactly_once(run_in_parts, inputs):
    inputs.add(index_entries=INDEX["index_entries"])
    results_df = run_in_parts(
        streams.stream_search,
        (AppendTable, "append"),
        question_log=INDEX["question_log"],
    )
    assert_matches_sql(results_df, streams_sql.BEST_PASSAGES_SQL, inputs.path)


def test_dedup_emits_each_content_hash_once(run_in_parts):
    deduped_rows = collect_rows(
        run_in_parts(streams.stream_dedup_content, (AppendTable, "append"), **VOLUME)
    )
    versions = {
        (sha256(content), length, path, time)
        for path, time, length, content in VOLUME["volume_files"]
    }
    assert sorted(row["content_hash"] for row in deduped_rows) == sorted(
        {version[0] for version in versions}
    )
    assert {tuple(row.values()) for row in deduped_rows} <= versions


def test_bounded_dedup_emits_each_content_hash_once_per_day_and_evicts_old_state(
    spark, run_in_parts, out
):
    writes = sorted(VOLUME["volume_files"], key=lambda row: row[1])
    deduped_rows = collect_rows(
        run_in_parts(
            streams.stream_dedup_bounded, (AppendTable, "append"), volume_files=writes
        )
    )
    versions = {
        (sha256(content), time.date(), length, path)
        for path, time, length, content in writes
    }
    assert sorted(
        (row["content_hash"], row["arrival_day"]) for row in deduped_rows
    ) == sorted({row[:2] for row in versions})
    assert {tuple(row.values()) for row in deduped_rows} <= versions

    state_df = spark.read.format("statestore").load((out / "progress").path)
    assert [
        row["day"] for row in collect_rows(state_df.select(F.col("key.day")).distinct())
    ] == [make_timestamp(days=42)]


def test_bounded_dedup_handles_out_of_order_backlog_and_logs_rows_behind_watermark(
    spark, inputs, out, caplog
):
    writes = sorted(VOLUME["volume_files"], key=lambda row: row[1], reverse=True)
    for start in range(0, len(writes), 50):
        inputs.add(volume_files=writes[start : start + 50])
    expected_keys = {(sha256(content), time.date()) for _, time, _, content in writes}
    deduped_df = streams.stream_dedup_bounded(
        spark, inputs.path, out.path, files_per_batch=1
    )
    assert_rows(deduped_df.select("content_hash", "arrival_day"), expected_keys)
    assert "behind the watermark" not in caplog.text

    streams.stream_dedup_bounded(
        spark,
        inputs.add(volume_files=[("late", make_timestamp(), 4, b"late")]),
        out.path,
    )
    assert "1 rows came behind the watermark" in caplog.text


def test_micro_batches_clean_up_temp_directories(spark, inputs, out):
    existing_dirs = shared_folder(spark).names()
    streams.stream_sync_index(
        spark,
        inputs.add(index_changes=[make_change_row("key", "/a", "text", "insert", 1)]),
        out.path,
    )
    assert shared_folder(spark).names() == existing_dirs
