"""Tests for the file, change feed and parser reply history reports, using hand-computed expected results."""

from leafmill.queries import assistants, documents, indexing, volume
from tests.comparison import assert_rows
from tests.samples import (
    make_timestamp,
    make_axis_vector,
    make_change_row,
    document,
    entry,
    make_png,
    make_reply_row,
    sha256,
    make_knowledge_source,
    status,
    write,
)


def test_moved_files_matches_closest_new_copy_within_one_minute(spark, inputs):
    writes = [
        write("dbfs:/old", b"first"),
        write("dbfs:/old", b"moved", 10),
        write("dbfs:/b", b"moved", 970),
        write("dbfs:/a", b"moved", 1030),
        write("dbfs:/existing", b"other"),
        write("dbfs:/existing", b"moved", 1000),
        write("dbfs:/edge", b"edge"),
        write("dbfs:/just in time", b"edge", 560),
        write("dbfs:/empty", b""),
        write("dbfs:/also empty", b"", 500),
    ]
    removals = [("/old", make_timestamp(1000))] * 2 + [
        ("dbfs:///edge", make_timestamp(500)),
        ("/edge", make_timestamp(499)),
        ("/empty", make_timestamp(500)),
    ]
    inputs.add(
        volume_files=writes,
        file_removals=[
            *removals,
            ("DBFS:/old", make_timestamp(1001)),
            (None, make_timestamp(1000)),
        ],
    )
    expected = [("dbfs:/old", make_timestamp(1000), "dbfs:/a", sha256("moved"))]
    expected += [
        ("dbfs:/edge", make_timestamp(500), "dbfs:/just in time", sha256("edge"))
    ]
    assert_rows(volume.moved_files(spark, inputs.path), expected)


def test_snapshot_diff_compares_content_with_exclusive_cutoffs(spark, inputs):
    writes = [
        write(path, b"old")
        for path in ("/edited", "/touched", "/removed", "/removed too late")
    ]
    writes += [
        write("/edited", b"new", days=20),
        write("/touched", b"old", days=20),
        write("/new", b"new", days=14),
    ]
    writes += [write("/too new", b"new", days=42), write("/passing", b"new", days=20)]
    removals = [
        ("dbfs:/removed", make_timestamp(days=14)),
        ("/removed too late", make_timestamp(days=42)),
        ("/passing", make_timestamp(days=20)),
    ]
    old_hash, new_hash = sha256("old"), sha256("new")
    expected = [
        ("/edited", "update", old_hash, new_hash),
        ("/removed", "delete", old_hash, None),
        ("/new", "insert", None, new_hash),
    ]
    assert_rows(
        volume.snapshot_diff(
            spark, inputs.add(volume_files=writes, file_removals=removals)
        ),
        expected,
    )


def test_net_changes_omits_changes_that_cancel_out(spark, inputs):
    changes = [
        make_change_row(key, "/1", "text", "insert", 1800)
        for key in ("case", "restored", "gone", "rewritten")
    ]
    changes += [
        make_change_row("case", "/1", "text", "update_preimage", 1801),
        make_change_row("case", "/1", "Text", "update_postimage", 1801),
        make_change_row("restored", "/1", "text", "delete", 1802),
        make_change_row("restored", "/1", "text", "insert", 1803),
        make_change_row("gone", "/1", "text", "delete", 1804),
        make_change_row("rewritten", "/1", "text", "delete", 1805),
        make_change_row("rewritten", "/1", "text", "insert", 1805),
        make_change_row("new", "/1", "b", "insert", 1806),
        make_change_row("new", "/1", "a", "insert", 1806),
    ]
    expected = [
        ("case", "/1", "update", "text", "Text", 1801),
        ("gone", "/1", "delete", "text", None, 1804),
    ]
    expected += [("new", "/1", "insert", None, "a", 1806)]
    assert_rows(
        indexing.net_changes(spark, inputs.add(index_changes=changes * 2)), expected
    )


def test_only_commits_affecting_min_path_require_sync(spark, inputs):
    steps = [
        ("/m", "text", "insert", (1, 0, 0, True)),
        ("/z", "text", "insert", (0, 0, 0, False)),
        ("/m", "text", "update_postimage", (0, 0, 0, False)),
        ("/m", "Text", "update_postimage", (0, 1, 0, True)),
        ("/m", "Text", "delete", (0, 1, 0, True)),
        ("/z", "text", "update_preimage", (0, 0, 0, False)),
        ("/z", "text", "delete", (0, 0, 1, True)),
    ]
    changes = [
        make_change_row("key", *step[:3], version)
        for version, step in enumerate(steps, start=1)
    ]
    expected = [(version, *step[3]) for version, step in enumerate(steps, start=1)]
    assert_rows(
        indexing.conditional_sync(spark, inputs.add(index_changes=changes)), expected
    )


def test_embedding_worklist_deduplicates_and_skips_texts_with_valid_embeddings(
    spark, inputs
):
    texts_by_key = {"a": "known", "b": "Known", "d": "zéro 😀", "c": "zéro 😀"}
    changes = [
        make_change_row(key, "/1", text, "insert", 1)
        for key, text in texts_by_key.items()
    ]
    existing_entries = [
        entry("other", "known", "/1", make_axis_vector(0)),
        entry("c", "zéro 😀", "/1", [0.0] * 64),
    ]
    inputs.add(
        index_changes=[
            *changes,
            make_change_row("a", "/2", "a later copy", "insert", 1),
        ],
        index_entries=existing_entries,
    )
    expected = [(sha256("Known"), 5, 1, "b"), (sha256("zéro 😀"), 6, 2, "c")]
    assert_rows(indexing.embedding_worklist(spark, inputs.path), expected)


def test_reparse_diff_compares_first_and_last_replies_with_text(spark, inputs):
    def make_key(element_id: int) -> tuple[str, str]:
        return sha256(f"{sha256('scan')}|{element_id}|text|0|_"), sha256("scan")

    bodies = [
        None,
        document("same", "old", "lost"),
        document("between"),
        document(" same\n", "new", " ", "more"),
        "{",
    ]
    replies = [
        make_reply_row(reply_id, b"scan", body) for reply_id, body in enumerate(bodies)
    ]
    inputs.add(
        parser_replies=[*replies, make_reply_row(9, b"parsed once", document("only"))]
    )
    expected = [
        (*make_key(1), "update", "old", "new"),
        (*make_key(2), "delete", "lost", None),
        (*make_key(3), "insert", None, "more"),
    ]
    assert_rows(documents.reparse_diff(spark, inputs.path), expected)


def test_layer_reconciliation_counts_files_per_layer(spark, inputs):
    bodies = {
        "good": document("a", "b"),
        "failed": '{"error_status":1}',
        "cut off": "{",
    }
    images = {name: make_png(name.encode()) for name in [*bodies, "unanswered"]}
    writes = [
        *(write(*image) for image in images.items()),
        write("copy", images["good"]),
    ]
    writes += [write("notes", b"text"), write("notes", images["good"], 1)]
    replies = [
        make_reply_row(reply_id, images[name], body)
        for reply_id, (name, body) in enumerate(bodies.items())
    ]
    counts_df = documents.layer_reconciliation(
        spark, inputs.add(volume_files=writes, parser_replies=replies)
    )
    assert_rows(
        counts_df, [("image/png", 5, 5, 3, 2, 4, 2), ("text/plain", 1, 0, 0, 0, 0, 0)]
    )


def test_source_health_reports_max_staleness_across_polls(spark, inputs):
    start_ms = int(make_timestamp().timestamp() * 1000)
    polls = [
        (
            1,
            7,
            make_timestamp(10),
            status(
                make_knowledge_source(start_ms),
                make_knowledge_source(0, kind="index"),
                {"files_source": {}},
            ),
        ),
        (
            2,
            7,
            make_timestamp(60),
            status(
                make_knowledge_source(start_ms + 5_000, state="updated"),
                make_knowledge_source(None, None, "index"),
            ),
        ),
        (3, 7, make_timestamp(99), "{"),
    ]
    expected = [
        (7, "files", "files", 2, 1, start_ms + 5_000, 55_000),
        (7, "index", "index", 2, 1, None, None),
    ]
    assert_rows(
        assistants.source_health(spark, inputs.add(assistant_polls=polls * 2)), expected
    )
