"""Tests for the pipeline stages and the end-to-end job: incremental loads, reruns, crash recovery and refreshes."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from leafmill.operators.parsers import BuiltInParser, PluginParser, RetryingReplyParser
from leafmill.plans.assistant_setup import AssistantSettings
from leafmill.plans.index import VectorIndex
from leafmill.plans.job import IndexingJob, RepairReport, RunReport
from leafmill.queries import stages, stages_sql
from leafmill.sources.folders import write_files
from leafmill.sources.inputs import SCHEMAS, read_input
from leafmill.sources.locations import Location
from leafmill.sources.tables import AppendTable
from leafmill.sources.volumes import ArchivedVolume, FolderVolume, reload_files
from leafmill.streaming.layers import (
    bronze_table,
    ingest_new_paths,
    parse,
    silver_table,
)
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.samples import (
    generate_skewed_volume,
    document,
    make_pdf,
    make_png,
    make_reply_row,
    sha256,
    svg_file,
    write,
)


def upload(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_folder_is_indexed_incrementally_then_fully_refreshed(spark, tmp_path, out):
    root = tmp_path / "main" / "docs" / "files"
    job = IndexingJob(
        spark,
        "main",
        "docs",
        warehouse=out.path,
        volumes_root=str(tmp_path),
        mime_pattern="%",
    )

    def assert_indexed(*expected: tuple[str, str]) -> None:
        assert_rows(
            job.index.entries().select(
                F.substring_index("path", "/files/", -1), "text"
            ),
            expected,
        )

    upload(
        root,
        {"m/logo.svg": svg_file("leaf"), "notes": b"one\ntwo", "photo.png": make_png()},
    )
    assert job.run("first") == RunReport(3, 3, 3, 3, 0, 3, failed_parses=1)

    parquet_files = sorted(Path(out.path).rglob("*.parquet"))
    assert job.run() == RunReport(0, 0, 0, 0, 0, 3)
    assert sorted(Path(out.path).rglob("*.parquet")) == parquet_files

    upload(
        root,
        {
            "a/copy.svg": svg_file("leaf"),
            "report.pdf": make_pdf(b"(total) Tj"),
            "notes": b"rewritten",
        },
    )
    assert job.run("second") == RunReport(2, 2, 2, 1, 1, 4)
    assert_indexed(
        ("a/copy.svg", "leaf"),
        ("notes", "one"),
        ("notes", "two"),
        ("report.pdf", "total"),
    )
    expected_runs = [
        ("first", *RunReport(3, 3, 3, 3, 0, 3, failed_parses=1)),
        ("second", *RunReport(2, 2, 2, 1, 1, 4)),
    ]
    assert_rows(job.ledger.read(), expected_runs)

    (root / "a/copy.svg").unlink()
    action_counts_df = job.full_refresh().groupBy("action").count()
    assert_rows(
        action_counts_df, [("insert", 1), ("delete", 2), ("update", 1), ("keep", 1)]
    )
    assert_indexed(
        ("m/logo.svg", "leaf"), ("notes", "rewritten"), ("report.pdf", "total")
    )
    assert job.index.size() == 3
    changes = [(1, "insert", 3), (2, "insert", 2), (3, "insert", 1), (3, "delete", 3)]
    assert_rows(
        job.feed.read().groupBy("commit_version", "change_type").count(), changes
    )

    job.register("default")
    for table, quality in {
        "file_ingest": "bronze",
        "file_parse": "silver",
        "file_index": "gold",
    }.items():
        assert_rows(
            spark.sql(f"SHOW TBLPROPERTIES {table} ('quality')"), [("quality", quality)]
        )
    first_texts_df = spark.sql(
        "SELECT document:document.elements[0].content::string FROM file_parse"
    )
    assert_rows(first_texts_df, [("leaf",), ("rewritten",), ("total",), (None,)])


def test_preserves_special_characters_in_paths_and_rows_for_failed_files(
    spark, tmp_path, out
):
    root = tmp_path / "the volume"
    special_names = [
        "a b/100%25 #1+é.svg",
        "x=1/[a]{b}*?.svg",
        "at 10:30/ratio 1:2.svg",
        "back\\slash.svg",
    ]
    ignored_files = {
        "_draft.svg": svg_file(),
        ".git/a.svg": svg_file(),
        "_x=1/a.svg": svg_file(),
        "empty.svg": b"",
    }
    # The truncated SVG is synthetic.
    unparsable_files = {
        "gone.svg": svg_file("gone"),
        "torn.svg": b"<svg><text>torn</text>",
        "skipped.txt": b"no image",
    }
    upload(
        root,
        dict.fromkeys(special_names, svg_file("hello"))
        | ignored_files
        | unparsable_files,
    )

    volume = FolderVolume(Location(spark, str(root)), prefix="", files_per_batch=4)
    bronze = bronze_table(out / "bronze")
    silver = silver_table(out / "silver")
    ingest_new_paths(volume, bronze)
    assert_rows(
        bronze.read().select("path"),
        [(f"/{name}",) for name in [*special_names, *unparsable_files]],
    )

    (root / "gone.svg").unlink()
    parse(bronze.stream(), silver, volume, BuiltInParser())
    failed_stages = F.transform(
        "problems", lambda problem: F.substring_index(problem, ":", 1)
    )
    expected = [(f"/{name}", b"hello", []) for name in special_names]
    expected += [("/gone.svg", None, ["read"]), ("/torn.svg", None, ["convert"])]
    assert_rows(
        silver.read().select("path", "converted_content", failed_stages), expected
    )


def test_new_file_is_ingested_regardless_of_modification_time(spark, tmp_path, out):
    root = Location(spark, str(tmp_path / "volume"))
    bronze = bronze_table(out)
    uploads = [
        write("/recent", b"a"),
        write("/restored/from backup", b"bc", days=-4_000),
    ]
    for upload_row in uploads:
        files_df = spark.createDataFrame([upload_row], SCHEMAS["volume_files"])
        assert write_files(files_df, F.concat(F.lit(root.path), "path")) == 1
        ingest_new_paths(FolderVolume(root, prefix=""), bronze)
    assert_rows(
        bronze.read().select("path", "modification_time", "length"),
        [row[:3] for row in uploads],
    )


def test_reload_files_detects_changes_since_ingestion(spark, tmp_path, out):
    upload(tmp_path, {"same": b"old", "changed": b"new", "emptied": b""})
    old_hash = sha256("old")
    ingested_df = spark.createDataFrame(
        [(name, old_hash) for name in ("same", "changed", "emptied", "gone")]
    )
    reloaded_df = reload_files(
        ingested_df.toDF("path", "content_hash"),
        F.concat(F.lit(f"{tmp_path}/"), "path"),
        out,
    )
    expected = [
        ("same", b"old", False),
        ("changed", b"new", True),
        ("emptied", b"", True),
        ("gone", None, None),
    ]
    assert_rows(reloaded_df.drop("ingested_hash"), expected)
    assert_rows(spark.read.parquet(out.path).select("path"), [("gone",)])


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, inputs, out, monkeypatch, files_per_batch
):
    tables = generate_skewed_volume(4)
    writes = sorted(tables.pop("volume_files"), key=lambda row: row[1], reverse=True)
    inputs.add(volume_files=writes[:80], **tables)
    data_dir = inputs.add(volume_files=writes[70:])
    volume = ArchivedVolume(spark, data_dir, files_per_batch)
    job = stages.build_archive_job(
        volume, read_input(spark, data_dir, "parser_replies"), out.path
    )

    failed_layers = []
    original_append = AppendTable.append

    def append_then_fail_once(table, rows, batch, **metrics):
        result = original_append(table, rows, batch, **metrics)
        if (layer := table.tags.get("quality", "set aside")) not in failed_layers:
            failed_layers.append(layer)
            raise InterruptedError("stopped by the test")
        return result

    monkeypatch.setattr(AppendTable, "append", append_then_fail_once)
    for layer in ["set aside"] * bool(files_per_batch) + ["bronze", "silver", "gold"]:
        with pytest.raises(
            (StreamingQueryException, InterruptedError), match="stopped by the test"
        ):
            job.run()
        assert failed_layers[-1] == layer and not job.index.exists()
    job.run()

    assert_matches_sql(job.layers().bronze.read(), stages_sql.BRONZE_SQL, data_dir)
    expected_gold = run_sql(
        f"WITH {stages_sql.INGESTED_GOLD_CTE} SELECT path, search_id, text FROM gold",
        data_dir,
    )
    assert_rows(
        job.layers().gold.read().select("path", "search_id", "text"), expected_gold
    )
    assert_matches_sql(job.index.entries(), stages_sql.INDEX_OF_FILES_SQL, data_dir)


def model_is_down(text):
    return F.lit(None).cast("array<float>")


def list_commit_files(job: IndexingJob) -> list[Path]:
    return sorted(Path(job.home.path).rglob("_commit.json"))


def test_run_backfills_missing_embeddings_after_model_outage(spark, inputs, out):
    volume = ArchivedVolume(
        spark, inputs.add(volume_files=[write("a", svg_file("one", "two"))])
    )
    outage_job = IndexingJob(
        spark, "main", "docs", warehouse=out.path, files=volume, embed=model_is_down
    )
    assert outage_job.run() == RunReport(1, 1, 2, 2, 0, 2, unembedded=2)

    recovered_job = IndexingJob(spark, "main", "docs", warehouse=out.path, files=volume)
    assert recovered_job.run() == RunReport(0, 0, 0, 0, 0, 2)
    question_df = spark.range(1).select(
        F.col("id").alias("question_id"), F.lit("two").alias("text")
    )
    assert_rows(recovered_job.index.search(question_df, 1).select("text"), [("two",)])


def test_repair_reparses_only_failed_content_once_per_hash(spark, inputs, out):
    calls = spark.sparkContext.accumulator(0)
    parsed_png = make_png(b"sound")
    failed_png = make_png(b"unlucky")

    def make_job(parse_file) -> IndexingJob:
        return IndexingJob(
            spark,
            "main",
            "docs",
            warehouse=out.path,
            files=volume,
            parser=PluginParser(parse_file),
        )

    writes = [
        write("sound", parsed_png),
        *(write(f"copy {i}", failed_png) for i in range(5)),
    ]
    volume = ArchivedVolume(spark, inputs.add(volume_files=writes))
    assert (
        make_job({parsed_png: document("first")}.__getitem__).run().failed_parses == 5
    )

    job = make_job(lambda content: calls.add(1) or document("second"))
    assert (
        job.repair()
        == RepairReport(parsed=5, embedded=0, failed_contents=0, unembedded=0)
        and calls.value == 1
    )
    assert_rows(
        job.layers().silver.read().groupBy("attempts").count(), [(1, 1), (2, 5)]
    )
    assert_rows(
        job.index.entries().select("path", "text"),
        [("sound", "first"), ("copy 0", "second")],
    )


def test_repair_retries_stored_replies_in_order_and_is_idempotent(spark, inputs, out):
    bodies = {
        "third": [None, "{", document("third"), document("later")],
        "never": ["[]", "{}"],
        "silent": [],
    }
    images = {name: make_png(name.encode()) for name in bodies}
    attempts = [(name, body) for name in bodies for body in bodies[name]]
    replies = [
        make_reply_row(reply_id, images[name], body)
        for reply_id, (name, body) in enumerate(attempts)
    ]
    inputs.add(
        volume_files=[write(*image) for image in images.items()],
        parser_replies=replies * 2,
    )
    job_kwargs = {"warehouse": out.path, "files": ArchivedVolume(spark, inputs.path)}
    IndexingJob(spark, "main", "docs", **job_kwargs).run()

    parser = RetryingReplyParser(read_input(spark, inputs.path, "parser_replies"))
    job = IndexingJob(spark, "main", "docs", **job_kwargs, parser=parser)
    assert job.repair() == RepairReport(1, 0, 2, 0)
    assert_rows(
        job.layers().silver.read().select("path", "attempts"),
        [("third", 3), ("never", 2), ("silent", 1)],
    )
    assert_rows(job.index.entries().select("text"), [("third",)])
    commits = list_commit_files(job)
    assert (
        job.repair() == RepairReport(0, 0, 2, 0) and list_commit_files(job) == commits
    )


def test_full_refresh_publishes_only_changed_rows(spark, inputs, out):
    def make_job() -> IndexingJob:
        replies_df = read_input(spark, inputs.path, "parser_replies")
        return stages.build_archive_job(
            ArchivedVolume(spark, inputs.path), replies_df, out.path
        )

    inputs.add(
        volume_files=[write("a", make_png())],
        parser_replies=[make_reply_row(1, make_png(), document("same", "old"))],
    )
    make_job().run()
    inputs.add(volume_files=[write("a", b"an overwrite, which a run ignores", 1)])
    make_job().run()
    inputs.add(parser_replies=[make_reply_row(2, make_png(), document("same", "new"))])
    for _ in range(2):
        make_job().full_refresh()

    feed = make_job().feed
    rebuilt_index = VectorIndex(out / "rebuilt")
    expected = [(1, "insert", "same"), (1, "insert", "old")]
    expected += [(3, "update_preimage", "old"), (3, "update_postimage", "new")]
    assert_rows(feed.read().select("commit_version", "change_type", "text"), expected)
    rebuilt_index.create_from_feed(feed.read())
    assert_rows(rebuilt_index.entries(), make_job().index.entries().collect())


def test_assistant_is_created_once_after_index_sync_and_synced_only_when_due(
    spark, inputs, out
):
    volume = ArchivedVolume(
        spark, inputs.add(volume_files=[write("a", svg_file("one"))])
    )
    job_kwargs = {
        "warehouse": out.path,
        "files": volume,
        "assistant": AssistantSettings(sync_interval_ms=100),
    }
    failing_job = IndexingJob(
        spark,
        "main",
        "docs",
        **job_kwargs,
        embed=lambda text: F.raise_error(text).cast("array<float>"),
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        failing_job.run(now_ms=0)
    assert failing_job.assistant.requests() == []

    job = IndexingJob(spark, "main", "docs", **job_kwargs)
    outcomes = [job.run(now_ms=now)[-2:] for now in (1000, 1100, 1101, 1101)]
    assert outcomes == [
        ("create", 1000),
        ("skip", 1000),
        ("sync", 1101),
        ("skip", 1101),
    ]
    create_request, sync_request = (
        spark.read.json(request.path).first() for request in job.assistant.requests()
    )
    assert (
        create_request.request.name
        == sync_request.assistant_name
        == "main_docs_knowledge_assistant"
    )


@pytest.mark.parametrize(
    "names",
    [{"catalog": ""}, {"schema": None}, {"volume": ""}, {"schema": "../elsewhere"}],
)
def test_invalid_identifier_fails_before_any_write(spark, inputs, out, names):
    with pytest.raises(ValueError, match=next(iter(names))):
        stages.files_to_index(spark, inputs.path, out.path, **names)
    assert not out.exists()


def test_missing_source_fails_before_any_write(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="volume_files"):
        stages.ingest_files(spark, str(tmp_path / "nowhere"), out.path)
    assert not out.exists()


def test_empty_volume_produces_empty_index(spark, inputs):
    assert_rows(stages.files_to_index(spark, inputs.path), [])
