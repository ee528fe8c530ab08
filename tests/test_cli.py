"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from leafmill import cli
from leafmill.plans.options import resolve_job_options
from tests.comparison import assert_rows
from tests.samples import make_timestamp


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "submitted_session", lambda: spark)


def test_indexes_and_searches_folder(tmp_path, out, capsys):
    volume = tmp_path / "main" / "docs" / "files"
    volume.mkdir(parents=True)
    (volume / "trees.txt").write_text(
        "Oaks drop their leaves.\nPines keep their needles."
    )
    location_args = [
        "--catalog",
        "main",
        "--schema",
        "docs",
        "--warehouse",
        out.path,
        "--volumes-root",
        str(tmp_path),
    ]

    cli.main(["index", *location_args, "--types", "%", "--instructions", "Be brief."])
    assert json.loads(capsys.readouterr().out)["index_rows"] == 2
    (request_file,) = Path(out.path).glob("main/docs/assistant/*_create_*/*.json")
    assert (
        json.loads(request_file.read_text())["request"]["instructions"] == "Be brief."
    )
    cli.main(["search", *location_args, "--hits", "1", "Do pines have needles?"])
    stdout = capsys.readouterr().out
    assert "Pines keep" in stdout and "trees.txt" in stdout and "Oaks" not in stdout


def test_query_command_saves_result(spark, inputs, out):
    cli.main(
        [
            "query",
            "normalize_paths",
            "--data",
            inputs.add(file_removals=[("dbfs:/a", make_timestamp())]),
            "--save",
            out.path,
        ]
    )
    assert_rows(spark.read.parquet(out.path), [("dbfs:/a", make_timestamp(), "/a")])


def test_list_command_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(cli.discover_queries())
        and "files_to_index" in descriptions
    )


def test_option_precedence_is_cli_then_spark_conf_then_defaults(spark):
    conf_keys = [f"spark.leafmill.{option}" for option in ("catalog", "schema")]
    for key in conf_keys:
        spark.conf.set(key, "configured")
    try:
        settings = resolve_job_options(
            spark, {"catalog": "given", "schema": "", "warehouse": "/w"}
        )
    finally:
        for key in conf_keys:
            spark.conf.unset(key)
    assert (settings["catalog"], settings["schema"], settings["volume"]) == (
        "given",
        "configured",
        "files",
    )


def test_missing_catalog_reports_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["index", "--schema", "docs", "--warehouse", "/w"])
    assert "--catalog" in capsys.readouterr().err


def test_non_integer_sync_interval_reports_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "index",
                "--catalog",
                "main",
                "--schema",
                "docs",
                "--warehouse",
                "/w",
                "--sync-interval-ms",
                "1h",
            ]
        )
    assert "whole number" in capsys.readouterr().err
