"""Tests for deployments and their assistants. All names and status responses are synthetic."""

import json
from pathlib import Path

from leafmill.functions.polls import SYNC_INTERVAL_MS
from leafmill.queries import assistants, assistants_sql
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import UPDATED, make_timestamp, make_knowledge_source, status

NOW_MS = int(make_timestamp().timestamp() * 1000)
CUTOFF_MS = NOW_MS - SYNC_INTERVAL_MS


def test_sync_is_due_only_when_all_file_sources_were_updated_before_cutoff(
    spark, inputs
):
    cases = [
        (
            status(
                make_knowledge_source(5),
                make_knowledge_source(CUTOFF_MS - 1),
                make_knowledge_source(None, "FAILED", "index"),
            ),
            2,
            CUTOFF_MS - 1,
            "sync",
        ),
        (
            status(make_knowledge_source(CUTOFF_MS), make_knowledge_source(5)),
            2,
            CUTOFF_MS,
            "skip",
        ),
        (
            status(
                make_knowledge_source(5),
                {"files_source": {}},
                {"files_source": "text"},
                None,
                7,
            ),
            1,
            5,
            "sync",
        ),
        (
            status(make_knowledge_source(5), make_knowledge_source(5, UPDATED.lower())),
            2,
            None,
            "unknown",
        ),
        *(
            (
                status(make_knowledge_source(5), make_knowledge_source(updated_ms)),
                2,
                None,
                "unknown",
            )
            for updated_ms in (0, None, "5", 5.5, True)
        ),
        (status(make_knowledge_source(5, kind="index")), 0, None, "unknown"),
        (
            json.dumps(
                {"knowledge_assistant": {"knowledge_sources": make_knowledge_source(5)}}
            ),
            0,
            None,
            "unknown",
        ),
        (status(make_knowledge_source(5))[:-1], 0, None, "unknown"),
        (None, 0, None, "unknown"),
    ]
    data_dir = inputs.add(
        assistant_polls=[
            (poll_id, 1, make_timestamp(0.0009), case[0])
            for poll_id, case in enumerate(cases)
        ]
        * 2
    )
    assert_rows(
        assistants.refresh_due(spark, data_dir),
        [(poll_id, 1, *case[1:]) for poll_id, case in enumerate(cases)],
    )
    assert_matches_sql(
        assistants.source_health(spark, data_dir),
        assistants_sql.SOURCE_HEALTH_SQL,
        data_dir,
    )


def test_applies_defaults_and_flags_invalid_settings(spark, inputs):
    invalid_deployments = [
        (deployment_id, "b", None, "c", None, None, interval)
        for deployment_id, interval in enumerate(["5\n", "-5", "٥", "9" * 19], 2)
    ]
    deployments = [
        (0, "myHub", "", "A-b", None, "", ""),
        (1, "b", "prod", "c", "", "v", "007"),
        *invalid_deployments,
    ]
    deployments.append((6, "b", None, "", None, None, None))
    expected = [
        (
            0,
            True,
            SYNC_INTERVAL_MS,
            "/Volumes/A-b/myHub_dev/files",
            "a_b_my_hub_dev_file_index_search",
        ),
        (1, True, 7, "/Volumes/c/b/v", "c_b_file_index_search"),
        *((deployment_id, False, None, None, None) for deployment_id in range(2, 7)),
    ]
    resolved_df = assistants.resource_names(spark, inputs.add(deployments=deployments))
    assert_rows(resolved_df.drop("index_name", "assistant_name"), expected)


def test_writes_assistant_create_and_sync_requests(spark, inputs, out):
    schemas = ["new", "twice", "stale", "Stale", "silent"]
    deployments = [
        (deployment_id, "b", None, "c", schema, None, None)
        for deployment_id, schema in enumerate(schemas)
    ]
    deployments += [
        (5, "b", None, "c", "stale", None, str(NOW_MS)),
        (6, "b", None, None, None, None, None),
    ]
    name_templates = [
        "C_NEW_{}",
        "c_twice_{}",
        "old: abc_twice_{}_2",
        "c_stale_{0} or c_stale_{0}",
        "x_{0}c_silent_{0}",
    ]
    inputs.add(
        deployments=deployments,
        assistant_tiles=[
            *enumerate(
                template.format("knowledge_assistant") for template in name_templates
            ),
            (9, None),
        ],
        assistant_polls=[
            (1, 3, make_timestamp(), None),
            (2, 3, make_timestamp(), status(make_knowledge_source(5))),
            (3, 3, make_timestamp(-1), status(make_knowledge_source(NOW_MS))),
        ],
    )
    actions_df = assistants.set_up_assistants(spark, inputs.path, out.path)
    expected_actions = [
        "create",
        "ambiguous",
        "sync",
        "sync",
        "unknown",
        "skip",
        "invalid",
    ]
    assert_rows(
        actions_df.select("deployment_id", "action"), enumerate(expected_actions)
    )
    assert_matches_sql(actions_df, assistants_sql.ASSISTANT_ACTIONS_SQL, inputs.path)

    def read_json_lines(folder: str) -> list[dict]:
        part_files = Path(out.path, folder).glob("*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    (create_record,) = read_json_lines("create")
    files_source, index_source = create_record["request"]["knowledge_sources"]
    assert create_record["request"]["name"] == "c_new_knowledge_assistant"
    assert files_source["files_source"]["files"] == {"path": "/Volumes/c/new/files"}
    columns = {"doc_uri_col": "path", "text_col": "text"}
    assert index_source["index_source"]["index"] == {
        "name": "c.new.file_index_search_index",
        **columns,
    }
    assert read_json_lines("sync") == [{"tile_id": 3}]
    problems_df = spark.read.parquet((out / "problems").path)
    assert_rows(
        problems_df.select("deployment_id", "action"),
        [(1, "ambiguous"), (6, "invalid")],
    )
