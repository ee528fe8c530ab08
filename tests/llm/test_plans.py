"""Test the physical plan properties that determine cost at scale, including plans for intermediate tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from leafmill.llm import licenses, queries
from leafmill.operators import skew
from leafmill.settings import defaulting_to
from tests.llm.corpus import sorted_rows


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        original_write(writer, path)

    def capture_plans(query) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def count_text_shuffles(plans: str) -> int:
    """Count shuffles of text, either as a plain column or via ``collect_set``, excluding benchmark items."""
    text_exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (?!.*item_id#).*\b(?:text|turns)#", plans
    )
    return len(text_exchanges) + len(
        re.findall(r"partial_collect_set\(.*\btext#", plans)
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (queries.license_notices, 0),
        (queries.formatted_chats, 1),
        (queries.hilbert_shards, 0),
    ],
)
def test_uses_only_built_in_functions(plans_of, query, shuffles):
    plans = plans_of(query)
    assert (
        not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
        and count_text_shuffles(plans) == shuffles
    )


def test_license_scan_does_not_shuffle_text_when_candidates_exceed_broadcast_threshold(
    spark, data_dir, plans_of, monkeypatch
):
    expected = sorted_rows(queries.license_notices(spark, data_dir))
    for module in (licenses, skew):
        monkeypatch.setattr(
            module,
            "fits_broadcast",
            lambda measured: "doc_id" not in measured.rows.columns,
        )
    assert (
        expected and sorted_rows(queries.license_notices(spark, data_dir)) == expected
    )
    plans = plans_of(queries.license_notices)
    assert "SortMergeJoin" in plans and not re.search(
        r"\) Exchange\nInput .*\b(?:text|words|shingle)#", plans
    )


def test_chats_are_shuffled_once_without_broadcast_join(spark, plans_of):
    with defaulting_to(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = plans_of(queries.formatted_chats)
    assert "SortMergeJoin" in plans and count_text_shuffles(plans) == 1


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.benchmark_leaks, queries.piece_round_trip],
)
def test_document_text_is_not_shuffled(plans_of, query):
    plans = plans_of(query)
    assert (
        not re.search("Cartesian|NestedLoop", plans) and count_text_shuffles(plans) == 0
    )
