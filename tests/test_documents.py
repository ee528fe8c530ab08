"""Tests for flattening loosely typed parser output into text rows. The malformed documents are synthetic."""

import json

import pytest

from leafmill.operators.flattening import flatten_to_gold, with_document
from leafmill.queries import documents, documents_sql
from leafmill.sources.inputs import read_input
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import document, sha256

ITEM = {"id": 1, "content": "kept"}


def wrap_document_json(**fields) -> str:
    return json.dumps({"document": fields})


def parsed_files(**parsed: str | None) -> list[tuple]:
    return [("hash", path, text, None) for path, text in parsed.items()]


def test_invalid_field_becomes_null_without_affecting_other_fields(spark, inputs):
    elements = [
        {
            "id": "12",
            "type": 7,
            "page_id": 1.0,
            "page_number": 3_000_000_000,
            "content": {"z": "é", "a": [True]},
        },
        None,
        {"ID": 4, "id": 1.5, "page_number": 2, "content": None, "unknown": 1},
    ]
    rows = parsed_files(
        a=wrap_document_json(elements=elements, pages={"id": 5}),
        b=wrap_document_json(elements=[ITEM, 3], pages="none"),
    )
    expected = [
        ("a", "element", 0, None, "7", 1, None, '{"a":[true],"z":"é"}'),
        ("a", "element", 1, None, None, None, None, None),
        ("a", "element", 2, None, None, None, 2, None),
        ("a", "page", 0, 5, None, None, None, None),
    ]
    assert_rows(
        documents.typed_items(spark, inputs.add(parsed_files=rows * 2)), expected
    )


def test_search_id_uses_null_placeholders_and_ignores_path_and_text(spark, inputs):
    rows = parsed_files(
        a=wrap_document_json(elements=[ITEM, ITEM], pages=[]),
        b=wrap_document_json(elements=[], pages=[ITEM | {"content": 5}]),
    )
    gold_df = flatten_to_gold(
        with_document(read_input(spark, inputs.add(parsed_files=rows), "parsed_files"))
    )
    key = sha256("hash|1|_|_|_")
    assert_rows(
        gold_df.select("path", "search_id", "text"),
        [("a", key, "kept"), ("a", key, "kept"), ("b", key, "5")],
    )


def test_documents_without_output_rows_are_quarantined_and_partially_recovered(
    spark, inputs, out
):
    rejected = {
        "no_output": None,
        "invalid_json": document("cut")[:-1],
        "no_document": '{"document":[]}',
        "elements_missing": wrap_document_json(elements=None, pages=[ITEM]),
        "pages_missing": wrap_document_json(elements=[ITEM, {"content": " "}]),
        "no_items": document(),
        "all_blank": wrap_document_json(elements=[None], pages=[{"content": "\x1c\n"}]),
    }
    data_dir = inputs.add(parsed_files=parsed_files(**rejected, sound=document("kept")))

    expected = [
        (reason, "hash", reason, int(reason.endswith("missing"))) for reason in rejected
    ]
    assert_rows(documents.parsed_quarantine(spark, data_dir, out.path), expected)
    assert_rows(
        spark.read.parquet((out / "quarantine").path).select("reason", "parsed"),
        rejected.items(),
    )

    strict_df = flatten_to_gold(
        with_document(read_input(spark, data_dir, "parsed_files"))
    )
    assert_rows(strict_df.select("path"), [("sound",)])
    expected_lenient = [
        ("sound", False),
        ("elements_missing", True),
        ("pages_missing", True),
    ]
    assert_rows(
        documents.build_index_lenient(spark, data_dir).select("path", "recovered"),
        expected_lenient,
    )


def test_page_text_orders_elements_by_id_then_position(spark, inputs):
    texts = [(None, "last"), (2, "b"), (1, " a "), (2, "c"), (0, " ")]
    elements = [
        {"id": element_id, "page_id": 0, "content": text} for element_id, text in texts
    ]
    elements += [
        {"page_id": 9, "page_number": 1, "content": "stray"},
        {"content": "pageless"},
    ]
    pages = [
        {"id": 0, "page_number": 8},
        {"id": 0, "page_number": 4},
        {"id": 1, "page_number": 5, "content": "bare"},
    ]
    data_dir = inputs.add(
        parsed_files=parsed_files(a=wrap_document_json(elements=elements, pages=pages))
    )
    assert_rows(
        documents.page_text(spark, data_dir),
        [("a", 0, 4, 4, "a\nb\nc\nlast"), ("a", 9, None, 1, "stray")],
    )


def test_schema_profile_covers_all_nesting_levels(spark, inputs):
    rows = parsed_files(
        a='{"a.b":[[1,2.5],null],"a":{"b":[]}}', b='{"a":true}', c='"text"', d="{"
    )
    expected = [
        ("$", "object", 2, 2),
        ("$", "string", 1, 1),
        ("$.a", "object", 1, 1),
        ("$.a", "boolean", 1, 1),
        ("$.a.b", "array", 2, 1),
        ("$.a.b[]", "array", 1, 1),
        ("$.a.b[]", "null", 1, 1),
        ("$.a.b[][]", "number", 2, 1),
    ]
    assert_rows(
        documents.parsed_schema_profile(spark, inputs.add(parsed_files=rows * 2)),
        expected,
    )


def test_schema_profile_handles_deep_nesting_in_multiple_passes(spark, inputs):
    nested_json = "[" * 19 + "1,1,null" + "]" * 19
    expected = [
        ("$" + "[]" * depth, "array", 2 if depth else 1, 1) for depth in range(20)
    ]
    expected += [("$" + "[]" * 20, "number", 4, 1), ("$" + "[]" * 20, "null", 2, 1)]
    data_dir = inputs.add(parsed_files=parsed_files(a=f"[{nested_json},{nested_json}]"))
    assert_rows(documents.parsed_schema_profile(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_key_audit_distinguishes_duplicates_from_conflicts(spark, inputs):
    copies = {f"copy {i}": document("logo", f"caption {i % 2}") for i in range(30)}
    data_dir = inputs.add(
        parsed_files=[
            *parsed_files(**copies),
            ("other", "alone", document("once"), None),
        ]
    )
    assert_matches_sql(
        documents.key_audit(spark, data_dir), documents_sql.SHARED_KEYS_SQL, data_dir
    )
