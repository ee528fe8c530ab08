"""Tests for inference with user-supplied models: batching, retries, cached results and layout analysis."""

import json

import numpy as np
from pyspark.sql import functions as F
from leafmill.inference.vision import LINES_SCHEMA, analyze_layout
from tests.samples import entry, write


def test_lines_are_grouped_into_typed_elements_in_reading_order(spark):
    lines = [
        (1, 0.1, 0.50, 0.02, "Overleaf"),
        (0, 0.1, 0.97, 0.02, "Page 1"),
        (0, 0.1, 0.33, 0.02, "goes on."),
        (0, 0.5, 0.30, 0.02, "paragraph"),
        (0, 0.1, 0.30, 0.02, "A"),
        (0, 0.1, 0.40, 0.02, "Another."),
        (0, 0.1, 0.25, 0.04, "Big"),
        (0, 0.1, 0.00, 0.02, "Draft"),
    ]
    ocr_df = spark.createDataFrame(
        [("scan", lines), ("blank", [])], f"image string, lines {LINES_SCHEMA}"
    )
    parsed = dict(
        analyze_layout(
            ocr_df.select("image", F.inline_outer("lines")), "image"
        ).collect()
    )

    assert json.loads(parsed["blank"]) == {"document": {"pages": [], "elements": []}}
    document = json.loads(parsed["scan"])["document"]
    assert [tuple(element.values()) for element in document["elements"]] == [
        (0, "page_header", 0, "Draft"),
        (1, "title", 0, "Big"),
        (2, "text", 0, "A paragraph goes on."),
        (3, "text", 0, "Another."),
        (4, "page_footer", 0, "Page 1"),
        (5, "text", 1, "Overleaf"),
    ]
    first_page = "Draft\nBig\nA paragraph goes on.\nAnother.\nPage 1"
    assert [tuple(page.values()) for page in document["pages"]] == [
        (0, 1, first_page),
        (1, 2, "Overleaf"),
    ]
