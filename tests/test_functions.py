"""Edge case tests for the column functions."""

import random
import sys
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leafmill.functions import filetypes, markup, paths, text, times, variants, vectors
from leafmill.functions.embedding import hashed_embedding
from tests import brute_force
from tests.samples import (
    BYTE_ORDER_MARK,
    INVALID_VECTORS,
    make_timestamp,
    make_axis_vector,
)

WHITESPACE_CHARS = [
    character for character in map(chr, range(sys.maxunicode)) if character.isspace()
]


@pytest.fixture
def evaluate(spark):
    def collect_results(function, values, arrow_type=None) -> list:
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(values), arrow_type)})
        )
        return df.select(function(F.col("value"))).toArrow()[0].to_pylist()

    return collect_results


@pytest.fixture
def check(evaluate):
    def assert_maps(function, expected: dict) -> None:
        assert dict(zip(expected, evaluate(function, expected))) == expected

    return assert_maps


def test_clean_text_drops_blank_lines_and_keeps_indentation(check):
    expected = {
        "a\n\n\nb": "a\nb",
        "a \r\n  b": "a\n  b",
        " a   b ": "a   b",
        " \n ": None,
        "": None,
        None: None,
    }
    check(text.clean_text, expected)


def test_clean_text_handles_all_unicode_whitespace(evaluate):
    def reference_clean_text(value: str) -> str | None:
        runs = ("".join(run) for _, run in groupby(value, str.isspace))
        return "".join(run[max(run.rfind("\n"), 0) :] for run in runs).strip() or None

    rng = random.Random(1)
    alphabet = [
        *WHITESPACE_CHARS,
        *"\n\n\nab",
        "\N{ZERO WIDTH SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\N{HERB}",
    ]
    values = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3_000)]
    assert sorted(text.WHITE_SPACE) == WHITESPACE_CHARS
    assert evaluate(text.clean_text, values) == [
        reference_clean_text(value) for value in values
    ]


def test_clean_text_handles_long_whitespace_run_in_linear_time(evaluate):
    value = "a" + " " * 2_000_000 + "b\nc"
    assert evaluate(text.clean_text, [value]) == [value]


def test_decode_text_replaces_invalid_bytes_per_unicode_standard(evaluate):
    rng = random.Random(2)
    alphabet = b"a\x80\x9f\xa0\xbb\xbf\xc0\xc3\xe0\xe9\xed\xef\xf0\xf4\xff"
    values = [bytes(rng.choices(alphabet, k=6)) for _ in range(3_000)]
    assert evaluate(text.decode_text, values) == [
        value.decode("utf-8-sig", "replace") for value in values
    ]


def test_snake_case(check):
    expected = {
        "_leafMill#v2_": "leaf_mill_v2",
        "myHTTPApp": "my_http_app",
        "AB1Cd": "ab1_cd",
        "café.Ünï": "caf_n",
        "A": "a",
        "--": "",
    }
    check(text.snake_case, expected)


def test_snake_case_matches_reference_for_all_short_names(evaluate):
    def reference_snake_case(name: str) -> str:
        spaced = ""
        for prev_char, char, next_char in zip(f" {name}", name, f"{name[1:]} "):
            starts_word = char.isupper() and (
                not prev_char.isupper() or next_char.islower()
            )
            spaced += " " * starts_word + (char if char.isalnum() else " ")
        return "_".join(spaced.lower().split())

    names = ["".join(characters) for characters in product("aB1-", repeat=5)]
    assert evaluate(text.snake_case, names) == [
        reference_snake_case(name) for name in names
    ]


def test_tokens_are_lowercased_individually(evaluate):
    values = [
        "It's 2x--FAST_ok",
        "ΟΔΟΣ.Α İz",
        "e\N{COMBINING ACUTE ACCENT}a ½ さくら",
        "?!",
    ]
    assert evaluate(text.tokens, values) == [
        brute_force.words(value) for value in values
    ]


def test_hashed_embedding(evaluate):
    values = ["red leaf, RED", "leaf red red", "...", "кофе " * 5_000 + "last"]
    *embeddings, null_embedding = evaluate(
        lambda value: hashed_embedding(value, 32), [*values, None]
    )
    np.testing.assert_allclose(
        embeddings, [brute_force.hash_embed(value, 32) for value in values], atol=1e-7
    )
    assert null_embedding is None


def test_os_path_strips_dbfs_scheme_once(check):
    unchanged = {
        path: path for path in ("file:/a", "DBFS:/a", " dbfs:/a", "/a%20b", None)
    }
    check(
        paths.os_path,
        {"dbfs:/a": "/a", "dbfs://a": "a", "dbfs:///a": "/a", "dbfs:dbfs:/a": "dbfs:/a"}
        | unchanged,
    )


def test_extracts_path_components(check):
    check(
        paths.name_extension,
        {
            "/a/b.tar.GZ": "gz",
            "/a.d/b": "",
            "/a/.profile": "",
            "/a/.b.c": "c",
            "b.": "",
        },
    )
    check(paths.folder_of, {"/a/b": "/a/", "b": "", "/a/": "/a/"})
    check(paths.enclosing_folders, {"s://é/b": ["s:/", "s://", "s://é/"], "b": []})


def test_detects_mime_type_from_content(check):
    expected = {
        b"": "inode/x-empty",
        b"\x89PNG\r\n\x1a\n": "image/png",
        b"\x89PNG\r\n": "application/octet-stream",
        b"\xff\xd8\xff": "image/jpeg",
        b"GIF87a": "image/gif",
        b"GIF88a": "text/plain",
        b"RIFF\n\0\0\0WEBP": "image/webp",
        b"BM1234\0\0\0\0": "image/bmp",
        b"BMW is no bitmap": "text/plain",
        b"MM\0*": "image/tiff",
        b"%PDF-": "application/pdf",
        b"PK\x03\x04": "application/zip",
        b"\x1f\x8b": "application/gzip",
        BYTE_ORDER_MARK + b" \n<?XML \xe9?>\r\n<SVG\xff": "image/svg+xml",
        b" " * 5_000 + b"<svg": "image/svg+xml",
        b"<?xml?><!-- --><svg": "text/xml",
        b"\t<!DocType HTML": "text/html",
        b"\x0c<html>": "text/plain",
        b"[not json\xe9": "application/json",
        BYTE_ORDER_MARK: "text/plain",
        b"caf\xe9": "application/octet-stream",
        b"\xed\xa0\x80": "application/octet-stream",
        None: None,
    }
    check(filetypes.detect_mime_type, expected)
    check(
        filetypes.usual_extension,
        {"image/jpeg": "jpg", "text/plain": "txt", "inode/x-empty": None},
    )


def test_mime_type_parsing_and_image_detection(check):
    def get_mime_parts(mime_type):
        parsed = filetypes.parse_mime(mime_type)
        return F.when(
            parsed.isNotNull(),
            F.array(parsed["mime_value"], parsed["main_type"], parsed["sub_type"]),
        )

    expected = {
        "\N{NO-BREAK SPACE}Image/PNG\n": ["Image/PNG", "image", "png"],
        "text/ Plain; a=B": ["text/ Plain; a=B", "text", " plain; a=b"],
        "svg": ["svg", "svg", ""],
        "/": ["/", "", ""],
    }
    check(get_mime_parts, expected | dict.fromkeys(["a/b/c", " ", None]))
    check(
        filetypes.is_image,
        {
            "image/": True,
            "IMAGE/png": False,
            " image/png": False,
            "image": False,
            None: False,
        },
    )


def test_html_blocks(check):
    expected = {
        "<TITLE>a</title><p class='x'>b <b>c</b>d<BR/>e": ["a", "b cd", "e"],
        "a<!-- <script> -->b<script>'<!--'</script>c": ["abc"],
        "a<style>never closed <p>b": ["a"],
        "<p>a<pre-view>b<param>c<scripts>d<p": ["abcd"],
        "<p> &amp;lt; &lt;p&gt;&nbsp; &copy;\r\n</p><p>&nbsp;</p>": ["&lt; <p> &copy;"],
    }
    check(markup.html_blocks, expected)


def test_svg_texts(check):
    svg = '<text x="1"/><textPath>no</textPath><text> a<tspan>&amp;lt;</tspan></text><text y="/2"></text >'
    check(markup.svg_texts, {svg: [" a&lt;", ""]})


def test_parse_document_requires_exactly_one_complete_json_value(check):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        " ",
        '{"a":',
        '{"a":1} x',
        "{}{}",
        "1,2",
        "{}]",
        "{'a':1}",
        "[1,]",
        "NaN",
        None,
    ]
    malformed += ['{},"end of JSON text"', '{},"end of JSON text"]']
    expected = {
        " {} ": "{}",
        "null": "null",
        '{"a":{"b":1,"b":2}}': '{"a":{"b":2}}',
    } | dict.fromkeys(malformed)
    check(lambda value: F.to_json(variants.parse_document(value)), expected)


def test_parse_document_remains_strict_with_very_long_strings(check):
    def get_field_length(template):
        text = F.replace(
            template, F.lit("*"), F.repeat(F.left(template, F.lit(1)), 21_000_000)
        )
        return F.length(
            variants.string_value(variants.field(variants.parse_document(text), "$.a"))
        )

    check(
        get_field_length,
        {
            '{"a":0,"a":"*"}': 21_000_000,
            "{'a':\"*\"}": None,
            '{"a":"*"} x': None,
            '{"a":"*",': None,
        },
    )


def test_integers_are_parsed_strictly(check):
    valid = {
        "12": 12,
        "-3": -3,
        "1.0": 1,
        "1e3": 1000,
        "-0.0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "1.5",
        '"12"',
        "true",
        "null",
        "[1]",
        str(2**63),
        "1e19",
        "1e-3",
        "1.00000000000000000001",
    ]
    check(
        lambda value: variants.integer_value(F.parse_json(value)),
        valid | dict.fromkeys(invalid),
    )
    check(
        lambda value: variants.integer_value(F.parse_json(value), "int"),
        {"7": 7, "3000000000": None},
    )


def test_vector_validation(evaluate):
    values = [make_axis_vector(3), make_axis_vector(0, -1e-30), *INVALID_VECTORS]
    assert evaluate(vectors.is_usable, values, pa.list_(pa.float32())) == [
        True,
        True,
    ] + [False] * len(INVALID_VECTORS)


def test_timestamp_truncation_uses_utc(check):
    before_1970 = make_timestamp(days=-30_000, seconds=5)
    check(
        lambda ts: times.utc_floor(ts, times.HOUR),
        {
            make_timestamp(3599.9): make_timestamp(),
            before_1970: make_timestamp(days=-30_000),
        },
    )
    check(
        times.utc_month,
        {
            make_timestamp(-1e-6): make_timestamp(days=-31).date(),
            make_timestamp(): make_timestamp().date(),
        },
    )
