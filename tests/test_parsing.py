"""Tests for file parsing and conversion. The corrupt files are synthetic test data."""

import gzip

from pyspark.sql import functions as F

from leafmill.formats.archives import leaves
from leafmill.functions.filetypes import PDF
from leafmill.operators import archives
from leafmill.operators.conversion import STANDARD_CONVERTERS, convert, python_converter
from leafmill.operators.parsers import BuiltInParser, StoredReplyParser, apply_parser
from leafmill.queries import inference, parsing, volume
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import shared_folder
from tests.comparison import assert_rows
from tests.samples import (
    BYTE_ORDER_MARK,
    document,
    make_pdf,
    make_png,
    make_reply_row,
    sha256,
    make_pptx,
    svg_file,
    make_docx,
    write,
    make_zip,
)

FILES = {
    "notes": BYTE_ORDER_MARK + b" first\r\n \n\fsecond",
    "page": b"<html><p>caf\xe9</p><p>\xe3\x80\x80</p><p>end",
    "report": make_pdf(b"( ) Tj (intro) Tj", b"", b"(outro) Tj", compress=True),
    "letter": make_docx("<w:p><w:t>Dear reader </w:t></w:p>"),
    "talk": make_pptx({10: "thanks", 2: "agenda"}),
    "bundle": make_zip(("a.txt", "inside")),
    "torn report": make_pdf(b"(lost) Tj")[:-9],
    "torn letter": make_docx("<w:p>"),
    "photo": make_png(b"Comment\0sunset"),
}
# Only the earliest version of each path is used, so overwrites and duplicate rows must not affect the output.
WRITES = [write("photo", FILES["report"], 5), write("report", FILES["talk"], 5)]
WRITES += [write(path, content) for path, content in FILES.items()] * 2


def read_reported_paths(location, folder: str = "unreadable") -> set[str]:
    return {
        row["path"]
        for row in location.spark.read.parquet((location / folder).path).collect()
    }


def test_parse_text_extracts_pages_and_lines(spark, inputs):
    expected = [
        ("notes", "page", 0, None, 1, " first\r\n \n"),
        ("notes", "page", 1, None, 2, "second"),
        ("notes", "element", 0, 0, None, " first\r"),
        ("notes", "element", 1, 1, None, "second"),
    ]
    assert_rows(parsing.parse_text(spark, inputs.add(volume_files=WRITES)), expected)


def test_parse_pdf_extracts_text_and_reports_corrupt_files(spark, inputs, out):
    expected = [
        ("report", 0, 1, " "),
        ("report", 1, 1, "intro"),
        ("report", 2, 3, "outro"),
    ]
    assert_rows(
        parsing.parse_pdf(spark, inputs.add(volume_files=WRITES), out.path), expected
    )
    assert read_reported_paths(out) == {"torn report"}


def test_parse_office_extracts_text_and_reports_corrupt_files(spark, inputs, out):
    expected = [
        ("letter", 0, 1, "Dear reader "),
        ("talk", 0, 2, "agenda"),
        ("talk", 1, 10, "thanks"),
    ]
    assert_rows(
        parsing.parse_office(spark, inputs.add(volume_files=WRITES), out.path), expected
    )
    assert read_reported_paths(out) == {"torn letter"}


def test_file_source_uses_gold_table_key_format(spark, inputs, out):
    def make_passage_row(
        path: str, element_id: int, mime_type: str, page: int, text: str
    ) -> tuple:
        content_hash = sha256(FILES[path])
        return (
            path,
            element_id,
            content_hash,
            mime_type,
            page,
            sha256(f"{content_hash}|{element_id}|text|{page}|_"),
            text,
        )

    expected = [
        make_passage_row("notes", 0, "text/plain", 0, "first"),
        make_passage_row("notes", 1, "text/plain", 1, "second"),
        make_passage_row("page", 0, "text/html", 0, "caf\N{REPLACEMENT CHARACTER}"),
        make_passage_row("page", 2, "text/html", 0, "end"),
        make_passage_row("report", 1, "application/pdf", 0, "intro"),
        make_passage_row("report", 2, "application/pdf", 2, "outro"),
        make_passage_row("letter", 0, "application/zip", 0, "Dear reader"),
        make_passage_row("talk", 0, "application/zip", 1, "agenda"),
        make_passage_row("talk", 1, "application/zip", 9, "thanks"),
    ]
    assert_rows(
        parsing.index_file_source(spark, inputs.add(volume_files=WRITES), out.path),
        expected,
    )
    assert_rows(spark.read.parquet((out / "passages").path), expected)
    assert read_reported_paths(out) == {"torn report", "torn letter"}


def test_plugin_failure_does_not_affect_other_files(spark, inputs, out):
    data_dir = inputs.add(
        volume_files=[
            *WRITES,
            write("blank", make_png()),
            write("torn", make_png()[:-2]),
        ]
    )
    expected = [
        ("photo", "ok", ["sunset"]),
        ("blank", "ok", []),
        ("torn", "failed", None),
    ]
    assert_rows(parsing.parse_plugin(spark, data_dir, out.path), expected)
    assert read_reported_paths(out, "failures") == {"torn"}


def test_non_json_plugin_output_is_marked_failed(spark, inputs, out):
    outputs = {
        b"good": document("fine"),
        b"cut": '{"document":',
        b"nothing": None,
        b"number": 7,
    }
    data_dir = inputs.add(
        volume_files=[write(content.decode(), content) for content in outputs]
    )
    expected = [
        ("good", "ok", ["fine"]),
        *((path, "failed", None) for path in ("cut", "nothing", "number")),
    ]
    assert_rows(
        parsing.parse_plugin(spark, data_dir, out.path, outputs.get, "text/plain"),
        expected,
    )


def test_archives_are_unpacked_once_from_their_earliest_version(
    spark, inputs, as_if_large
):
    nested_zip = make_zip(("a", "x"), ("a", "x"), ("b.gz", gzip.compress(b"")))
    truncated_gzip = b"\x1f\x8b"
    writes = [*WRITES, write("nested", nested_zip), write("torn", truncated_gzip)]
    writes += [write("notes", nested_zip, 9), write("torn", nested_zip, 9)]
    expected = [
        ("bundle", ["a.txt"], 1, 6, sha256("inside"), "text/plain", False),
        *[("nested", ["a"], 1, 1, sha256("x"), "text/plain", False)] * 2,
        ("nested", ["b.gz", ""], 2, 0, sha256(""), "inode/x-empty", False),
        ("torn", [], 0, 2, sha256(truncated_gzip), "application/gzip", True),
    ]
    assert_rows(
        volume.unpack_archives(spark, inputs.add(volume_files=writes)), expected
    )


def test_later_archive_versions_are_not_opened(spark, inputs, monkeypatch):
    first_version = make_zip(("a", "x"))
    second_version = make_zip(("b", "y"))

    def unpack_first_version_only(content: bytes):
        if content != first_version:
            raise ValueError("opened needlessly")
        return leaves(content)

    monkeypatch.setattr(archives, "leaves", unpack_first_version_only)
    data_dir = inputs.add(
        volume_files=[
            write("bundle", second_version, 9),
            *[write("bundle", first_version)] * 2,
        ]
    )
    assert_rows(
        volume.unpack_archives(spark, data_dir).select("path", "members"),
        [("bundle", ["a"])],
    )


def test_overwrites_are_ignored_above_broadcast_threshold(spark, inputs, as_if_large):
    archive_writes = [
        write("bundle", make_zip(("b", "y")), 9),
        *[write("bundle", make_zip(("a", "x")))] * 2,
    ]
    document_writes = [
        write("report", FILES["report"]),
        write("report", FILES["talk"], 5),
        write("bundle", FILES["report"], 5),
    ]
    data_dir = inputs.add(volume_files=archive_writes + document_writes)
    assert_rows(
        volume.unpack_archives(spark, data_dir).select("path", "members"),
        [("bundle", ["a"])],
    )
    assert_rows(parsing.parse_pdf(spark, data_dir).select("path"), [("report",)] * 3)


def test_large_batch_uses_latest_replies_without_materializing_them(spark, inputs):
    data_dir = inputs.add(
        parser_replies=[
            make_reply_row(2, b"logo", document("new")),
            make_reply_row(1, b"logo", document("old")),
        ]
    )
    files_df = spark.range(2).select(
        F.col("id").cast("string").alias("path"),
        F.lit(sha256("logo")).alias("loaded_hash"),
    )
    existing_dirs = set(shared_folder(spark).names())
    parsed_df = StoredReplyParser(read_input(spark, data_dir, "parser_replies")).parse(
        files_df
    )
    assert_rows(
        parsed_df.select("path", "parsed"),
        [("0", document("new")), ("1", document("new"))],
    )
    assert len(set(shared_folder(spark).names()) - existing_dirs) == 1


def test_streamed_archive_member_mime_type_matches_full_content_detection(
    spark, inputs
):
    padding_length = 3 << 20
    contents = [
        BYTE_ORDER_MARK
        + b" \n" * padding_length
        + b"<?XML "
        + b"x" * padding_length
        + b"?>"
        + b"\t" * padding_length
        + b"<svg/>",
        b"<?xml" + b" " * padding_length,
        b" " * padding_length + b"<!DOCTYPE html>",
        b" %PDF-",
        b"a" + "é".encode() * padding_length,
        b"a" * padding_length + b"\xc3",
        b"\xff\xd8",
    ]
    writes = [write(str(i), content) for i, content in enumerate(contents)]
    inputs.add(
        volume_files=[
            *writes,
            *(
                write(f"{path}.gz", gzip.compress(content))
                for path, _, _, content in writes
            ),
        ]
    )
    unpacked_df = volume.unpack_archives(spark, inputs.path).select(
        F.substring_index("path", ".", 1), "mime_type"
    )
    detected_df = volume.detect_file_type(spark, inputs.path).filter(
        ~F.col("path").endswith(".gz")
    )
    assert_rows(unpacked_df, detected_df.select("path", "mime_type").collect())


def test_svg_text_is_parsed_regardless_of_leading_characters(spark):
    texts = {
        "[Draft] plan": "[Draft] plan",
        "{x}": "{x}",
        "&lt;html&gt;": "<html>",
        "%PDF-1.7": "%PDF-1.7",
    }
    svg_rows = [("image/svg+xml", svg_file(text)) for text in texts]
    files_df = spark.createDataFrame(svg_rows, "mime_type string, content binary")
    parsed_df = apply_parser(convert(files_df), BuiltInParser())
    assert_rows(
        parsed_df.selectExpr("document:document.elements[0].content::string"),
        zip(texts.values()),
    )


def test_each_distinct_svg_is_rasterized_once(spark, inputs, as_if_large):
    call_count = spark.sparkContext.accumulator(0)

    def render(content: bytes) -> bytes:
        call_count.add(1)
        return make_png(content[: content.index(b"</svg>")])

    logo = svg_file("logo")
    truncated_svg = svg_file("torn")[:-3]
    writes = [
        *WRITES,
        write("torn", truncated_svg),
        *(write(f"logo {i}", logo) for i in range(20)),
    ]
    expected = [
        (f"logo {i}", sha256(logo), make_png(logo.removesuffix(b"</svg>")), True)
        for i in range(20)
    ]
    rendered_df = inference.rasterize_svg(
        spark, inputs.add(volume_files=writes), render
    )
    assert_rows(
        rendered_df, [*expected, ("torn", sha256(truncated_svg), truncated_svg, False)]
    )
    assert call_count.value == 2


def run_converters(spark, files: list[tuple], converters):
    files_df = spark.createDataFrame(
        files, "mime_type string, content binary"
    ).withColumn("given", F.col("content"))
    return convert(files_df, converters).select(
        "mime_type", "given", "content", "converted", "failed_converters"
    )


def test_standard_converters(spark):
    double_bom = BYTE_ORDER_MARK * 2
    expected = [
        (" IMAGE/SVG+xml", svg_file("a", "b"), b"a\nb", True, []),
        ("image/svg", svg_file(), None, True, []),
        ("image/svg", b"<svg>\xff</svg>", b"<svg>\xff</svg>", False, ["svg_to_text"]),
        ("image/svg", b"", b"", False, []),
        ("image/svg", None, None, False, []),
        ("text", double_bom, BYTE_ORDER_MARK, True, []),
        ("text/csv", b"a,b", b"a,b", False, []),
        ("text/a/b", double_bom, double_bom, False, []),
        (None, double_bom, double_bom, False, []),
    ]
    assert_rows(
        run_converters(spark, [row[:2] for row in expected], STANDARD_CONVERTERS),
        expected,
    )


def test_convert_uses_first_matching_converter_that_succeeds(spark):
    converters = [
        python_converter(
            "broken test", lambda main_type, subtype: 1 / 0, lambda content: b"never"
        ),
        python_converter(
            "double",
            lambda main_type, subtype: main_type == "text",
            lambda content: b"%d" % (2 * int(content)),
        ),
        python_converter(
            "upper", lambda main_type, subtype: subtype == "plain", bytes.upper
        ),
    ]
    expected = [
        ("text/plain", b"21", b"42", True, []),
        ("text/plain", b"0", b"0", False, []),
        ("text/plain", b"word", b"WORD", True, ["double"]),
        ("text/csv", b"word", b"word", False, ["double"]),
        ("image/png", b"21", b"21", False, []),
    ]
    assert_rows(
        run_converters(spark, [row[:2] for row in expected], converters), expected
    )
