"""File conversion and text extraction queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.formats.png import text_chunks_document
from leafmill.functions.filetypes import HTML, PDF, PNG, ZIP, detect_mime_type
from leafmill.functions.items import elements
from leafmill.operators.conversion import STANDARD_CONVERTERS, Converter, convert
from leafmill.operators.extraction import (
    numbered_blocks,
    pages_and_lines,
    read_documents,
    searchable_blocks,
)
from leafmill.operators.files import get_earliest_versions, get_ingested_files
from leafmill.operators.parsers import (
    PluginParser,
    apply_parser,
    find_unparsed_contents,
)
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import Location, output_folder
from leafmill.sources.reports import write_report
from leafmill.sources.staging import materialize, store


def convert_content(
    spark: SparkSession, data_dir: str, further: Sequence[Converter] = ()
) -> DataFrame:
    """Apply the standard converters, then those in ``further``, to the content of each labelled file."""
    join_keys = ["path", "modification_time"]
    labels = read_input(spark, data_dir, "type_labels").distinct()
    contents = (
        read_input(spark, data_dir, "volume_files")
        .select(*join_keys, "content")
        .dropDuplicates(join_keys)
    )
    converted = convert(
        labels.join(contents, join_keys, "left"), [*STANDARD_CONVERTERS, *further]
    )
    return converted.drop("converted_type", "failed_converters")


def _read_versions_for_type(
    spark: SparkSession, data_dir: str, mime_type: str
) -> DataFrame:
    """Read all versions, since any may be a path's earliest, with null ``content`` for other MIME types."""
    content = F.when(detect_mime_type(F.col("content")) == mime_type, F.col("content"))
    return read_input(spark, data_dir, "volume_files").select(
        "path", "modification_time", content.alias("content")
    )


def parse_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plain text files into pages and lines."""
    return pages_and_lines(read_input(spark, data_dir, "volume_files"))


def parse_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text blocks from HTML files."""
    documents = read_documents(read_input(spark, data_dir, "volume_files"), HTML)
    return numbered_blocks(documents).select("path", "id", "content")


def _parse_and_report(data_dir: str, out: Location, *mime_types: str) -> DataFrame:
    documents = materialize(
        read_documents(read_input(out.spark, data_dir, "volume_files"), *mime_types)
    )
    unreadable = documents.filter(F.col("error").isNotNull()).select(
        "path", "mime_type", "error"
    )
    write_report(unreadable, out / "unreadable", "files could not be read")
    return documents


def parse_pdf(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract text from PDF files by page. Unreadable files are reported in ``<out>/unreadable``."""
    documents = _parse_and_report(data_dir, output_folder(spark, out, "parse_pdf"), PDF)
    return numbered_blocks(documents).select("path", "id", "page_number", "content")


def parse_office(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract paragraphs from Word and PowerPoint files. Corrupt files are reported in ``<out>/unreadable``."""
    documents = _parse_and_report(
        data_dir, output_folder(spark, out, "parse_office"), ZIP
    )
    return numbered_blocks(documents).select("path", "id", "page_number", "content")


def index_file_source(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write text from files the image pipeline skips to ``<out>/passages``, using the gold table's key format."""
    folder = output_folder(spark, out, "file_source")
    return store(
        searchable_blocks(_parse_and_report(data_dir, folder)), folder / "passages"
    )


def parse_plugin(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    parse_file: Callable[[bytes], str] = text_chunks_document,
    mime_type: str = PNG,
) -> DataFrame:
    """Apply a custom parser to files of the given MIME type. Failures are reported in ``<out>/failures``.

    The default parser reads the text chunks of PNG files.
    """
    results = apply_parser(
        _read_versions_for_type(spark, data_dir, mime_type), PluginParser(parse_file)
    ).select(
        "path",
        "modification_time",
        F.col("content").isNotNull().alias("chosen"),
        F.col("parse_error").alias("error"),
        F.coalesce(elements(F.col("document"))["content"], F.array()).alias("texts"),
    )
    results = materialize(get_earliest_versions(results).filter("chosen"))
    has_error = F.col("error").isNotNull()
    failures_folder = output_folder(spark, out, "parse_plugin") / "failures"
    write_report(
        results.filter(has_error).select("path", "error"),
        failures_folder,
        "files failed in the parser",
    )
    status = F.when(has_error, "failed").otherwise("ok")
    return results.select(
        "path",
        status.alias("status"),
        F.when(~has_error, F.col("texts")).alias("elements"),
    )


def parse_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that still need the parsing service, deduplicated by content hash."""
    files = get_ingested_files(read_input(spark, data_dir, "volume_files"))
    return find_unparsed_contents(files, read_input(spark, data_dir, "parser_replies"))
