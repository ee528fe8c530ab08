"""Medallion layers: bronze stores file metadata, silver stores parsed documents, and gold stores their text items."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.filetypes import IMAGES, Detector, detect_mime_type
from leafmill.functions.items import has_document
from leafmill.functions.variants import allow_duplicate_keys
from leafmill.operators.conversion import SVG_TO_TEXT, Converter, convert
from leafmill.operators.flattening import flatten_to_gold
from leafmill.operators.parsers import Parser, apply_parser
from leafmill.operators.skew import first_per_key, lookup_join
from leafmill.settings import defaulting_to
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize, measure
from leafmill.sources.tables import AmendableTable, AppendTable
from leafmill.sources.volumes import Volume
from leafmill.streaming.runner import append_first_per_key, run_available_batches

log = logging.getLogger(__name__)

IMAGE_CONVERTERS = (SVG_TO_TEXT,)


def bronze_table(location: Location) -> AppendTable:
    """Return the bronze table: one row of metadata per path, without file content."""
    schema = (
        "path string, modification_time timestamp, length bigint, "
        "content_hash string, mime_type string, extension string"
    )
    return AppendTable(location, schema, quality="bronze")


def silver_table(location: Location) -> AmendableTable:
    """Return the silver table: one row per parsed path, with raw and variant parser output and any ``problems``."""
    schema = (
        "content_hash string, path string, parsed string, document variant, "
        "converted_content binary, problems array<string>, attempts bigint"
    )
    return AmendableTable(location, schema, "path", "attempts", quality="silver")


def gold_table(location: Location) -> AppendTable:
    """Return the gold table: one row per element or page that contains text."""
    schema = (
        "content_hash string, path string, converted_content binary, id bigint, type string, page_id bigint, "
        "page_number int, search_id string, text string"
    )
    return AppendTable(location, schema, quality="gold")


def ingest_new_paths(
    volume: Volume, bronze: AppendTable, detect: Detector = detect_mime_type
) -> None:
    """Append the earliest version of each new path in the volume to the bronze table."""
    with defaulting_to(bronze.spark, volume.settings):
        arrivals = volume.arrivals(detect, bronze.location / "seen")
        append_first_per_key(
            arrivals,
            bronze,
            "path",
            ["modification_time"],
            bool(volume.files_per_batch),
        )


def parse(
    files: DataFrame,
    silver: AppendTable,
    volume: Volume,
    parser: Parser,
    converters: Sequence[Converter] = IMAGE_CONVERTERS,
    mime_pattern: str = IMAGES,
) -> None:
    """Load, convert and parse the files in a bronze stream whose MIME type matches the SQL LIKE pattern.

    Every matching file gets a silver row that records any errors. Each batch logs the number of files with errors.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = _build_silver_rows(
            batch_df.withColumn("attempts", F.lit(1).cast("bigint")),
            volume,
            parser,
            converters,
        )
        metrics = {
            "troubled": F.count_if(F.size("problems") > 0),
            "failed": F.count_if(_is_parse_failed()),
        }
        summary = silver.append(parsed, batch_id, **metrics)
        if summary["troubled"]:
            log.warning(
                "%(troubled)d of %(row_count)d files had problems, which the silver table lists",
                summary,
            )

    # Set this before the stream starts, because micro-batches run in a session cloned at that point.
    allow_duplicate_keys(silver.spark)
    run_available_batches(
        files.filter(F.col("mime_type").like(mime_pattern)), silver, write_batch
    )


def failed_parses(silver: AmendableTable) -> DataFrame:
    """Return ``content_hash, path, attempts, problems`` for files that have no parsed document yet."""
    return (
        silver.read()
        .filter(_is_parse_failed())
        .select("content_hash", "path", "attempts", "problems")
    )


def retry_failed_parses(
    bronze: AppendTable,
    silver: AmendableTable,
    volume: Volume,
    parser: Parser,
    converters: Sequence[Converter] = IMAGE_CONVERTERS,
) -> int:
    """Retry failed parses once per content hash and update all failed rows with that hash.

    Returns the number of rows that now have a document. They had no gold rows, so the next stage only needs to append.
    """
    failed, failed_count, _ = measure(
        failed_parses(silver).select(
            "content_hash", "path", F.col("attempts").alias("earlier")
        )
    )
    if not failed_count:
        return 0
    distinct_contents = first_per_key(
        failed, ["content_hash"], ["path"], (F.max("earlier") + 1).alias("attempts")
    )
    files = materialize(
        bronze.read().join(distinct_contents.select("path", "attempts"), "path")
    )
    parse_results = (
        _build_silver_rows(files, volume, parser, converters)
        .select(*silver.schema.names)
        .drop("path")
    )
    retried = lookup_join(failed, parse_results, ["content_hash"], spread_by=["path"])
    # A success always increments the attempt count, even if the previous attempt received no reply.
    attempts = F.greatest("attempts", F.when(~_is_parse_failed(), F.col("earlier") + 1))
    updates = retried.withColumn("attempts", attempts).filter(
        F.col("attempts") > F.col("earlier")
    )
    return silver.amend(updates, repaired=F.count_if(~_is_parse_failed()))["repaired"]


def flatten(documents: DataFrame, gold: AppendTable) -> None:
    """Flatten a stream of silver rows into text items and append them to the gold table without a shuffle."""
    run_available_batches(
        flatten_to_gold(
            documents.select("content_hash", "path", "converted_content", "document")
        ),
        gold,
        gold.append,
    )


def _is_parse_failed() -> Column:
    return ~has_document(F.col("document"))


def _build_silver_rows(
    files: DataFrame, volume: Volume, parser: Parser, converters: Sequence[Converter]
) -> DataFrame:
    """Build the silver rows for a batch of bronze rows."""

    def is_content_needed(content: Column) -> Column:
        if parser.reads_bytes:
            return F.lit(True)
        return reduce(
            operator.or_,
            (converter.accepts(content) for converter in converters),
            F.lit(False),
        )

    parsed = apply_parser(
        convert(volume.load(files, is_content_needed), converters), parser
    )
    errors = F.concat(
        F.array(F.concat(F.lit("read: "), "read_error")),
        F.transform(
            "failed_converters", lambda name: F.concat(F.lit("convert: "), name)
        ),
        F.array(
            F.when(
                F.col("read_error").isNull(), F.concat(F.lit("parse: "), "parse_error")
            )
        ),
    )
    return parsed.withColumns(
        {
            "converted_content": F.when(F.col("converted"), F.col("content")),
            "problems": F.array_compact(errors),
        }
    )
