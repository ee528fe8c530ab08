"""Document parsers for the silver stage, and reply tracking for an external parsing service."""

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.filetypes import SVG, detect_mime_type, is_image
from leafmill.functions.items import document_json, has_document
from leafmill.functions.per_value import per_value
from leafmill.functions.variants import parse_document
from leafmill.operators.extraction import READERS, read_by_type, read_svg
from leafmill.operators.skew import last_per_key, lookup_join, repartition_across_cores
from leafmill.sources.staging import (
    MeasuredDataFrame,
    materialize,
    measure,
    measure_in_place,
)

# A batch is small if its file count is below this fraction of the stored reply count.
_SMALL_BATCH_FRACTION = 0.2


class Parser(Protocol):
    # Whether ``parse`` reads ``content``. If not, file content does not need to be loaded from the volume.
    reads_bytes: bool

    def parse(self, files: DataFrame) -> DataFrame:
        """Add ``parsed`` (document JSON or null) and ``parse_error``. A failure in one file must not affect others.

        A parser that retries may also set ``attempts``, the cumulative attempt count.
        """


def apply_parser(files: DataFrame, parser: Parser) -> DataFrame:
    """Run the parser and add its output as the variant ``document``. Invalid JSON is recorded as a parse error."""
    parsed_files = parser.parse(files).withColumn(
        "document", parse_document(F.col("parsed"))
    )
    output_error = F.when(F.col("parsed").isNull(), "no output").when(
        F.col("document").isNull(), "invalid JSON"
    )
    return parsed_files.withColumns(
        {
            "parse_error": F.coalesce("parse_error", output_error),
            "parsed": F.when(F.col("document").isNotNull(), F.col("parsed")),
        }
    )


def _with_parse_result(
    files: DataFrame, result: Column, extract_json: Callable[[Column], Column]
) -> DataFrame:
    result_col = F.col("_outcome")
    output_cols = {
        "parsed": extract_json(result_col),
        "parse_error": result_col["error"],
    }
    return (
        files.withColumn("_outcome", result).withColumns(output_cols).drop("_outcome")
    )


class BuiltInParser:
    """Extracts embedded text from plain text, HTML, SVG, PDF and office files. Does not require a model."""

    reads_bytes = True

    def parse(self, files: DataFrame) -> DataFrame:
        # Text that a converter extracted from a drawing is plain text, even if it starts like JSON or HTML.
        declared_type_cols = [
            name for name in files.columns if name == "converted_type"
        ]
        typed = files.withColumn(
            "_type", F.coalesce(*declared_type_cols, detect_mime_type(F.col("content")))
        )
        extracted = read_by_type(
            F.col("content"), F.col("_type"), {**READERS, SVG: read_svg}
        )
        return _with_parse_result(
            typed, extracted, lambda result: document_json(result["blocks"])
        ).drop("_type")


class PluginParser:
    """Applies a user-supplied function (bytes to document JSON) to batches of files on the executors."""

    reads_bytes = True

    def __init__(self, parse_file: Callable[[bytes], str]):
        self.parse_file = parse_file

    def parse(self, files: DataFrame) -> DataFrame:
        parse_file = self.parse_file

        def try_parse(content: bytes) -> dict:
            try:
                return {"parsed": pa.scalar(parse_file(content), pa.string())}
            except Exception as error:
                return {"error": repr(error)}

        parse_udf = per_value(try_parse, "struct<parsed:string,error:string>")
        return _with_parse_result(
            files, parse_udf(F.col("content")), lambda result: result["parsed"]
        )


class StoredReplyParser:
    """Looks up each document in the stored replies of an external service, keyed by the hash of the loaded bytes."""

    reads_bytes = False

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def parse(self, files: DataFrame) -> DataFrame:
        # Repartition first: the rows are small now, but the join adds a full document to each.
        batch = measure(repartition_across_cores(files, "path"))
        joined = lookup_join(
            batch.rows,
            self._documents_for(batch),
            ["loaded_hash"],
            "left",
            spread_by=["path"],
        )
        return joined.withColumn("parse_error", F.lit(None).cast("string"))

    @cached_property
    def _reply_count(self) -> int:
        return self.replies.count()

    def _documents_for(self, batch: MeasuredDataFrame) -> MeasuredDataFrame:
        """Return ``loaded_hash, parsed``, reusing the measured size of the source replies as an upper bound.

        For a small batch, replies are prefiltered by hash so that unrelated ones are scanned but not shuffled.
        """
        replies = self.replies.select("content_hash", "reply_id", "body")
        if batch.count >= _SMALL_BATCH_FRACTION * self._reply_count:
            relevant = measure_in_place(replies)
        else:
            batch_hashes = batch.rows.select(
                F.col("loaded_hash").alias("content_hash")
            ).distinct()
            relevant = measure(
                lookup_join(
                    replies,
                    batch_hashes,
                    ["content_hash"],
                    "left_semi",
                    spread_by=["reply_id"],
                )
            )
        documents = (
            get_latest_replies(relevant.rows)
            .select("content_hash", "body")
            .toDF("loaded_hash", "parsed")
        )
        return relevant._replace(rows=documents)


class RetryingReplyParser:
    """Like :class:`StoredReplyParser`, but tries each content hash's replies in order until one contains a document."""

    reads_bytes = False

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def parse(self, files: DataFrame) -> DataFrame:
        files = materialize(files.drop("attempts"))
        replies = self.replies.select(
            F.col("content_hash").alias("loaded_hash"), "reply_id", "body"
        )
        relevant = lookup_join(
            replies,
            files.select("loaded_hash").distinct(),
            ["loaded_hash"],
            spread_by=["reply_id"],
        )
        flagged = materialize(
            relevant.dropDuplicates(["reply_id"]).withColumn(
                "failed", ~has_document(parse_document(F.col("body")))
            )
        )
        reply_id = F.col("reply_id")
        last_tried = F.coalesce(
            F.min(F.when(~F.col("failed"), reply_id)), F.max(reply_id)
        ).alias("last_tried")
        results = (
            lookup_join(
                flagged,
                flagged.groupBy("loaded_hash").agg(last_tried),
                ["loaded_hash"],
                spread_by=["reply_id"],
            )
            .filter(reply_id <= F.col("last_tried"))
            .groupBy("loaded_hash")
            .agg(
                F.max_by("body", reply_id).alias("parsed"),
                F.count("*").alias("attempts"),
            )
        )
        joined = lookup_join(
            files, results, ["loaded_hash"], "left", spread_by=["path"]
        ).fillna(1, "attempts")
        return joined.withColumn("parse_error", F.lit(None).cast("string"))


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return ``content_hash, reply_id, body`` of the latest reply for each content hash, even if it is a failure."""
    return last_per_key(
        replies.select("content_hash", "reply_id", "body"),
        ["content_hash"],
        ["reply_id"],
    )


def find_unparsed_contents(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per distinct ingested image whose latest reply is missing or unusable, with the reason."""
    images = (
        files.filter(is_image(F.col("mime_type")))
        .groupBy("content_hash")
        .agg(F.count("*").alias("waiting_paths"), F.min("path").alias("path"))
    )
    parse_status = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("document").isNull(), "invalid_json")
        .when(~has_document(F.col("document")), "no_document")
        .otherwise("parsed")
    )
    reply_history = (
        replies.withColumn("document", parse_document(F.col("body")))
        .select("content_hash", "reply_id", parse_status.alias("verdict"))
        .distinct()
        .groupBy("content_hash")
        .agg(
            F.max_by("verdict", "reply_id").alias("reason"),
            F.count("*").alias("attempts"),
            F.bool_or(F.col("verdict") == "parsed").alias("had_document"),
        )
    )
    return (
        images.join(reply_history, "content_hash", "left")
        .fillna({"reason": "no_reply", "attempts": 0, "had_document": False})
        .filter(F.col("reason") != "parsed")
        .select(
            "content_hash",
            "reason",
            "attempts",
            "had_document",
            "waiting_paths",
            "path",
        )
    )
