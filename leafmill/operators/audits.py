"""Data quality checks on stage outputs: rejected documents, JSON schema drift, duplicate keys and invalid vectors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.differences import change_kind
from leafmill.functions.filetypes import is_image
from leafmill.functions.items import has_document
from leafmill.functions.text import has_text
from leafmill.functions.variants import json_type, parse_document
from leafmill.functions.vectors import DIMENSIONS, is_finite, is_zero, norm
from leafmill.operators.flattening import (
    flatten_to_gold,
    coalesce_to_empty_array,
    with_document,
    with_elements_and_pages,
)
from leafmill.operators.parsers import get_latest_replies
from leafmill.sources.staging import materialize_observing

# Maximum allowed deviation of a stored vector's norm from 1.
_NORM_TOLERANCE = 0.01

_LEVELS_PER_PASS = 8


def with_rejection_reason(df: DataFrame, json_column: str = "parsed") -> DataFrame:
    """Add the ``reason`` the JSON produces no gold rows (null if it produces any) and its ``text_items`` count."""
    documents = with_elements_and_pages(
        df.withColumn("document", parse_document(F.col(json_column)))
    )
    items = F.concat(
        coalesce_to_empty_array("elements"), coalesce_to_empty_array("pages")
    )
    with_counts = documents.withColumn(
        "text_items", F.size(F.filter(items["content"], has_text)).cast("bigint")
    )
    reason = (
        F.when(F.col(json_column).isNull(), "no_output")
        .when(F.col("document").isNull(), "invalid_json")
        .when(~has_document(F.col("document")), "no_document")
        .when(F.col("elements").isNull(), "elements_missing")
        .when(F.col("pages").isNull(), "pages_missing")
        .when(F.size(items) == 0, "no_items")
        .when(F.col("text_items") == 0, "all_blank")
    )
    # Emit the reason from a generator so it is computed once; a filter on a plain column would be pushed down below
    # the projections and reparse the JSON for every branch.
    return with_counts.select(
        *df.columns, F.inline(F.array(F.struct(reason.alias("reason"), "text_items")))
    )


def find_rejected_documents(parsed_files: DataFrame) -> DataFrame:
    """Return ``path, content_hash, reason, lost_items, parsed`` for each path that silently produces no gold rows."""
    return (
        with_rejection_reason(parsed_files)
        .filter(F.col("reason").isNotNull())
        .select(
            "path",
            "content_hash",
            "reason",
            F.col("text_items").alias("lost_items"),
            "parsed",
        )
        .dropDuplicates(["path"])
    )


def profile_json(parsed_files: DataFrame) -> DataFrame:
    """Return ``json_path, json_type, occurrences, files`` for the values at every depth of the valid documents.

    Each pass expands several levels of nesting. Deeper values are serialized back to JSON for the next pass.
    """
    files = parsed_files.select("path", F.col("parsed").alias("rest")).dropDuplicates(
        ["path"]
    )
    pending = files.withColumns({"json_path": F.lit("$"), "occurrences": F.lit(1)})
    pass_results = []
    group_columns = ["path", "json_path", "json_type"]
    total = F.sum("occurrences").alias("occurrences")
    while pending is not None:
        nodes = pending.withColumns(
            {
                "json_type": F.lit(None).cast("string"),
                "value": parse_document(F.col("rest")),
            }
        )
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select(
                "path",
                "occurrences",
                F.inline(_expand_json_node(F.col("json_path"), F.col("value"))),
            )
        counts = nodes.groupBy(*group_columns, F.to_json("value").alias("rest")).agg(
            total
        )
        counts, metrics = materialize_observing(counts, deeper=F.count("rest"))
        pass_results.append(counts.filter(F.col("json_type").isNotNull()))
        pending = (
            counts.filter(F.col("rest").isNotNull()) if metrics["deeper"] else None
        )
    per_file = reduce(DataFrame.union, pass_results).groupBy(*group_columns).agg(total)
    return per_file.groupBy("json_path", "json_type").agg(
        total, F.count("*").alias("files")
    )


def _expand_json_node(node_path: Column, value: Column) -> Column:
    """Return an array with one struct recording the value's type, followed by one per direct child."""

    def make_row(
        json_path: Column, node_type: Column | None, node_value: Column | None
    ) -> Column:
        columns = F.lit(node_type).cast("string").alias("json_type"), F.lit(
            node_value
        ).cast("variant").alias("value")
        return F.struct(json_path.alias("json_path"), *columns)

    fields = F.map_entries(value.try_cast("map<string,variant>"))
    children = F.coalesce(
        F.transform(
            fields,
            lambda field: make_row(
                F.concat(node_path, F.lit("."), field["key"]), None, field["value"]
            ),
        ),
        F.transform(
            value.try_cast("array<variant>"),
            lambda x: make_row(F.concat(node_path, F.lit("[]")), None, x),
        ),
        F.array(),
    )
    return F.concat(
        F.array(make_row(node_path, F.coalesce("json_type", json_type(value)), None)),
        children,
    )


def find_duplicate_keys(gold: DataFrame) -> DataFrame:
    """Return duplicate search keys with their row, path and text counts, and the gold row an index would keep."""
    return (
        gold.groupBy("search_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("path").alias("paths"),
            F.count_distinct("text").alias("texts"),
            F.min(
                F.struct(
                    F.col("path").alias("kept_path"), F.col("text").alias("kept_text")
                )
            ).alias("kept"),
        )
        .filter(F.col("row_count") > 1)
        .select("search_id", "row_count", "paths", "texts", "kept.*")
    )


def diff_reparsed_documents(replies: DataFrame) -> DataFrame:
    """Diff each content's first and last valid reply, returning ``search_id, content_hash, op, old_text, new_text``."""
    with_reasons = with_rejection_reason(
        replies.select("content_hash", "reply_id", "body"), "body"
    )
    valid_replies = with_reasons.filter(F.col("reason").isNull())
    bodies = F.create_map(
        F.lit("old"),
        F.min_by("body", "reply_id"),
        F.lit("new"),
        F.max_by("body", "reply_id"),
    )
    changed_replies = (
        valid_replies.groupBy("content_hash")
        .agg(bodies.alias("bodies"))
        .filter(F.col("bodies.old") != F.col("bodies.new"))
        .select("content_hash", F.explode("bodies").alias("side", "body"))
    )
    text_aggs = [
        F.min(F.when(F.col("side") == side, F.col("text"))).alias(f"{side}_text")
        for side in ("old", "new")
    ]
    op = change_kind(F.col("old_text"), F.col("new_text")).alias("op")
    return (
        flatten_to_gold(with_document(changed_replies, "body"))
        .groupBy("search_id", "content_hash")
        .agg(*text_aggs)
        .select("search_id", "content_hash", op, "old_text", "new_text")
        .filter(F.col("op").isNotNull())
    )


def count_by_layer(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the ingested files and rows that reach bronze, silver, gold and the index, per MIME type.

    Duplicate files share a document, so each content is flattened once and weighted by its number of copies.
    """
    documents = with_document(
        get_latest_replies(replies).select("content_hash", "body"), "body"
    )
    parse_status = documents.select(
        "content_hash", F.col("document").isNotNull().alias("readable")
    )
    gold_counts = (
        flatten_to_gold(documents)
        .groupBy("content_hash")
        .agg(F.count("*").alias("items"), F.count_distinct("search_id").alias("keys"))
    )
    is_image_file = is_image(F.col("mime_type"))
    copies = F.col("copies")
    return (
        files.groupBy("content_hash")
        .agg(F.min("mime_type").alias("mime_type"), F.count("*").alias("copies"))
        .join(parse_status, "content_hash", "left")
        .join(gold_counts, "content_hash", "left")
        .groupBy("mime_type")
        .agg(
            F.sum(copies).alias("bronze_files"),
            F.sum(F.when(is_image_file, copies)).alias("silver_files"),
            F.sum(F.when(is_image_file & F.col("readable"), copies)).alias("parsed_ok"),
            F.sum(F.when(is_image_file & (F.col("items") > 0), copies)).alias(
                "files_with_text"
            ),
            F.sum(F.when(is_image_file, copies * F.col("items"))).alias("gold_rows"),
            F.sum(F.when(is_image_file, F.col("keys"))).alias("index_rows"),
        )
        .fillna(0)
    )


def find_invalid_embeddings(
    entries: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``search_id, path, fault, dimensions, norm`` for entries that search would miss or score incorrectly."""
    vector = F.col("embedding")
    fault = (
        F.when(vector.isNull(), "missing")
        .when(F.array_size(vector) != dimensions, "wrong_size")
        .when(~is_finite(vector), "not_finite")
        .when(is_zero(vector), "zero")
        .when(F.abs(norm(vector) - 1) > _NORM_TOLERANCE, "not_unit")
    )
    return (
        entries.withColumn("fault", fault)
        .filter(F.col("fault").isNotNull())
        .select(
            "search_id",
            "path",
            "fault",
            F.array_size(vector).alias("dimensions"),
            F.when(F.col("fault").isin("zero", "not_unit"), norm(vector)).alias("norm"),
        )
    )
