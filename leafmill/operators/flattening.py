"""Flatten parsed documents into text rows.

The operators take rows with a variant ``document`` column and pass all other columns through. Except for
aggregations, they need no shuffle, run entirely in the JVM and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.items import elements, item_fields, pages, search_id
from leafmill.functions.text import clean_text, has_text
from leafmill.functions.variants import parse_document

_POSITION_COLUMNS = ("id", "type", "page_id", "page_number")


def with_document(df: DataFrame, json_column: str = "parsed") -> DataFrame:
    """Replace a JSON string column with the variant ``document``, which is null for invalid JSON."""
    return df.withColumn("document", parse_document(F.col(json_column))).drop(
        json_column
    )


def with_elements_and_pages(documents: DataFrame) -> DataFrame:
    """Add the document's ``elements`` and ``pages`` as columns. Each is null if the field is not an array."""
    return documents.withColumns(
        {"elements": elements(F.col("document")), "pages": pages(F.col("document"))}
    )


def coalesce_to_empty_array(column_name: str) -> Column:
    return F.coalesce(column_name, F.array())


def _explode_text_items(
    documents: DataFrame, items: Column, passthrough_cols: list[str]
) -> DataFrame:
    key = search_id(F.col("content_hash"), *map(F.col, _POSITION_COLUMNS))
    return (
        documents.select(*passthrough_cols, F.explode(items).alias("member"))
        .filter(has_text(F.col("member.content")))
        .select(*passthrough_cols, *item_fields(F.col("member")))
        .select(
            *passthrough_cols,
            *_POSITION_COLUMNS,
            key.alias("search_id"),
            clean_text(F.col("content")).alias("text")
        )
    )


def flatten_to_gold(documents: DataFrame) -> DataFrame:
    """Return one row per element or page with text: ``id, type, page_id, page_number, search_id, text``.

    A document missing either array is treated as malformed and produces no rows. Empty arrays are valid.
    """
    items = F.concat(elements(F.col("document")), pages(F.col("document")))
    return _explode_text_items(documents, items, documents.drop("document").columns)


def flatten_to_gold_lenient(documents: DataFrame) -> DataFrame:
    """Like :func:`flatten_to_gold`, but treat a missing array as empty. ``recovered`` flags the additional rows."""
    flagged = with_elements_and_pages(documents).withColumn(
        "recovered", F.col("elements").isNull() | F.col("pages").isNull()
    )
    items = F.concat(
        coalesce_to_empty_array("elements"), coalesce_to_empty_array("pages")
    )
    flattened = _explode_text_items(
        flagged, items, [*documents.drop("document").columns, "recovered"]
    )
    return flattened.select(*flattened.drop("recovered").columns, "recovered")


def explode_items(documents: DataFrame) -> DataFrame:
    """Return one row per element or page, including blank ones: ``kind, position`` and the five typed fields."""
    passthrough_cols = documents.drop("document").columns
    items_by_kind = F.create_map(
        F.lit("element"),
        elements(F.col("document")),
        F.lit("page"),
        pages(F.col("document")),
    )
    return (
        documents.select(
            *passthrough_cols, F.explode(items_by_kind).alias("kind", "members")
        )
        .select(
            *passthrough_cols,
            "kind",
            F.posexplode("members").alias("position", "member")
        )
        .select(*passthrough_cols, "kind", "position", *item_fields(F.col("member")))
    )


def aggregate_page_texts(items: DataFrame) -> DataFrame:
    """Concatenate element text per page, returning ``path, page_id, page_number, element_count, text``.

    Pages and elements are grouped together to avoid a join for the page number. Each group comes from a single
    document row, which bounds its size.
    """
    is_page = F.col("kind") == "page"
    sortable_text = F.struct(
        F.col("id").isNull(),
        "id",
        "position",
        clean_text(F.col("content")).alias("text"),
    )
    return (
        items.withColumn(
            "page_id", F.when(is_page, F.col("id")).otherwise(F.col("page_id"))
        )
        .filter(F.col("page_id").isNotNull() & (is_page | has_text(F.col("content"))))
        .groupBy("path", "page_id")
        .agg(
            F.min(F.when(is_page, F.col("page_number"))).alias("page_number"),
            F.count_if(~is_page).alias("element_count"),
            F.array_join(
                F.sort_array(F.collect_list(F.when(~is_page, sortable_text)))["text"],
                "\n",
            ).alias("text"),
        )
        .filter(F.col("element_count") > 0)
    )
