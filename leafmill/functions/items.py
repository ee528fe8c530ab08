"""Column expressions for the items (elements and pages) of a parsed document.

A document is a variant with the structure ``{"document": {"elements": [...], "pages": [...]}}``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.variants import field, is_object, as_struct_array, integer_value

# Numeric fields remain variants inside the arrays and are validated after the explode, where codegen applies.
_MEMBER_FIELDS = (
    "id:variant,type:string,page_id:variant,page_number:variant,content:string"
)


def has_document(document: Column) -> Column:
    """Check whether the parser returned a document rather than an error message or null."""
    return is_object(field(document, "$.document"))


def elements(document: Column) -> Column:
    """Return ``document.elements`` as an array of structs, or null if it is not a list of records."""
    return as_struct_array(field(document, "$.document.elements"), _MEMBER_FIELDS)


def pages(document: Column) -> Column:
    """Return ``document.pages`` as an array of structs, or null if it is not a list of records."""
    return as_struct_array(field(document, "$.document.pages"), _MEMBER_FIELDS)


def item_fields(item: Column) -> list[Column]:
    """Return an item's id, type, page_id, page_number and content columns. Invalid fields are nulled individually."""
    return [
        integer_value(item["id"]).alias("id"),
        item["type"].alias("type"),
        integer_value(item["page_id"]).alias("page_id"),
        integer_value(item["page_number"], "int").alias("page_number"),
        item["content"].alias("content"),
    ]


def search_id(content_hash: Column, *key_columns: Column) -> Column:
    """Build an item's key by hashing the file's content hash with the item's id, type, page id and page number.

    Path and text are excluded, so keys are stable when a file moves and are shared by duplicate files.
    """
    parts = F.array(content_hash, *(column.cast("string") for column in key_columns))
    return F.sha2(F.array_join(parts, "|", "_"), 256)


def document_json(blocks: Column) -> Column:
    """Serialize an array of ``struct(page_id, content)`` as document JSON. Returns null for null input."""
    element_structs = F.transform(
        blocks,
        lambda block, index: F.struct(
            index.alias("id"),
            F.lit("text").alias("type"),
            block["page_id"].alias("page_id"),
            block["content"].alias("content"),
        ),
    )
    return F.concat(
        F.lit('{"document":{"pages":[],"elements":'),
        F.to_json(element_structs),
        F.lit("}}"),
    )
