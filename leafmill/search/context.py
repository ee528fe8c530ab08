"""Expand search hits with their surrounding text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.operators.changes import CHANGE_SALT_COLUMNS, get_live_rows
from leafmill.operators.skew import first_per_key, lookup_join
from leafmill.sources.staging import materialize


def with_context(hits: DataFrame, changes: DataFrame, radius: int = 1) -> DataFrame:
    """Replace each hit's ``text`` with ``context`` (its item and same-page neighbours, in order) and a ``pieces`` count.

    Items are the current gold rows after applying the change feed, one per search key. A hit whose item has no page
    position gets only that item, and a hit with no matching item keeps its own text.
    """
    hits = materialize(hits)
    hit_keys = hits.select("search_id").distinct()
    items = materialize(_get_items_for_hit_documents(hit_keys, changes))
    hit_items = items.join(hit_keys, "search_id", "left_semi")

    has_position = F.col("id").isNotNull() & F.col("page_id").isNotNull()
    nearby_ids = F.array(
        *(F.try_add("id", F.lit(offset)) for offset in range(-radius, radius + 1))
    )
    context_keys = hit_items.filter(has_position).select(
        F.col("search_id").alias("hit"),
        "content_hash",
        "page_id",
        F.explode(nearby_ids).alias("id"),
    )
    contexts = (
        items.join(context_keys, ["content_hash", "page_id", "id"])
        .unionByName(
            hit_items.filter(~has_position).withColumn("hit", F.col("search_id"))
        )
        .groupBy(F.col("hit"))
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "search_id", "text")))[
                "text"
            ].alias("texts")
        )
        .withColumnRenamed("hit", "search_id")
    )
    texts = F.coalesce("texts", F.array("text"))
    return lookup_join(
        hits, contexts, ["search_id"], "left", spread_by=["question_id"]
    ).select(
        *hits.drop("text").columns,
        F.size(texts).alias("pieces"),
        F.array_join(texts, "\n").alias("context")
    )


def _get_items_for_hit_documents(hit_keys: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current items of the documents that contain a hit.

    Hits span few documents, so scanning the feed for their changes is much cheaper than shuffling all of it.
    """

    def filter_changes(keys: DataFrame) -> DataFrame:
        return lookup_join(
            changes,
            keys,
            keys.columns,
            "left_semi",
            spread_by=["search_id", *CHANGE_SALT_COLUMNS],
        )

    documents = filter_changes(hit_keys).select("content_hash").distinct()
    item_keys = filter_changes(documents).select("search_id").distinct()
    live_rows = get_live_rows(filter_changes(item_keys)).select(
        "search_id", "path", "content_hash", "page_id", "id", "text"
    )
    return first_per_key(live_rows, ["search_id"], ["path"]).drop("path")
