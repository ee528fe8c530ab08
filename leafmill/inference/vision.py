"""Image parsing with a vision model. The model detects text lines, and Spark runs layout analysis on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafmill.inference.batches import BatchModel, digest, distinct_outcomes
from leafmill.operators.skew import lookup_join
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize

# Model output for one image. Pages are zero-indexed; coordinates and heights are fractions of the page size.
LINES_SCHEMA = (
    "array<struct<page:int,left:double,top:double,height:double,text:string>>"
)

# A line starts a new element when the vertical gap or height change exceeds these multiples of its own height.
_ELEMENT_GAP = 0.8
_HEIGHT_CHANGE_THRESHOLD = 0.2

# Minimum ratio of title height to the page's median line height, and the header/footer margin as a page fraction.
_TITLE_HEIGHT_RATIO = 1.3
_MARGIN = 0.03


class VisionParser:
    """Silver-stage parser that runs inference once per distinct image, deduplicating across batches."""

    reads_bytes = True

    def __init__(self, model: BatchModel, store: Location):
        self.model = model
        self.store = store

    def parse(self, files: DataFrame) -> DataFrame:
        files = materialize(files)
        results = distinct_outcomes(
            files, "content", self.model, LINES_SCHEMA, self.store
        )
        has_error = F.col("error").isNotNull()
        documents = analyze_layout(
            results.filter(~has_error).select("digest", F.inline_outer("result")),
            "digest",
        )
        failures = results.filter(has_error).select(
            "digest", F.col("error").alias("parse_error")
        )
        outcomes = documents.unionByName(failures, allowMissingColumns=True)
        files_with_digest = files.select("*", digest("content"))
        return lookup_join(
            files_with_digest, outcomes, ["digest"], "left", spread_by=["path"]
        ).drop("digest")


def analyze_layout(lines: DataFrame, image_col: str) -> DataFrame:
    """Build the document JSON for each image from :data:`LINES_SCHEMA` rows, returning ``image_col`` and ``parsed``.

    An image without text is represented by one input row of nulls. Lines are read from top to bottom. Every
    grouping key includes ``image_col``, so only one shuffle is needed.
    """
    elements = _group_lines_into_elements(lines.repartition(image_col), image_col)
    element = F.when(
        F.col("page_id").isNotNull(), F.struct("id", "type", "page_id", "content")
    )
    pages = elements.groupBy(image_col, "page_id").agg(
        F.sort_array(F.collect_list(element)).alias("elements")
    )
    page = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "elements"))
    sorted_pages = F.sort_array(F.collect_list(page))
    fields = F.transform(sorted_pages, _page_item).alias("pages"), F.flatten(
        sorted_pages["elements"]
    ).alias("elements")
    return pages.groupBy(image_col).agg(
        F.to_json(F.struct(F.struct(*fields).alias("document"))).alias("parsed")
    )


def _group_lines_into_elements(lines: DataFrame, image_col: str) -> DataFrame:
    page_window = Window.partitionBy(image_col, "page")
    line_window = page_window.orderBy("top", "left", "text")
    top, height = F.col("top"), F.col("height")
    has_gap = top - F.lag(top + height).over(line_window) > _ELEMENT_GAP * height
    height_changed = (
        F.abs(height - F.lag(height).over(line_window))
        > _HEIGHT_CHANGE_THRESHOLD * height
    )
    element_type = (
        F.when(F.min(height) >= _TITLE_HEIGHT_RATIO * F.min("usual_height"), "title")
        .when(F.max(top + height) <= _MARGIN, "page_header")
        .when(F.min(top) >= 1 - _MARGIN, "page_footer")
        .otherwise("text")
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("top", "left", "text")))["text"], " "
    )
    return (
        lines.withColumns(
            {
                "opens": has_gap | height_changed,
                "usual_height": F.median(height).over(page_window),
            }
        )
        .withColumn("block", F.count_if("opens").over(line_window))
        .groupBy(image_col, F.col("page").alias("page_id"), "block")
        .agg(element_type.alias("type"), content.alias("content"))
        .withColumn(
            "id",
            F.row_number().over(
                Window.partitionBy(image_col).orderBy("page_id", "block")
            )
            - 1,
        )
    )


def _page_item(page: Column) -> Column:
    return F.struct(
        page["page_id"].alias("id"),
        (page["page_id"] + 1).alias("page_number"),
        F.array_join(page["elements"]["content"], "\n").alias("content"),
    )
