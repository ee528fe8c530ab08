"""Jobs that use caller-supplied models and renderers. Rerunning with the same ``out`` retries only the failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafmill.functions.filetypes import SVG, content_hash, detect_mime_type, is_image
from leafmill.inference.batches import BatchModel
from leafmill.inference.encoders import embed_passages
from leafmill.inference.vision import VisionParser
from leafmill.operators.conversion import convert, convert_distinct_contents, svg_to_png
from leafmill.operators.files import get_earliest_versions
from leafmill.operators.flattening import explode_items
from leafmill.operators.parsers import apply_parser
from leafmill.operators.skew import first_per_key, repartition_across_cores
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import output_folder


def embed_with_model(
    spark: SparkSession, data_dir: str, model: BatchModel, out: str | None = None
) -> DataFrame:
    """Embed all entries with a neural text model, in batches with retries. Returns ``search_id, embedding, error``."""
    passages = read_input(spark, data_dir, "index_entries").select("search_id", "text")
    return embed_passages(passages, model, output_folder(spark, out, "embeddings"))


def rasterize_svg(
    spark: SparkSession, data_dir: str, render: Callable[[bytes], bytes]
) -> DataFrame:
    """Convert each ingested SVG to PNG with ``render``, keeping the original bytes if rendering fails."""
    content = F.col("content")
    svg_content = F.when(detect_mime_type(content) == SVG, content).alias("content")
    versions = read_input(spark, data_dir, "volume_files").select(
        "path", "modification_time", svg_content
    )
    svg_files = get_earliest_versions(versions).filter(content.isNotNull())
    with_metadata = svg_files.withColumns(
        {"content_hash": content_hash(content), "mime_type": F.lit(SVG)}
    )
    rendered = convert_distinct_contents(with_metadata, [svg_to_png(render)])
    return rendered.select("path", "content_hash", "content", "converted")


def recognize_image_text(
    spark: SparkSession,
    data_dir: str,
    model: BatchModel,
    render: Callable[[bytes], bytes],
    out: str | None = None,
) -> DataFrame:
    """Extract pages and typed elements from each distinct image with a vision model, keeping its minimum path.

    SVGs are rasterized first because the model requires pixel input.
    """
    content = F.col("content")
    versions = read_input(spark, data_dir, "volume_files").select(
        content_hash(content).alias("content_hash"),
        "path",
        detect_mime_type(content).alias("mime_type"),
        content,
    )
    images = first_per_key(
        versions.filter(is_image(F.col("mime_type"))), ["content_hash"], ["path"]
    )
    parser = VisionParser(model, output_folder(spark, out, "image_text"))
    parsed = apply_parser(
        convert(repartition_across_cores(images, "content_hash"), [svg_to_png(render)]),
        parser,
    )
    return explode_items(parsed.select("content_hash", "path", "document"))
