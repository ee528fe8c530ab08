"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from leafmill.sources.folders import NO_FILE_AGE_LIMIT
from leafmill.sources.locations import Location

SCHEMAS = {
    "volume_files": "path string, modification_time timestamp, length bigint, content binary",
    "file_removals": "path string, removed_at timestamp",
    "type_labels": "path string, modification_time timestamp, mime_type string",
    "parser_replies": "reply_id bigint, content_hash string, replied_at timestamp, body string",
    "parsed_files": "content_hash string, path string, parsed string, converted_content binary",
    "index_changes": (
        "content_hash string, path string, id bigint, type string, page_id bigint, page_number int, "
        "search_id string, text string, change_type string, commit_version bigint, commit_timestamp timestamp"
    ),
    "index_entries": (
        "search_id string, id bigint, text string, path string, content_hash string, embedding array<float>"
    ),
    "standing_questions": "question_id bigint, text string, embedding array<float>",
    "question_log": "question_id bigint, asked_at timestamp, folder string, text string, embedding array<float>",
    "deployments": (
        "deployment_id bigint, bundle_name string, target_name string, catalog_name string, "
        "schema_name string, volume_name string, sync_interval_ms string"
    ),
    "assistant_tiles": "tile_id bigint, tile_name string",
    "assistant_polls": "poll_id bigint, tile_id bigint, fetched_at timestamp, body string",
}


def input_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Return the location of an input table."""
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_location(spark, data_dir, table_name).path
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table in place with its declared schema.

    By default, all data that arrived since the last run forms one micro-batch. Jobs process each batch by event time,
    so a backlog is handled oldest first regardless of storage order. With ``files_per_batch``, files are consumed in
    the order they were written.
    """
    location = input_location(spark, data_dir, table_name)
    if not location.exists():
        raise FileNotFoundError(f"The source table {location} does not exist.")
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(**NO_FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.parquet(re.sub(r"parquet$", "{parquet}", location.path))
