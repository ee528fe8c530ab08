"""Run the bronze, silver and gold stages individually or end to end. Reruns process only new rows."""

from pyspark.sql import DataFrame, SparkSession

from leafmill.operators.deployments import (
    BRONZE_NAME,
    DEFAULT_VOLUME,
    GOLD_NAME,
    SILVER_NAME,
)
from leafmill.operators.flattening import with_document
from leafmill.operators.parsers import StoredReplyParser
from leafmill.plans.job import IndexingJob
from leafmill.sources.inputs import read_input, stream_input
from leafmill.sources.locations import output_folder
from leafmill.sources.volumes import ArchivedVolume, CurrentVolume, Volume
from leafmill.streaming.layers import (
    bronze_table,
    flatten,
    gold_table,
    ingest_new_paths,
    parse,
    silver_table,
)


def ingest_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream volume writes into the bronze table: one row per path, with hash and MIME type but no content."""
    bronze = bronze_table(output_folder(spark, out, "ingest_files") / BRONZE_NAME)
    ingest_new_paths(ArchivedVolume(spark, data_dir), bronze)
    return bronze.read()


def parse_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream ingested images into the silver table, loading their current content from the volume.

    An overwritten file is parsed with its new content but keeps its ingested hash. A deleted file has no content.
    """
    folder = output_folder(spark, out, "parse_files")
    bronze = bronze_table(folder / BRONZE_NAME)
    silver = silver_table(folder / SILVER_NAME)
    ingest_new_paths(ArchivedVolume(spark, data_dir), bronze)
    parser = StoredReplyParser(read_input(spark, data_dir, "parser_replies"))
    parse(bronze.stream(), silver, CurrentVolume(spark, data_dir), parser)
    return silver.read().select("content_hash", "path", "parsed", "converted_content")


def build_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream parsed files into the gold table: one row per text item, with cleaned text and a stable search key."""
    gold = gold_table(output_folder(spark, out, "build_index") / GOLD_NAME)
    flatten(with_document(stream_input(spark, data_dir, "parsed_files")), gold)
    return gold.read()


def build_archive_job(
    files: Volume,
    replies: DataFrame,
    warehouse: str,
    catalog: str = "main",
    schema: str = "documents",
    volume: str = DEFAULT_VOLUME,
) -> IndexingJob:
    """Build the end-to-end indexing job for a volume whose images were parsed by an external service."""
    parser = StoredReplyParser(replies)
    return IndexingJob(
        replies.sparkSession,
        catalog,
        schema,
        volume,
        warehouse=warehouse,
        files=files,
        parser=parser,
    )


def files_to_index(
    spark: SparkSession, data_dir: str, out: str | None = None, **names: str
) -> DataFrame:
    """Run all stages from ingestion to indexing and return the index entries.

    ``names`` can override ``catalog``, ``schema`` and ``volume``.
    """
    warehouse = output_folder(spark, out, "files_to_index").path
    replies = read_input(spark, data_dir, "parser_replies")
    job = build_archive_job(
        ArchivedVolume(spark, data_dir), replies, warehouse, **names
    )
    job.run()
    return job.index.entries()


def full_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None, **names: str
) -> DataFrame:
    """Run all stages incrementally, then rebuild every layer from the current files.

    Returns each entry in the old or new index with its action: ``insert``, ``delete``, ``update`` or ``keep``.
    """
    warehouse = output_folder(spark, out, "full_refresh").path
    replies = read_input(spark, data_dir, "parser_replies")
    build_archive_job(
        ArchivedVolume(spark, data_dir), replies, warehouse, **names
    ).run()
    plan = build_archive_job(
        CurrentVolume(spark, data_dir), replies, warehouse, **names
    ).full_refresh()
    return plan.drop("embedding").replace("reembed", "update", subset="action")
