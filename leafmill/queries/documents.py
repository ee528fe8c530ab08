"""Queries over parsed documents, and audits of the data dropped before indexing."""

from pyspark.sql import DataFrame, SparkSession

from leafmill.operators import audits
from leafmill.operators.files import get_ingested_files
from leafmill.operators.flattening import (
    flatten_to_gold,
    explode_items,
    flatten_to_gold_lenient,
    aggregate_page_texts,
    with_document,
)
from leafmill.sources.inputs import read_input
from leafmill.sources.locations import output_folder
from leafmill.sources.staging import store


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "parsed_files").select(
        "content_hash", "path", "parsed"
    )


def typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's elements and pages into rows with a fixed schema. Malformed fields become null."""
    return explode_items(
        with_document(
            _read_parsed_files(spark, data_dir)
            .drop("content_hash")
            .dropDuplicates(["path"])
        )
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the element text of each page, including the page number needed for citations."""
    return aggregate_page_texts(typed_items(spark, data_dir))


def build_index_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold rows treating missing arrays as empty, to recover the text that strict flattening drops."""
    return flatten_to_gold_lenient(with_document(_read_parsed_files(spark, data_dir)))


def parsed_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write documents that produce no gold rows to ``<out>/quarantine``, with the rejection reason and raw JSON."""
    rejected_df = audits.find_rejected_documents(_read_parsed_files(spark, data_dir))
    return store(
        rejected_df, output_folder(spark, out, "parsed_quarantine") / "quarantine"
    ).drop("parsed")


def parsed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the parser's JSON to detect drift that the fixed schema would hide."""
    return audits.profile_json(_read_parsed_files(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate search keys in the gold rows. The index keeps only one row per key."""
    return audits.find_duplicate_keys(
        flatten_to_gold(with_document(_read_parsed_files(spark, data_dir)))
    )


def reparse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index keys inserted, updated or deleted by reparsing the same content."""
    return audits.diff_reparsed_documents(read_input(spark, data_dir, "parser_replies"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows that reach bronze, silver, gold and the index, by MIME type."""
    files_df = get_ingested_files(read_input(spark, data_dir, "volume_files"))
    return audits.count_by_layer(
        files_df, read_input(spark, data_dir, "parser_replies")
    )
