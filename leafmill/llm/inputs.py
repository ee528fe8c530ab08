"""Access to the corpus tables, stored as ``<data_dir>/<name>.parquet``, and the tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leafmill.sources.inputs import input_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        input_location(spark, data_dir, name).path
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a file in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir) / name
