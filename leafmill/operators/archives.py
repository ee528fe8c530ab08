"""Extraction of uploaded archives."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafmill.formats.archives import GZIP_SIGNATURE, ZIP_SIGNATURE, leaves
from leafmill.functions.filetypes import detect_mime_type
from leafmill.operators.files import find_rewritten_paths, skip_overwrites
from leafmill.operators.skew import lookup_join
from leafmill.sources.staging import materialize

_FILES_PER_BATCH = 10_000
_EXTRACTED_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "written": pa.int64(),
        "place": pa.int64(),
        "members": pa.list_(pa.string()),
        "length": pa.int64(),
        "content_hash": pa.string(),
        "sample": pa.binary(),
        "damaged": pa.bool_(),
    }
)


def extract_archives(versions: DataFrame) -> DataFrame:
    """Extract the files from each path's earliest version, if that version is an archive.

    Returns ``path, members, depth, length, content_hash, mime_type, damaged``. Archives are extracted in the task that
    reads them, and their members are streamed. Overwrites are skipped before extraction if the rewritten paths fit in
    a broadcast. Otherwise they are dropped afterwards, along with duplicates, once the rows no longer carry bytes.
    """
    rewritten_paths = find_rewritten_paths(versions)
    written_at = F.unix_micros("modification_time").alias("written")
    is_archive = F.startswith("content", F.lit(ZIP_SIGNATURE)) | F.startswith(
        "content", F.lit(GZIP_SIGNATURE)
    )
    archives = skip_overwrites(versions.where(is_archive), rewritten_paths).select(
        "path", written_at, "content"
    )
    extracted = archives.mapInArrow(
        _extract_archive_batches, from_arrow_schema(_EXTRACTED_FILE_SCHEMA)
    )
    # An undamaged row with no members is an office file, which merely shares the archive signature.
    archive_files = extracted.where((F.size("members") > 0) | F.col("damaged"))
    file_metadata = materialize(
        archive_files.withColumn("mime_type", detect_mime_type(F.col("sample"))).drop(
            "sample"
        )
    )
    return (
        lookup_join(
            file_metadata,
            rewritten_paths,
            ["path"],
            "left",
            spread_by=["written", "place"],
        )
        .where(
            F.col("written") == F.coalesce(F.unix_micros("first_written"), "written")
        )
        .dropDuplicates(["path", "place"])
        .select(
            "path",
            "members",
            F.size("members").alias("depth"),
            "length",
            "content_hash",
            "mime_type",
            "damaged",
        )
    )


def _extract_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for path, written_at, content in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            for position, leaf in enumerate(leaves(content)):
                rows.append(
                    {
                        "path": path,
                        "written": written_at,
                        "place": position,
                        **leaf._asdict(),
                    }
                )
                if len(rows) == _FILES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_FILE_SCHEMA)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_FILE_SCHEMA)
