"""Streaming jobs over the input tables. Each returns its output table and resumes if rerun with the same ``out``."""

from pyspark.sql import DataFrame, SparkSession

from leafmill.sources.inputs import read_input, stream_input
from leafmill.sources.locations import output_folder
from leafmill.sources.volumes import ArchivedVolume
from leafmill.streaming import dedup, monitors
from leafmill.streaming.change_feed import sync_index_from_changes
from leafmill.streaming.questions import look_up_questions


def _stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ArchivedVolume(spark, data_dir).arrivals()


def stream_dedup_content(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate uploads by content across the entire stream."""
    return dedup.record_new_contents(
        _stream_arrivals(spark, data_dir), output_folder(spark, out, "contents")
    ).read()


def stream_dedup_bounded(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate uploads by content within each day, using bounded state."""
    arrivals = ArchivedVolume(spark, data_dir, files_per_batch).arrivals()
    return dedup.record_daily_contents(
        arrivals, output_folder(spark, out, "daily_contents")
    ).read()


def stream_arrival_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate file counts and total bytes by hour and MIME type."""
    return monitors.count_arrivals(
        _stream_arrivals(spark, data_dir), output_folder(spark, out, "arrival_counts")
    ).read()


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize uploads into bursts per folder. Each burst should trigger one run."""
    return monitors.track_bursts(
        _stream_arrivals(spark, data_dir), output_folder(spark, out, "upload_bursts")
    ).read()


def stream_parse_latency(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track parser latency for each incoming image and identify those with no reply within an hour."""
    arrivals = _stream_arrivals(spark, data_dir)
    replies = stream_input(spark, data_dir, "parser_replies")
    return monitors.track_parse_latency(
        arrivals, replies, output_folder(spark, out, "parse_latency")
    ).read()


def stream_assistant_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the current status of each assistant."""
    polls = stream_input(spark, data_dir, "assistant_polls")
    return monitors.track_assistants(
        polls, output_folder(spark, out, "assistant_state")
    ).read()


def stream_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the top passage for each logged question, or the reason there was no match."""
    questions = stream_input(spark, data_dir, "question_log")
    entries = read_input(spark, data_dir, "index_entries")
    return look_up_questions(
        questions, entries, output_folder(spark, out, "search_results")
    ).read()


def stream_sync_index(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the change feed into the index in micro-batches and return the index entries."""
    changes = stream_input(spark, data_dir, "index_changes", files_per_batch)
    return sync_index_from_changes(
        changes, output_folder(spark, out, "streamed_index")
    ).entries()
