"""Retrieve the best-matching passage for each question in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.vectors import is_usable
from leafmill.search.exact import nearest_in_folder
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize
from leafmill.sources.tables import AppendTable
from leafmill.streaming.runner import run_available_batches, exclude_existing_keys


def find_best_passages(questions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each question with the nearest entry in its folder, or a ``status`` explaining why there is no match."""
    best_matches = nearest_in_folder(
        questions, entries.select("search_id", "path", "embedding"), k=1
    )
    invalid_reason = F.when(~is_usable(F.col("embedding")), "bad_embedding").when(
        F.col("folder").isNull(), "no_folder"
    )
    status = F.coalesce(
        "obstacle", F.when(F.col("search_id").isNull(), "no_match").otherwise("found")
    )
    return (
        questions.select("question_id", "asked_at", invalid_reason.alias("obstacle"))
        .join(best_matches, "question_id", "left")
        .select(
            "question_id",
            "asked_at",
            status.alias("status"),
            "search_id",
            "path",
            "score",
        )
    )


def look_up_questions(
    questions: DataFrame, entries: DataFrame, location: Location
) -> AppendTable:
    """Append one :func:`find_best_passages` result per streamed question, even if it is late or duplicated."""
    schema = "question_id bigint, asked_at timestamp, status string, search_id string, path string, score double"
    results = AppendTable(location, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_questions = materialize(
            exclude_existing_keys(
                batch_df.dropDuplicates(["question_id"]), results, "question_id"
            )
        )
        results.append(find_best_passages(new_questions, entries), batch_id)

    run_available_batches(
        questions.select("question_id", "asked_at", "folder", "embedding"),
        results,
        write_batch,
    )
    return results
