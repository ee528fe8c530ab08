"""Exact search by cosine similarity.

Questions are identified by ``question_id`` and entries by ``search_id``. Results have ``question_id``, ``rank``, the
entry's columns other than its embedding, and ``score``. Rows without a valid vector are excluded.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.embedding import TEXT_DIMENSIONS, hashed_word_counts
from leafmill.functions.matrices import normalize_rows
from leafmill.functions.paths import enclosing_folders, folder_of
from leafmill.functions.text import tokens
from leafmill.functions.vectors import DIMENSIONS, is_usable
from leafmill.operators.skew import lookup_join
from leafmill.search.matching import (
    FEATURES,
    SMALLEST_POSITIVE_SCORE,
    Ranking,
    find_top_matches,
    find_top_matches_by_group,
)
from leafmill.sources.staging import materialize


def with_embedding_features(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Filter to rows with a valid ``embedding`` and rename that column to ``features``."""
    return df.filter(is_usable(F.col("embedding"), dimensions)).withColumnRenamed(
        "embedding", FEATURES
    )


def select_result_columns(matches: DataFrame) -> DataFrame:
    """Reorder the columns so that ``question_id`` and ``rank`` come first."""
    return matches.select(
        "question_id", "rank", *matches.drop("question_id", "rank").columns
    )


def nearest_entries(
    questions: DataFrame, entries: DataFrame, k: int, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the k nearest entries for each question."""
    queries = with_embedding_features(
        questions.select("question_id", "embedding"), dimensions
    )
    return select_result_columns(
        find_top_matches(
            queries, with_embedding_features(entries, dimensions), Ranking(k)
        )
    )


def nearest_documents(
    questions: DataFrame, entries: DataFrame, k: int, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the best entry from each of a question's k nearest paths, however many entries a path has."""
    queries = with_embedding_features(
        questions.select("question_id", "embedding"), dimensions
    )
    ranking = Ranking(k, ties=("path", "search_id"), distinct=True)
    return select_result_columns(
        find_top_matches(queries, with_embedding_features(entries, dimensions), ranking)
    )


def nearest_in_folder(
    questions: DataFrame, entries: DataFrame, k: int, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the k nearest entries for each question among those whose path starts with the question's ``folder``.

    An entry is replicated for each matching folder, so its remaining columns are joined only to the top matches.
    """
    queries = with_embedding_features(
        questions.select("question_id", "folder", "embedding"), dimensions
    )
    vectors = with_embedding_features(
        entries.select("search_id", "path", "embedding"), dimensions
    )
    top_matches = find_top_matches_by_group(
        queries, join_query_folders(vectors, queries), "folder", Ranking(k)
    )
    details = entries.drop("path", "embedding")
    if len(details.columns) > 1:
        top_matches = materialize(top_matches)
        matched_details = details.join(
            top_matches.select("search_id").distinct(), "search_id", "left_semi"
        )
        top_matches = lookup_join(
            top_matches, matched_details, ["search_id"], spread_by=["question_id"]
        )
    return top_matches.select(
        "question_id", "rank", *entries.drop("embedding").columns, "score"
    )


def join_query_folders(entries: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each entry once per query ``folder`` that is a prefix of its ``path``. A prefix may end mid-name.

    The prefix match is rewritten as an equi-join. Up to its last slash, a matching folder is one of the path's few
    ancestor folders, and each ancestor maps to the prefix lengths at which the path must be truncated.
    """
    parent_folder = folder_of(F.col("folder"))
    prefix_lengths = queries.groupBy(parent_folder.alias("_stem")).agg(
        F.collect_set(F.length("folder")).alias("_cuts")
    )
    ancestors = entries.withColumn(
        "_stem", F.explode(F.array_prepend(enclosing_folders(F.col("path")), ""))
    )
    prefix_matches = (
        lookup_join(
            ancestors, prefix_lengths, ["_stem"], spread_by=["path", "search_id"]
        )
        .withColumn("_cut", F.explode("_cuts"))
        .withColumn("folder", F.left("path", "_cut"))
        .filter(
            (F.length("folder") == F.col("_cut")) & (parent_folder == F.col("_stem"))
        )
    )
    return prefix_matches.select(*entries.columns, "folder")


def hashed_cosine(
    questions: pa.Array, passages: pa.Array
) -> Callable[[slice], np.ndarray]:
    """Return a cosine scoring function for token features. The hashed vectors exist only inside the task."""
    question_vectors, passage_vectors = (
        normalize_rows(hashed_word_counts(side, TEXT_DIMENSIONS))
        for side in (questions, passages)
    )
    return lambda rows: question_vectors[rows] @ passage_vectors.T


def nearest_by_text(
    questions: DataFrame,
    passages: DataFrame,
    k: int,
    tie_breakers: tuple[str, ...] = ("search_id",),
) -> DataFrame:
    """Return the k passages nearest to each question's ``text`` by hashed word counts, keeping only scores above 0."""
    token_features = tokens(F.col("text")).alias(FEATURES)
    ranking = Ranking(
        k, hashed_cosine, min_score=SMALLEST_POSITIVE_SCORE, ties=tie_breakers
    )
    return select_result_columns(
        find_top_matches(
            questions.select("question_id", token_features),
            passages.select("*", token_features),
            ranking,
        )
    )
