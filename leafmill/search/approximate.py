"""Approximate nearest neighbour search, for when there are too many queries for a brute-force comparison.

The number of probes a query needs depends on the data, so it is tuned: a sample of queries is searched exactly first,
and all queries then use the probe limits that the sample needed for the target recall. Scores are exact cosines.

Given a ``store``, the index and its probe limits are cached there, keyed by a digest of the entries. A later search
of the same entries reuses them, and a search of changed entries never gets a stale index.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.functions.matrices import to_vectors, normalize_rows
from leafmill.functions.vectors import DIMENSIONS
from leafmill.learning.kmeans import unit_vectors
from leafmill.learning.partitioning import Partitioning
from leafmill.operators.skew import first_per_key
from leafmill.search.cells import (
    A_QUESTION,
    THE_INDEX,
    CellIndex,
    ProbeLimits,
    Regions,
    cosine_of_others,
    limit_duplicate_vectors,
    select_embedded_with_owner,
)
from leafmill.search.exact import select_result_columns
from leafmill.search.matching import (
    FEATURES,
    Ranking,
    with_feature_struct,
    find_top_matches_broadcast,
    find_top_matches_by_group,
)
from leafmill.sources.locations import Location, scratch_folder

_NUM_SAMPLE_QUERIES = 400
_MIN_PROBES = 2


def approximate_nearest(
    questions: DataFrame,
    entries: DataFrame,
    k: int,
    recall: float = 0.96,
    dimensions: int = DIMENSIONS,
    store: Location | None = None,
) -> DataFrame:
    """Return exactly k entries per question, of which roughly the fraction ``recall`` are in its true top k."""
    queries = select_embedded_with_owner(
        questions.select("question_id", "embedding"), A_QUESTION, dimensions
    )
    index = build_knn_index(entries, k, dimensions, store)
    ranking = Ranking(k, cosine_of_others)
    return index.search(
        queries,
        ranking,
        _get_or_tune_probe_limits(
            index, lambda: _sample_queries(queries, "question_id"), ranking, recall
        ),
    )


def build_knn_index(
    entries: DataFrame, k: int, dimensions: int, store: Location | None
) -> CellIndex:
    """Build or load an index of the entries that can be among a question's k nearest neighbours."""
    candidates = limit_duplicate_vectors(
        select_embedded_with_owner(entries, THE_INDEX, dimensions), k, "search_id"
    )
    return _get_or_build_index(
        candidates,
        "search_id",
        dimensions,
        _get_index_folder(store, f"nearest-{k}", entries),
    )


def nearest_in_cells(
    questions: DataFrame,
    partitioning: Partitioning,
    k: int,
    probes: int,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the k nearest entries within each question's nearest cells, using a previously saved partitioning.

    The probed cells become a filter on the partition column, so partition pruning skips the files of all other cells.
    """
    route = Regions.of_one_owner(partitioning.centres, THE_INDEX, dimensions).route(
        questions.sparkSession, probes, k
    )
    queries = select_embedded_with_owner(
        questions.select("question_id", "embedding"), A_QUESTION, dimensions
    )
    query_cells = queries.select(
        "question_id",
        F.col("embedding").alias(FEATURES),
        F.explode(route).alias("cell"),
    )
    probed_cells = [
        row["cell"] for row in query_cells.select("cell").distinct().collect()
    ]
    entries = partitioning.entries.filter(
        F.col("cell").isin(probed_cells)
    ).withColumnRenamed("embedding", FEATURES)
    return select_result_columns(
        find_top_matches_by_group(query_cells, entries, "cell", Ranking(k))
    )


def find_related_entries(
    entries: DataFrame,
    k: int,
    recall: float = 0.96,
    dimensions: int = DIMENSIONS,
    store: Location | None = None,
) -> DataFrame:
    """Return k similar entries from other documents for each entry, as ``search_id, related_id, rank, score``."""
    queries = select_embedded_with_owner(
        entries, F.xxhash64("content_hash"), dimensions
    ).select("search_id", "owner", "embedding")
    # With at most k copies of a vector per document, 2k copies always include k from other documents.
    candidates = limit_duplicate_vectors(
        queries.withColumnRenamed("search_id", "related_id"), k, "related_id", "owner"
    )
    candidates = limit_duplicate_vectors(candidates, 2 * k, "related_id")
    index = _get_or_build_index(
        candidates,
        "related_id",
        dimensions,
        _get_index_folder(store, f"related-{k}", entries),
    )
    ranking = Ranking(k, cosine_of_others, ties=("related_id",))
    limits = _get_or_tune_probe_limits(
        index, lambda: _sample_queries(queries, "search_id"), ranking, recall
    )
    return index.search(queries, ranking, limits).select(
        "search_id", "related_id", "rank", "score"
    )


def find_similar_pairs(
    entries: DataFrame,
    min_score: float,
    recall: float = 0.99,
    dimensions: int = DIMENSIONS,
    store: Location | None = None,
) -> DataFrame:
    """Return ``left_id, right_id, score`` for pairs of distinct texts that score at least ``min_score``.

    Roughly the fraction ``recall`` of such pairs is found. Texts are deduplicated to their smallest search key, so
    copies of the same text are never paired with each other.
    """
    valid_entries = select_embedded_with_owner(
        entries, F.xxhash64("search_id"), dimensions
    )
    texts = valid_entries.select(
        F.unhex(F.sha2("text", 256)).alias("digest"), "search_id", "owner", "embedding"
    )
    deduplicated = first_per_key(texts, ["digest"], ["search_id"]).drop("digest")
    index = _get_or_build_index(
        deduplicated,
        "search_id",
        dimensions,
        _get_index_folder(store, "pairs", entries),
    )
    queries = index.entries.select(
        F.col("search_id").alias("asking_id"), "owner", "embedding"
    )

    ranking = Ranking(None, cosine_of_others, min_score)
    limits = _get_or_tune_probe_limits(
        index,
        lambda: _add_threshold_queries(
            _sample_queries(queries, "asking_id"), min_score
        ),
        ranking,
        recall,
    )
    id_columns = ("asking_id", "search_id")
    return (
        index.search(queries, ranking, limits)
        .groupBy(
            F.least(*id_columns).alias("left_id"),
            F.greatest(*id_columns).alias("right_id"),
        )
        .agg(F.max("score").alias("score"))
    )


def _get_index_folder(
    store: Location | None, prefix: str, entries: DataFrame
) -> Location:
    if store is None:
        return scratch_folder(entries.sparkSession)
    digest = (
        entries.agg(F.sum(F.xxhash64(*entries.columns).cast("decimal(28)"))).first()[0]
        or 0
    )
    return store / f"{prefix}-{int(digest) % 2**64:016x}"


def _get_or_build_index(
    candidates: DataFrame, id_column: str, dimensions: int, folder: Location
) -> CellIndex:
    if CellIndex.is_saved(folder):
        return CellIndex.load(folder)
    return CellIndex.build(candidates, id_column, dimensions, folder)


def _get_or_tune_probe_limits(
    index: CellIndex,
    get_sample: Callable[[], pa.Table],
    ranking: Ranking,
    recall: float,
) -> ProbeLimits:
    cache_file = index.folder / f"reach-{recall}-{ranking.min_score}.json"
    if not cache_file.exists():
        cache_file.write_json(
            _tune_probe_limits(get_sample(), index, ranking, recall)._asdict()
        )
    return ProbeLimits(**cache_file.read_json())


def _sample_queries(queries: DataFrame, id_column: str) -> pa.Table:
    """Return ``embedding, owner`` for a deterministic pseudo-random sample of the queries."""
    sample = queries.orderBy(F.xxhash64(F.lit("trial"), id_column)).limit(
        _NUM_SAMPLE_QUERIES
    )
    return sample.select("embedding", "owner").toArrow()


def _add_threshold_queries(sample: pa.Table, threshold: float) -> pa.Table:
    """For each sample query, add a synthetic one in a random direction whose similarity is just above ``threshold``.

    Real pairs may be so rare that the sample has none, in which case tuning relies on the synthetic queries alone.
    """
    vectors = unit_vectors(sample["embedding"])
    threshold = min(threshold + 1e-4, 1)
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    noise = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    synthetic = (threshold * vectors + math.sqrt(1 - threshold**2) * noise).astype(
        np.float32
    )
    return pa.concat_tables(
        [
            sample,
            pa.table(
                [to_vectors(synthetic), np.full(len(synthetic), A_QUESTION)],
                sample.schema,
            ),
        ]
    )


def _tune_probe_limits(
    sample: pa.Table, index: CellIndex, ranking: Ranking, recall: float
) -> ProbeLimits:
    """Return the probe limits at which the sample queries achieve the target recall against their exact matches.

    Half of the allowed misses are allocated to region selection, and the rest to cell selection.
    """
    spark = index.entries.sparkSession
    query_ids = pa.array(np.arange(sample.num_rows))
    queries = pa.table(
        {
            "trial": query_ids,
            FEATURES: pc.make_struct(*sample.columns, field_names=sample.column_names),
        }
    )
    entries = with_feature_struct(index.entries, "embedding", "owner").select(
        *ranking.ties, "region", "cell", FEATURES
    )
    ground_truth = (
        find_top_matches_broadcast(queries, entries, ranking)
        .groupBy("trial", "region", "cell")
        .count()
        .toArrow()
    )
    if not ground_truth.num_rows:
        return ProbeLimits(_MIN_PROBES, _MIN_PROBES)

    matched_queries = sample.take(ground_truth["trial"])
    match_counts = ground_truth["count"].to_numpy()
    vectors = unit_vectors(matched_queries["embedding"])
    owners = matched_queries["owner"].to_numpy()
    required_probes = index.regions.probes_needed(
        vectors, owners, ground_truth["region"].to_numpy()
    )
    num_regions = max(
        _MIN_PROBES,
        int(
            np.quantile(
                required_probes,
                (1 + recall) / 2,
                weights=match_counts,
                method="inverted_cdf",
            )
        ),
    )

    ranked_cells = index.nearest_cells(
        spark.createDataFrame(sample.append_column("trial", query_ids)),
        ProbeLimits(num_regions, None),
    )
    hits = (
        ranked_cells.join(
            F.broadcast(spark.createDataFrame(ground_truth)), ["trial", "cell"]
        )
        .select("rank", "count")
        .toArrow()
    )
    cell_recall = min(1, recall * match_counts.sum() / hits["count"].to_numpy().sum())
    num_cells = np.quantile(
        hits["rank"], cell_recall, weights=hits["count"], method="inverted_cdf"
    )
    return ProbeLimits(num_regions, max(_MIN_PROBES, int(num_cells)))
