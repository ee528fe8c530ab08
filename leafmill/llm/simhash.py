"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in ``d`` bits, then by the pigeonhole
principle some pair of segments contains at most ``2d // 3`` of them. Each fingerprint is therefore indexed by one
blocking key per segment pair, built from the segments' codewords, and probes every key reachable within that many bit
errors. Joining probe keys to index keys and filtering by Hamming distance finds every match deterministically.
"""

from collections.abc import Iterator
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm import golay
from leafmill.llm.columns import select_id_and_text, words
from leafmill.operators.components import connected_components
from leafmill.operators.skew import lookup_join, repartition_across_cores
from leafmill.settings import ROWS_PER_TILE
from leafmill.sources.staging import materialize, measure

# A fingerprint needs about a hundred probes at Hamming distance 4, and the count grows steeply from there.
MAX_DISTANCE = 7

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_FINGERPRINT_BATCH_SIZE = 2_000
_EDGE_BATCH_SIZE = 2_000_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute the SimHash of each document and return ``doc_id, fingerprint, n_rows``.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words are split on
    ASCII whitespace and A to Z are lowercased. Shingles are weighted by frequency, and a text with fewer than
    ``shingle_words`` words is a single shingle. A null or blank text has fingerprint 0. Rows that share an id are
    treated as one document and their shingles are pooled; ``n_rows`` counts those rows. Rows with a null id are dropped.
    """
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    tokenized = (
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .select("doc_id", words(lowercase_text).alias("words"))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_words)),
    )
    shingle_hashes = tokenized.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )

    # Each sum packs the counters for two bits, one per 32-bit lane. Shingles are pre-aggregated map-side.
    lane_mask = (1 << 32) + 1
    vote_sums = (
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(lane_mask)).alias(
            f"votes_{bit}"
        )
        for bit in range(32)
    )
    counts = F.count("*").alias("n"), F.count_if(F.col("start") == 0).alias("n_rows")
    doc_votes = shingle_hashes.groupBy("doc_id").agg(*counts, *vote_sums)

    def majority_bit(bit: int) -> Column:
        votes = F.shiftright(f"votes_{bit % 32}", bit // 32 * 32).bitwiseAND(
            (1 << 32) - 1
        )
        return F.shiftleft((2 * votes > F.col("n")).cast("bigint"), bit)

    fingerprint = F.aggregate(
        F.array(*map(majority_bit, range(64))),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return doc_votes.select("doc_id", fingerprint.alias("fingerprint"), "n_rows")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Return ``left, right`` edges that connect exactly the distinct ``fingerprint`` values that match transitively.

    Dense clusters do not produce one row per pair: each probe joins to its bucket as a single array, and each task
    reduces its edges to a spanning forest. Large buckets are salted, and Spark's skew join splits the probes of a hot
    key.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    fingerprints = repartition_across_cores(
        distinct_fingerprints.select("fingerprint"), "fingerprint"
    )
    index_keys = materialize(_with_blocking_keys(fingerprints, errors=0))

    target_bucket_size = max(
        1, ROWS_PER_TILE.value(distinct_fingerprints.sparkSession) // 8
    )
    hot_keys = (
        index_keys.groupBy("key")
        .agg(F.ceil(F.count("*") / target_bucket_size).alias("shares"))
        .filter(F.col("shares") > 1)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("shares", F.lit(1)))
    buckets = (
        lookup_join(index_keys, hot_keys, ["key"], "left", spread_by=["fingerprint"])
        .groupBy("key", salt.alias("share"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.col("key").alias("home"), "members")
    )

    def is_within_distance(member: Column) -> Column:
        return F.bit_count(member.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    probes = _with_blocking_keys(fingerprints, errors=2 * max_distance // 3)
    matches = probes.join(
        buckets.hint("merge"),
        (F.col("key") == F.col("home")) & F.exists("members", is_within_distance),
    )
    return matches.select(
        "fingerprint", F.filter("members", is_within_distance).alias("near")
    ).mapInArrow(_build_spanning_forests, "left bigint, right bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, fingerprint, component_id, n_rows``.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest document id
    in the connected component. Fingerprints are deduplicated first, so exact duplicates add no matching cost. Texts are
    never truncated; see :func:`compute_fingerprints` for nulls, blank texts and duplicate rows. Other columns are
    ignored, and an empty input returns no rows.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    min_doc_id = F.min("doc_id").alias("first_id")
    doc_count = F.count("*").alias("copies")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_doc_id, doc_count)
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    # Most documents are singletons, so exclude them from the joins that build the cluster id lookup.
    is_linked = F.col("component").isNotNull()
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").filter(
            is_linked | (F.col("copies") > 1)
        )
    )
    component_min_ids = (
        members.filter(is_linked)
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    cluster_ids = lookup_join(
        members, component_min_ids, ["component"], "left", spread_by=["fingerprint"]
    ).select("fingerprint", F.coalesce("smallest_id", "first_id").alias("group_id"))
    labelled = lookup_join(
        doc_fingerprints, cluster_ids, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("group_id", "doc_id").alias("component_id"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster, preserving all columns.

    If several rows share that id, one with the smallest text is kept. Rows with a null id are not compared and are
    always kept.
    """
    is_duplicate = F.col("doc_id") != F.col("component_id")
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = measure(
        clusters.filter(is_duplicate | (F.col("n_rows") > 1)).select(
            "doc_id", is_duplicate.alias("is_copy")
        )
    )

    rows = docs.select(F.struct("*").alias("given"), F.col("doc_id").cast("bigint"))
    flagged = lookup_join(
        rows, duplicate_ids, ["doc_id"], "left", spread_by=["given.text"]
    )
    unique_docs = flagged.filter(F.col("is_copy").isNull()).select("given.*")
    if duplicate_ids.rows.filter(~F.col("is_copy")).isEmpty():
        return unique_docs
    min_text_row = F.min_by("given", F.coalesce("given.text", F.lit(""))).alias("given")
    return unique_docs.union(
        flagged.filter(~F.col("is_copy"))
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("given.*")
    )


def _with_blocking_keys(fingerprints: DataFrame, errors: int) -> DataFrame:
    """Return ``key, fingerprint`` for every blocking key reachable within ``errors`` bit errors in a segment pair."""

    def expand_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = golay.ListDecoder(errors)
        for batch in batches:
            for start in range(0, batch.num_rows, _FINGERPRINT_BATCH_SIZE):
                chunk = batch["fingerprint"].to_numpy()[
                    start : start + _FINGERPRINT_BATCH_SIZE
                ]
                keys, row_indices = map(
                    np.concatenate, zip(*_iter_blocking_keys(chunk, decoder, errors))
                )
                yield pa.record_batch(
                    {"key": keys.astype(np.int32), "fingerprint": chunk[row_indices]}
                )

    return fingerprints.mapInArrow(expand_keys, "key int, fingerprint bigint")


def _iter_blocking_keys(
    fingerprints: np.ndarray, decoder: golay.ListDecoder, errors: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocking keys and their source row indices. A key packs a segment pair index and two codeword indices."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearby_codewords = [
        [decoder.nearby(segment, n_errors) for n_errors in range(errors + 1)]
        for segment in segments
    ]
    for pair_index, (first_codewords, second_codewords) in enumerate(
        combinations(nearby_codewords, 2)
    ):
        index_keys = _pack_blocking_key(
            pair_index, first_codewords[0].values, second_codewords[0].values
        )
        for first_errors, second_errors in product(range(errors + 1), repeat=2):
            if first_errors + second_errors > errors:
                continue
            first = first_codewords[first_errors]
            second = second_codewords[second_errors]
            row_indices = np.repeat(np.arange(len(fingerprints)), first.lengths)
            second_aligned = second.take(row_indices)
            keys = _pack_blocking_key(
                pair_index,
                np.repeat(first.values, second_aligned.lengths),
                second_aligned.values,
            )
            row_indices = np.repeat(row_indices, second_aligned.lengths)
            # Matching is symmetric, so only the fingerprint with the smaller index key needs to probe.
            should_probe = keys >= index_keys[row_indices]
            yield keys[should_probe], row_indices[should_probe]


def _pack_blocking_key(
    pair_index: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return (pair_index << 2 * golay.INDEX_BITS) | (first << golay.INDEX_BITS) | second


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    left = right = np.empty(0, np.int64)
    for batch in batches:
        source_nodes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        left, right = _to_star_edges(
            np.append(left, source_nodes),
            np.append(right, batch["near"].flatten().to_numpy()),
        )
        if len(left) >= _EDGE_BATCH_SIZE:
            yield pa.record_batch({"left": left, "right": right})
            left, right = left[:0], right[:0]
    yield pa.record_batch({"left": left, "right": right})


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with one edge from its smallest node to each of its other nodes."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[parent[is_leaf]], nodes[is_leaf]
