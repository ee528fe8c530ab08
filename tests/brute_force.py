"""Brute-force reference implementations of search, used to verify the distributed versions."""

import hashlib
import math
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(rows: list[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def words(text: str | None) -> list[str]:
    return [
        "".join(chars).lower()
        for is_word, chars in groupby(text or "", str.isalnum)
        if is_word
    ]


def normalize(vector) -> np.ndarray:
    vector = np.array(vector, dtype=float)
    return vector / (np.linalg.norm(vector) or 1)


def hash_embed(text: str | None, dim: int) -> np.ndarray:
    counts = np.zeros(dim)
    for word in words(text):
        digest = hashlib.md5(word.encode()).hexdigest()
        counts[int(digest[:8], 16) % dim] += 1 if digest[8] < "8" else -1
    return normalize(counts)


def get_valid_vectors(rows: list[dict], key: str) -> dict[object, np.ndarray]:
    """Return the unit vector of each row with a valid embedding, ordered by key."""
    return {
        row[key]: normalize(row["embedding"])
        for row in sorted(rows, key=lambda row: row[key])
        if len(row["embedding"] or []) == 64
        if all(value is not None and math.isfinite(value) for value in row["embedding"])
        and any(row["embedding"])
    }


def compute_cosine_scores(
    queries: dict, entries: dict
) -> dict[object, dict[object, float]]:
    """Return the rounded cosine similarity of every query-entry pair. Expects unit vectors."""
    scores = np.round(
        np.array(list(queries.values())) @ np.array(list(entries.values())).T, 6
    )
    return {
        query: dict(zip(entries, row.tolist())) for query, row in zip(queries, scores)
    }


def kth_best_score(scores, k: int) -> float:
    return sorted(scores, reverse=True)[:k][-1]


def compute_bm25_scores(query: str | None, texts: list[str]) -> list[float]:
    passages = [words(text) for text in texts]
    mean_length = sum(map(len, passages)) / len(passages)
    scores = np.zeros(len(passages))
    for term in set(words(query)):
        term_freq = np.array([passage.count(term) for passage in passages])
        doc_freq = np.count_nonzero(term_freq)
        length_norm = 1.2 * (
            0.25 + 0.75 * np.array([len(passage) for passage in passages]) / mean_length
        )
        scores += (
            math.log(1 + (len(passages) - doc_freq + 0.5) / (doc_freq + 0.5))
            * 2.2
            * term_freq
            / (term_freq + length_norm)
        )
    return scores.round(6).tolist()
