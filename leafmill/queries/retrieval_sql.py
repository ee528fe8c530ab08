"""Brute-force DuckDB SQL equivalents of the exact searches in :mod:`leafmill.queries.retrieval`."""

from leafmill.queries.indexing_sql import DESIRED_ENTRIES_CTE
from leafmill.queries.text_sql import (
    cosine_similarity,
    is_usable_vector,
    hashed_word_counts,
    words,
)


def _select_top_k(scores_sql: str, k: int, ties: str = "search_id") -> str:
    return f"""
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, {ties}))::INTEGER AS rank,
       * EXCLUDE (question_id)
FROM ({scores_sql})
QUALIFY rank <= {k}
"""


def _select_cosine_scores(questions_table: str, join_condition: str = "true") -> str:
    return f"""
    SELECT question_id, search_id, path, entry.text, {cosine_similarity("question.embedding", "entry.embedding")} AS score
    FROM (SELECT DISTINCT * FROM {questions_table} WHERE {is_usable_vector("embedding")}) AS question
    JOIN (SELECT * FROM index_entries WHERE {is_usable_vector("embedding")}) AS entry ON {join_condition}
"""


_BM25 = f"""
    WITH entries AS (SELECT search_id, path, text, {words("text")} AS tokens FROM index_entries),
    postings AS (
        SELECT search_id, word, size, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders
        FROM (SELECT search_id, len(tokens) AS size, unnest(tokens) AS word FROM entries)
        GROUP BY search_id, word, size
    ),
    scores AS (
        SELECT question_id, search_id, round(sum(
            ln(1 + ((SELECT count(*) FROM entries) - holders + 0.5) / (holders + 0.5)) * 2.2 * repeats
            / (repeats + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM entries)))
        ), 6) AS score
        FROM (SELECT DISTINCT question_id, unnest({words("text")}) AS word FROM standing_questions)
        JOIN postings USING (word)
        GROUP BY ALL
    )
    SELECT question_id, search_id, path, text, score FROM scores JOIN entries USING (search_id)
"""

_HASHED_COSINES = f"""
    WITH question AS MATERIALIZED (SELECT question_id, {hashed_word_counts("text", 256)} AS counts FROM standing_questions),
    entry AS MATERIALIZED (SELECT search_id, path, text, {hashed_word_counts("text", 256)} AS counts FROM index_entries)
    SELECT question_id, search_id, path, text, {cosine_similarity("question.counts", "entry.counts")} AS score
    FROM question JOIN entry ON list_dot_product(question.counts, entry.counts) > 0
"""

_BEST_PER_PATH = f"""
    FROM ({_select_cosine_scores("standing_questions")})
    QUALIFY row_number() OVER (PARTITION BY question_id, path ORDER BY score DESC, search_id) = 1
"""

_FUSED_SCORES = f"""
    WITH by_vector AS ({_select_top_k(_select_cosine_scores("standing_questions"), 50)}), by_keyword AS ({_select_top_k(_BM25, 50)})
    SELECT question_id, search_id, path, by_vector.rank AS vector_rank, by_keyword.rank AS keyword_rank,
           round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 9) AS score
    FROM by_vector FULL JOIN by_keyword USING (question_id, search_id, path)
"""

NEAREST_ENTRIES_SQL = _select_top_k(_select_cosine_scores("standing_questions"), 10)

NEAREST_IN_FOLDER_SQL = _select_top_k(
    _select_cosine_scores("question_log", "starts_with(path, folder)"), 5
)

NEAREST_DOCUMENTS_SQL = _select_top_k(_BEST_PER_PATH, 5, ties="path")

NEAREST_BY_TEXT_SQL = _select_top_k(_HASHED_COSINES, 3)

KEYWORD_MATCHES_SQL = _select_top_k(_BM25, 10)

HYBRID_MATCHES_SQL = _select_top_k(_FUSED_SCORES, 10)

HITS_IN_CONTEXT_SQL = f"""
WITH {DESIRED_ENTRIES_CTE}
SELECT question_id, rank, hit.search_id, count(*)::INTEGER AS pieces,
       string_agg(coalesce(piece.text, own.text, hit.text), chr(10) ORDER BY piece.id, piece.search_id) AS context
FROM ({_select_top_k(_select_cosine_scores("standing_questions"), 3)}) AS hit
LEFT JOIN wanted AS own ON own.search_id = hit.search_id
LEFT JOIN wanted AS piece
  ON piece.content_hash = own.content_hash AND piece.page_id = own.page_id AND abs(piece.id - own.id) <= 1
GROUP BY question_id, rank, hit.search_id
"""
