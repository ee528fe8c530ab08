"""DuckDB SQL reference implementations of :mod:`leafmill.queries.indexing`, excluding approximate queries."""

from leafmill.queries.text_sql import (
    embed_text,
    strip_dbfs_prefix,
    is_usable_vector,
    is_well_formed_vector,
    words,
)

_EFFECTIVE_CHANGE_FILTER = "change_type IN ('insert', 'update_postimage', 'delete')"
_TIEBREAK_ORDER = "CASE change_type WHEN 'update_postimage' THEN 0 WHEN 'insert' THEN 1 ELSE 2 END, text"


def _select_snapshot(condition: str = "true") -> str:
    return f"""(
    SELECT *, CASE WHEN change_type <> 'delete' THEN text END AS live_text FROM index_changes
    WHERE {_EFFECTIVE_CHANGE_FILTER} AND {condition}
    QUALIFY row_number() OVER (PARTITION BY search_id, path ORDER BY commit_version DESC, {_TIEBREAK_ORDER}) = 1
)"""


# Defines the CTE `wanted`: the live gold row with the smallest path for each search key.
DESIRED_ENTRIES_CTE = f"""wanted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS live_paths FROM {_select_snapshot()} WHERE live_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY path) = 1
)"""

PAST_GOLD_SQL = f"""
SELECT search_id, path, content_hash, id, type, page_id, page_number, text, commit_version
FROM {_select_snapshot("commit_timestamp <= '2025-02-01 00:00:00+00'")}
WHERE live_text IS NOT NULL
"""

NET_CHANGES_SQL = f"""
SELECT search_id, path,
       CASE WHEN earlier.live_text IS NULL THEN 'insert' WHEN later.live_text IS NULL THEN 'delete'
            ELSE 'update' END AS op,
       earlier.live_text AS old_text, later.live_text AS new_text, later.commit_version
FROM {_select_snapshot()} AS later LEFT JOIN {_select_snapshot("commit_version <= 1800")} AS earlier USING (search_id, path)
WHERE earlier.live_text IS DISTINCT FROM later.live_text
"""

COMMIT_EFFECTS_SQL = f"""
WITH moments AS (SELECT DISTINCT search_id, commit_version AS moment FROM index_changes),
pairs AS (
    SELECT search_id, moment, path, text, change_type
    FROM moments JOIN index_changes USING (search_id)
    WHERE commit_version <= moment AND {_EFFECTIVE_CHANGE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY search_id, moment, path ORDER BY commit_version DESC, {_TIEBREAK_ORDER}) = 1
),
entries AS (
    SELECT search_id, moment, min([path, text]) FILTER (change_type <> 'delete') AS entry
    FROM moments LEFT JOIN pairs USING (search_id, moment)
    GROUP BY ALL
),
turns AS (SELECT *, lag(entry) OVER (PARTITION BY search_id ORDER BY moment) AS earlier FROM entries)
SELECT moment AS commit_version,
       count(entry) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (entry <> earlier) AS updated,
       count(earlier) FILTER (entry IS NULL) AS deleted,
       bool_or(entry IS DISTINCT FROM earlier) AS sync_needed
FROM turns
GROUP BY moment
"""

CREATED_INDEX_SQL = f"""
WITH {DESIRED_ENTRIES_CTE}
SELECT search_id, id, text, path, content_hash, {embed_text("text")} AS embedding FROM wanted
"""

SYNC_PLAN_SQL = f"""
WITH {DESIRED_ENTRIES_CTE},
plan AS (
    SELECT search_id, CASE
        WHEN held.path IS NULL THEN 'insert'
        WHEN wanted.path IS NULL THEN 'delete'
        WHEN wanted.text <> held.text OR NOT {is_well_formed_vector("embedding")} THEN 'reembed'
        WHEN wanted.id IS DISTINCT FROM held.id OR wanted.path <> held.path
          OR wanted.content_hash <> held.content_hash THEN 'update'
        ELSE 'keep'
    END AS action, wanted.id, wanted.text, wanted.path, wanted.content_hash, embedding
    FROM wanted FULL JOIN index_entries AS held USING (search_id)
)
SELECT * REPLACE (
    CASE WHEN action IN ('update', 'keep') THEN embedding
         WHEN action <> 'delete' THEN {embed_text("text")} END AS embedding
)
FROM plan
"""

PURGE_PLAN_SQL = f"""
WITH removed AS (SELECT {strip_dbfs_prefix("path")} FROM file_removals WHERE path IS NOT NULL),
survivors AS (
    SELECT search_id, min(path) AS new_path FROM {_select_snapshot()}
    WHERE live_text IS NOT NULL AND {strip_dbfs_prefix("path")} NOT IN (FROM removed)
    GROUP BY search_id
)
SELECT search_id, path AS old_path, new_path, CASE WHEN new_path IS NULL THEN 'delete' ELSE 'repoint' END AS action
FROM index_entries LEFT JOIN survivors USING (search_id)
WHERE {strip_dbfs_prefix("path")} IN (FROM removed)
"""

HASHED_EMBEDDINGS_SQL = f"""
SELECT search_id, len({words("text")}) AS token_count, {embed_text("text", 256)} AS embedding FROM index_entries
"""

UNCOVERED_TEXTS_SQL = f"""
WITH {DESIRED_ENTRIES_CTE}
SELECT sha256(text) AS text_hash, len(text) AS characters, count(*) AS entries, min(search_id) AS first_search_id
FROM wanted
WHERE text NOT IN (SELECT text FROM index_entries WHERE {is_usable_vector("embedding")})
GROUP BY text
"""

EMBEDDING_FAULTS_SQL = f"""
WITH judged AS (
    SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS length, CASE
        WHEN embedding IS NULL THEN 'missing'
        WHEN len(embedding) <> 64 THEN 'wrong_size'
        WHEN NOT {is_well_formed_vector("embedding")} THEN 'not_finite'
        WHEN length = 0 THEN 'zero'
        WHEN abs(length - 1) > 0.01 THEN 'not_unit'
    END AS fault
    FROM index_entries
)
SELECT search_id, path, fault, len(embedding)::INTEGER AS dimensions,
       CASE WHEN fault IN ('zero', 'not_unit') THEN length END AS norm
FROM judged
WHERE fault IS NOT NULL
"""
