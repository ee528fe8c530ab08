"""DuckDB SQL equivalents of the deterministic final tables of :mod:`leafmill.queries.streams`."""

from leafmill.queries.assistants_sql import DEFAULT_ACTION, EVALUATED_POLLS_CTE
from leafmill.queries.indexing_sql import DESIRED_ENTRIES_CTE
from leafmill.queries.retrieval_sql import NEAREST_IN_FOLDER_SQL
from leafmill.queries.text_sql import embed_text, is_usable_vector
from leafmill.queries.volume_sql import INGESTED_CTE

ARRIVAL_COUNTS_SQL = f"""
WITH {INGESTED_CTE}
SELECT to_timestamp(epoch_us(modification_time) // 3600000000 * 3600) AS hour_start, mime_type,
       count(*) AS files, sum(length)::BIGINT AS total_bytes, max(length) AS largest_bytes
FROM versions
GROUP BY ALL
"""

UPLOAD_BURSTS_SQL = f"""
WITH {INGESTED_CTE},
gaps AS (
    SELECT regexp_extract(path, '(?s)^.*/') AS folder, modification_time AS moment, length,
           epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY folder ORDER BY moment) AS gap
    FROM versions
)
SELECT folder, min(moment) AS first_at, max(moment) AS last_at, count(*) AS files, sum(length)::BIGINT AS total_bytes
FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY folder ORDER BY moment) AS burst FROM gaps)
GROUP BY folder, burst
"""

PARSE_LATENCY_SQL = f"""
WITH {INGESTED_CTE}
SELECT path, modification_time, versions.content_hash, reply_id,
       (epoch_us(replied_at) - epoch_us(modification_time)) // 1000 AS wait_ms
FROM versions LEFT JOIN parser_replies AS reply
  ON reply.content_hash = versions.content_hash
 AND replied_at BETWEEN modification_time AND modification_time + INTERVAL 1 HOUR
WHERE mime_type LIKE 'image/%'
QUALIFY row_number() OVER (PARTITION BY path, modification_time ORDER BY replied_at, reply_id) = 1
"""

ASSISTANT_STATUS_SQL = f"""
WITH {EVALUATED_POLLS_CTE}
SELECT tile_id, poll_id, fetched_at, {DEFAULT_ACTION} AS action,
       max(last_update_ms) OVER (PARTITION BY tile_id) AS last_known_update_ms
FROM judged
QUALIFY row_number() OVER (PARTITION BY tile_id ORDER BY fetched_at DESC, poll_id DESC) = 1
"""

BEST_PASSAGES_SQL = f"""
SELECT DISTINCT question_id, asked_at,
       CASE WHEN NOT {is_usable_vector("embedding")} THEN 'bad_embedding' WHEN folder IS NULL THEN 'no_folder'
            WHEN search_id IS NULL THEN 'no_match' ELSE 'found' END AS status,
       search_id, path, score
FROM question_log LEFT JOIN (FROM ({NEAREST_IN_FOLDER_SQL}) WHERE rank = 1) USING (question_id)
"""

STREAMED_INDEX_SQL = f"""
WITH {DESIRED_ENTRIES_CTE}
SELECT search_id, id, text, path, content_hash, live_paths, {embed_text("text")} AS embedding FROM wanted
"""
