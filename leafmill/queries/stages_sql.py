"""DuckDB SQL equivalents of the queries in :mod:`leafmill.queries.stages`."""

from leafmill.queries.documents_sql import (
    LATEST_REPLIES_CTE,
    gold,
    select_gold_rows,
    valid_json,
)
from leafmill.queries.parsing_sql import SVG_CONVERTED
from leafmill.queries.text_sql import embed_text
from leafmill.queries.volume_sql import INGESTED_CTE, CURRENT_FILES_CTE

# Defines `gold` as produced by the end-to-end job, along with its upstream CTEs.
INGESTED_GOLD_CTE = (
    f"{INGESTED_CTE}, {LATEST_REPLIES_CTE}, gold AS {select_gold_rows('ingested')}"
)


def _select_index_entries(relation: str) -> str:
    return f"""(
    SELECT search_id, id, text, path, content_hash FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY path, text) = 1
)"""


BRONZE_SQL = f"WITH {INGESTED_CTE} SELECT path, modification_time, length, content_hash, mime_type, extension FROM ingested"

SILVER_SQL = f"""
WITH {INGESTED_CTE}, {CURRENT_FILES_CTE}, {LATEST_REPLIES_CTE},
loaded AS (SELECT path, content, parsed, {SVG_CONVERTED} AS result FROM present LEFT JOIN in_force USING (content_hash))
SELECT content_hash, path, {valid_json("parsed")} AS parsed,
       CASE WHEN mime_type = 'image/svg+xml' AND result <> loaded.content THEN result END AS converted_content
FROM ingested LEFT JOIN loaded USING (path)
WHERE mime_type LIKE 'image/%'
"""

GOLD_SQL = f"""
SELECT content_hash, path, converted_content, id, type, page_id, page_number, search_id, text
FROM {gold("parsed_files")}
"""

INDEX_OF_FILES_SQL = f"WITH {INGESTED_GOLD_CTE} SELECT *, {embed_text('text')} AS embedding FROM {_select_index_entries('gold')}"

REFRESH_ACTIONS_SQL = f"""
WITH {INGESTED_GOLD_CTE}, {CURRENT_FILES_CTE}, earlier AS {_select_index_entries("gold")}, later AS {_select_index_entries(select_gold_rows("present"))}
SELECT search_id,
       CASE WHEN earlier.path IS NULL THEN 'insert' WHEN later.path IS NULL THEN 'delete'
            WHEN earlier.path <> later.path OR earlier.text <> later.text THEN 'update' ELSE 'keep' END AS action,
       later.id, later.text, later.path, later.content_hash
FROM earlier FULL JOIN later USING (search_id)
"""
