"""DuckDB equivalents of the :mod:`leafmill.queries.parsing` queries that can be expressed in SQL."""

from leafmill.queries.documents_sql import LATEST_REPLIES_CTE, valid_json
from leafmill.queries.text_sql import strip_whitespace
from leafmill.queries.volume_sql import INGESTED_CTE, MIME_PARTS_SQL


def _decode_entities(text: str, apostrophe_entity: str) -> str:
    decoded = f"replace(replace({text}, '&lt;', '<'), '&gt;', '>')"
    return f"replace(replace(replace({decoded}, '&quot;', chr(34)), '{apostrophe_entity}', chr(39)), '&amp;', '&')"


_CONTENT_WITHOUT_BOM = "CASE WHEN hex(content) LIKE 'EFBBBF%' THEN unhex(hex(content)[7:]) ELSE content END"
_SVG_TEXTS = r"regexp_extract_all(try(decode(content)), '(?s)<text(?:\s|\s[^>]*[^>/])?>(.*?)</text\s*>', 1)"
_SVG_TEXT = _decode_entities("regexp_replace(inside, '<[^>]*>', '', 'g')", "&apos;")

# Expression for `content` after applying the SVG converter.
SVG_CONVERTED = f"""CASE
    WHEN NOT coalesce(contains(try(decode(content)), '</svg>'), false) THEN content
    WHEN len({_SVG_TEXTS}) > 0
    THEN encode(array_to_string(list_transform({_SVG_TEXTS}, lambda inside: {_SVG_TEXT}), chr(10)))
END"""

CONVERTED_CONTENT_SQL = f"""
WITH results AS (
    SELECT *, CASE
        WHEN main_type = 'image' AND sub_type LIKE 'svg%' THEN {SVG_CONVERTED}
        WHEN main_type = 'text' THEN {_CONTENT_WITHOUT_BOM}
        ELSE content
    END AS result
    FROM (SELECT DISTINCT * FROM ({MIME_PARTS_SQL}))
    LEFT JOIN (SELECT DISTINCT * FROM volume_files) USING (path, modification_time)
)
SELECT path, modification_time, mime_type, result AS content, result IS DISTINCT FROM results.content AS converted
FROM results
"""

PAGES_AND_LINES_SQL = f"""
WITH {INGESTED_CTE},
pages AS (
    SELECT path, unnest(range(len(parts))) AS page, unnest(parts) AS content
    FROM (SELECT path, string_split(try(decode({_CONTENT_WITHOUT_BOM})), chr(12)) AS parts
          FROM ingested WHERE mime_type = 'text/plain')
),
lines AS (
    SELECT path, page, unnest(range(len(parts))) AS line, unnest(parts) AS content
    FROM (SELECT path, page, string_split(content, chr(10)) AS parts FROM pages)
)
SELECT path, 'page' AS kind, page AS id, NULL::BIGINT AS page_id, (page + 1)::INTEGER AS page_number, content
FROM pages
UNION ALL
SELECT path, 'element', row_number() OVER (PARTITION BY path ORDER BY page, line) - 1, page, NULL, content
FROM lines
WHERE {strip_whitespace("content")} <> ''
"""

_BLOCK_TAG = r"(?i)^</?(title|h[1-6]|p|div|li|tr|td|th|br|blockquote|pre|header|footer)([\s/>]|$)"
_BLOCK_TEXT = _decode_entities(
    "replace(string_agg(piece, '' ORDER BY place), '&nbsp;', ' ')", "&#39;"
)

HTML_BLOCKS_SQL = rf"""
WITH {INGESTED_CTE},
visible AS (
    SELECT path, regexp_replace(decode({_CONTENT_WITHOUT_BOM}, 'replace'),
        '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'g') AS html
    FROM ingested
    WHERE mime_type = 'text/html'
),
pieces AS (
    SELECT *, count(*) FILTER (regexp_matches(piece, '{_BLOCK_TAG}')) OVER (PARTITION BY path ORDER BY place) AS block
    FROM (SELECT path, unnest(range(len(parts))) AS place, unnest(parts) AS piece
          FROM (SELECT path, regexp_extract_all(html, '<[^>]*>?|[^<]+') AS parts FROM visible))
),
blocks AS (
    SELECT path, block, trim(regexp_replace({_BLOCK_TEXT}, '[ \t\r\n]+', ' ', 'g'), ' ') AS content
    FROM pieces
    WHERE piece NOT LIKE '<%'
    GROUP BY path, block
)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY block) - 1 AS id, content FROM blocks WHERE content <> ''
"""

UNPARSED_CONTENTS_SQL = f"""
WITH {INGESTED_CTE}, {LATEST_REPLIES_CTE},
history AS (
    SELECT content_hash, count(DISTINCT reply_id) AS replies,
           bool_or(json_type({valid_json("body")}, '$.document') = 'OBJECT') AS some_document
    FROM parser_replies
    GROUP BY content_hash
)
SELECT content_hash,
       CASE WHEN replies IS NULL THEN 'no_reply' WHEN parsed IS NULL THEN 'no_body'
            WHEN NOT json_valid(parsed) THEN 'invalid_json' ELSE 'no_document' END AS reason,
       coalesce(replies, 0) AS attempts, coalesce(some_document, false) AS had_document,
       count(*) AS waiting_paths, min(path) AS path
FROM ingested LEFT JOIN in_force USING (content_hash) LEFT JOIN history USING (content_hash)
WHERE mime_type LIKE 'image/%' AND json_type({valid_json("parsed")}, '$.document') IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
"""
