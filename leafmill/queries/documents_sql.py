"""DuckDB SQL reference implementations of :mod:`leafmill.queries.documents`."""

from leafmill.queries.text_sql import clean_text
from leafmill.queries.volume_sql import INGESTED_CTE


def valid_json(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)"


def _array_field(name: str) -> str:
    """Build SQL to extract an array of objects from ``parsed``. A single object is wrapped; other values yield null."""
    value = f"json_extract({valid_json('parsed')}, '$.document.{name}')"
    return f"""CASE
        WHEN json_type({value}) = 'OBJECT' THEN [{value}]
        WHEN json_type({value}) = 'ARRAY' AND list_has_all(['OBJECT', 'NULL'], json_type({value}, '$[*]'))
        THEN json_extract({value}, '$[*]')
    END"""


def _integer_field(name: str, sql_type: str) -> str:
    text = f"json_extract_string(member, '$.{name}')"
    return f"""CASE WHEN json_type(member, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND try_cast({text} AS DOUBLE) % 1 = 0 THEN try_cast({text} AS {sql_type}) END AS {name}"""


def _string_field(name: str) -> str:
    return f"json_extract_string(json_normalize(json_extract(member, '$.{name}')), '$') AS {name}"


def _with_elements_and_pages(source: str) -> str:
    return f"(SELECT *, {_array_field('elements')} AS elements, {_array_field('pages')} AS pages FROM {source})"


def _explode_items(source: str) -> str:
    """Build SQL to explode ``parsed`` into one row per element or page, with its fields, text and search key."""
    return f"""(
    SELECT *, {clean_text("content")} AS text, elements IS NULL OR pages IS NULL AS recovered,
           sha256(concat_ws('|', content_hash, coalesce(id::VARCHAR, '_'), coalesce(type, '_'),
                            coalesce(page_id::VARCHAR, '_'), coalesce(page_number::VARCHAR, '_'))) AS search_id
    FROM (
        SELECT *, {_integer_field("id", "BIGINT")}, {_string_field("type")}, {_integer_field("page_id", "BIGINT")},
               {_integer_field("page_number", "INTEGER")}, {_string_field("content")}
        FROM (
            SELECT * EXCLUDE (parsed, members) REPLACE (len(elements) AS elements, len(pages) AS pages),
                   unnest(members) AS member, unnest(range(len(members)))::INTEGER AS position
            FROM (
                SELECT *, unnest(['element', 'page']) AS kind, unnest([elements, pages]) AS members
                FROM {_with_elements_and_pages(source)}
            )
        )
    )
)"""


def gold(source: str) -> str:
    """Build SQL for the gold rows of a source with ``content_hash`` and ``parsed`` columns."""
    return f"(SELECT * FROM {_explode_items(source)} WHERE text IS NOT NULL AND NOT recovered)"


# Defines the CTE `in_force`: the latest parser reply for each content hash.
LATEST_REPLIES_CTE = """in_force AS (
    SELECT content_hash, body AS parsed FROM parser_replies
    QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY reply_id DESC) = 1
)"""


def select_gold_rows(files: str) -> str:
    """Build SQL for the gold rows of the images in ``files``. Requires LATEST_REPLIES_CTE earlier in the query."""
    images = f"SELECT content_hash, path, mime_type FROM {files} WHERE mime_type LIKE 'image/%'"
    return gold(f"(SELECT * FROM ({images}) JOIN in_force USING (content_hash))")


_DOCUMENTS = "(SELECT DISTINCT content_hash, path, parsed FROM parsed_files)"

TYPED_ITEMS_SQL = f"SELECT path, kind, position, id, type, page_id, page_number, content FROM {_explode_items(_DOCUMENTS)}"

LENIENT_GOLD_SQL = f"""
SELECT content_hash, path, id, type, page_id, page_number, search_id, text, recovered
FROM {_explode_items("parsed_files")}
WHERE text IS NOT NULL
"""

PAGE_TEXTS_SQL = f"""
WITH items AS {_explode_items(_DOCUMENTS)},
numbers AS (SELECT path, id AS page_id, min(page_number) AS page_number FROM items WHERE kind = 'page' GROUP BY ALL),
texts AS (
    SELECT path, page_id, count(*) AS element_count,
           string_agg(text, chr(10) ORDER BY id NULLS LAST, position) AS text
    FROM items
    WHERE kind = 'element' AND text IS NOT NULL AND page_id IS NOT NULL
    GROUP BY path, page_id
)
SELECT path, page_id, page_number, element_count, text FROM texts LEFT JOIN numbers USING (path, page_id)
"""

REJECTED_DOCUMENTS_SQL = f"""
WITH yields AS (SELECT path, count(text) AS texts FROM {_explode_items(_DOCUMENTS)} GROUP BY path)
SELECT * FROM (
    SELECT path, content_hash, CASE
        WHEN parsed IS NULL THEN 'no_output'
        WHEN NOT json_valid(parsed) THEN 'invalid_json'
        WHEN json_type({valid_json("parsed")}, '$.document') IS DISTINCT FROM 'OBJECT' THEN 'no_document'
        WHEN elements IS NULL THEN 'elements_missing'
        WHEN pages IS NULL THEN 'pages_missing'
        WHEN len(elements) + len(pages) = 0 THEN 'no_items'
        WHEN texts = 0 THEN 'all_blank'
    END AS reason, coalesce(texts, 0) AS lost_items
    FROM {_with_elements_and_pages(_DOCUMENTS)} LEFT JOIN yields USING (path)
)
WHERE reason IS NOT NULL
"""

JSON_PROFILE_SQL = rf"""
SELECT replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS json_path,
       CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT document.path) AS files
FROM {_DOCUMENTS} AS document, json_tree({valid_json("parsed")}) AS node
GROUP BY ALL
"""

SHARED_KEYS_SQL = f"""
SELECT search_id, count(*) AS row_count, count(DISTINCT path) AS paths, count(DISTINCT text) AS texts,
       min(path) AS kept_path, first(text ORDER BY path, text) AS kept_text
FROM {gold("parsed_files")}
GROUP BY search_id
HAVING count(*) > 1
"""

REPARSE_CHANGES_SQL = f"""
WITH texts AS (SELECT content_hash, reply_id, search_id, min(text) AS text
               FROM {gold("(SELECT content_hash, reply_id, body AS parsed FROM parser_replies)")} GROUP BY ALL),
earlier AS (SELECT * FROM texts QUALIFY reply_id = min(reply_id) OVER (PARTITION BY content_hash)),
later AS (SELECT * FROM texts QUALIFY reply_id = max(reply_id) OVER (PARTITION BY content_hash))
SELECT search_id, content_hash,
       CASE WHEN earlier.text IS NULL THEN 'insert' WHEN later.text IS NULL THEN 'delete' ELSE 'update' END AS op,
       earlier.text AS old_text, later.text AS new_text
FROM earlier FULL JOIN later USING (search_id, content_hash)
WHERE earlier.text IS DISTINCT FROM later.text
"""

LAYER_COUNTS_SQL = f"""
WITH {INGESTED_CTE}, {LATEST_REPLIES_CTE},
upper_layers AS (
    SELECT mime_type, count(*) AS bronze_files, count(*) FILTER (mime_type LIKE 'image/%') AS silver_files,
           count(*) FILTER (mime_type LIKE 'image/%' AND json_valid(parsed)) AS parsed_ok
    FROM ingested LEFT JOIN in_force USING (content_hash)
    GROUP BY mime_type
)
SELECT mime_type, bronze_files, silver_files, parsed_ok, count(DISTINCT path) AS files_with_text,
       count(path) AS gold_rows, count(DISTINCT search_id) AS index_rows
FROM upper_layers LEFT JOIN {select_gold_rows("ingested")} USING (mime_type)
GROUP BY ALL
"""
