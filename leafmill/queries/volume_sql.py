"""DuckDB SQL equivalents of the queries in :mod:`leafmill.queries.volume`."""

from leafmill.queries.text_sql import strip_dbfs_prefix, strip_whitespace

# Defines `versions` (each distinct write with its hash and MIME type) and `ingested` (the earliest version per path).
# Casting a blob to text escapes non-printable bytes as \xNN.
_WHITESPACE_PATTERN = r"( |\\x09|\\x0D|\\x0A)*"
_FILE_START_PATTERN = rf"(?i)^(\\xEF\\xBB\\xBF)?{_WHITESPACE_PATTERN}"
INGESTED_CTE = rf"""
versions AS (
    SELECT path, modification_time, length, content, sha256(content) AS content_hash,
           kind[1] AS mime_type, kind[2] AS extension
    FROM (
        SELECT DISTINCT *, hex(content) AS digits, content::VARCHAR AS shown, CASE
            WHEN digits = '' THEN ['inode/x-empty', NULL]
            WHEN digits LIKE '89504E470D0A1A0A%' THEN ['image/png', 'png']
            WHEN digits LIKE 'FFD8FF%' THEN ['image/jpeg', 'jpg']
            WHEN shown[1:6] IN ('GIF87a', 'GIF89a') THEN ['image/gif', 'gif']
            WHEN shown LIKE 'RIFF%' AND digits[17:24] = hex('WEBP') THEN ['image/webp', 'webp']
            WHEN shown LIKE 'BM%' AND digits[13:20] = '00000000' THEN ['image/bmp', 'bmp']
            WHEN digits[1:8] IN ('49492A00', '4D4D002A') THEN ['image/tiff', 'tiff']
            WHEN starts_with(shown, '%PDF-') THEN ['application/pdf', 'pdf']
            WHEN digits LIKE '504B0304%' THEN ['application/zip', 'zip']
            WHEN digits LIKE '1F8B%' THEN ['application/gzip', 'gz']
            WHEN regexp_matches(shown, '{_FILE_START_PATTERN}(<\?xml[^>]*>{_WHITESPACE_PATTERN})?<svg') THEN ['image/svg+xml', 'svg']
            WHEN regexp_matches(shown, '{_FILE_START_PATTERN}(<!doctype html|<html)') THEN ['text/html', 'html']
            WHEN regexp_matches(shown, '{_FILE_START_PATTERN}<\?xml') THEN ['text/xml', 'xml']
            WHEN regexp_matches(shown, '{_FILE_START_PATTERN}[{{\[]') THEN ['application/json', 'json']
            WHEN try(decode(content)) IS NOT NULL THEN ['text/plain', 'txt']
            ELSE ['application/octet-stream', NULL]
        END AS kind
        FROM volume_files
    )
),
ingested AS (SELECT * FROM versions QUALIFY modification_time = min(modification_time) OVER (PARTITION BY path))"""


def _select_listing_before(cutoff: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY path) AS versions FROM versions WHERE modification_time < '{cutoff}'
        QUALIFY modification_time = max(modification_time) OVER (PARTITION BY path)
    ) AS latest
    WHERE NOT EXISTS (
        SELECT 1 FROM file_removals AS removal
        WHERE {strip_dbfs_prefix("removal.path")} = {strip_dbfs_prefix("latest.path")}
          AND removed_at >= modification_time AND removed_at < '{cutoff}'
    )
)"""


# Defines `present`, the current version of each existing file. Must follow INGESTED_CTE.
CURRENT_FILES_CTE = f"present AS {_select_listing_before('infinity')}"

DETECTED_TYPES_SQL = f"WITH {INGESTED_CTE} SELECT path, modification_time, mime_type, extension FROM versions"

PLAIN_PATHS_SQL = f"SELECT path, removed_at, {strip_dbfs_prefix('path')} AS os_path FROM file_removals"

MIME_PARTS_SQL = f"""
WITH trimmed AS (SELECT *, nullif({strip_whitespace("mime_type")}, '') AS value FROM type_labels),
split AS (SELECT *, CASE WHEN value NOT LIKE '%/%/%' THEN value END AS mime_value FROM trimmed)
SELECT path, modification_time, mime_type, mime_value,
       lower(string_split(mime_value || '/', '/')[1]) AS main_type,
       lower(string_split(mime_value || '/', '/')[2]) AS sub_type,
       coalesce(starts_with(mime_type, 'image/'), false) AS passes_filter
FROM split
"""

CURRENT_FILES_SQL = f"""
WITH {INGESTED_CTE}, {CURRENT_FILES_CTE}
SELECT path, modification_time, length, content_hash, versions FROM present
"""

DISTINCT_CONTENTS_SQL = f"""
WITH {INGESTED_CTE}
SELECT content_hash, path, modification_time, count(*) OVER (PARTITION BY content_hash) AS copies,
       octet_length(content) * (copies - 1) AS wasted_bytes
FROM ingested
QUALIFY row_number() OVER (PARTITION BY content_hash ORDER BY modification_time, path) = 1
"""

LISTING_CHANGES_SQL = f"""
WITH {INGESTED_CTE}, earlier AS {_select_listing_before("2025-02-15 00:00:00+00")}, later AS {_select_listing_before("2025-03-15 00:00:00+00")}
SELECT path,
       CASE WHEN earlier.path IS NULL THEN 'insert' WHEN later.path IS NULL THEN 'delete' ELSE 'update' END AS op,
       earlier.content_hash AS old_hash, later.content_hash AS new_hash
FROM earlier FULL JOIN later USING (path)
WHERE earlier.content_hash IS DISTINCT FROM later.content_hash
"""

MOVED_FILES_SQL = f"""
WITH {INGESTED_CTE},
removed AS (
    SELECT versions.path AS old_path, removed_at, arg_max(content_hash, modification_time) AS content_hash
    FROM versions JOIN file_removals AS removal
      ON {strip_dbfs_prefix("removal.path")} = {strip_dbfs_prefix("versions.path")} AND modification_time <= removed_at
    GROUP BY ALL
),
candidates AS (
    SELECT old_path, removed_at, path AS new_path, content_hash,
           abs(epoch_us(modification_time) - epoch_us(removed_at)) AS gap
    FROM removed JOIN ingested USING (content_hash)
    WHERE length > 0 AND path <> old_path
)
SELECT old_path, removed_at, new_path, content_hash FROM candidates WHERE gap <= 60000000
QUALIFY row_number() OVER (PARTITION BY old_path, removed_at ORDER BY gap, new_path) = 1
"""

EXTENSION_AGREEMENT_SQL = rf"""
WITH {INGESTED_CTE}
SELECT lower(regexp_extract(path, '[^/]\.([^./]*)$', 1)) AS name_extension, mime_type,
       count(*) AS files, sum(length)::BIGINT AS total_bytes, min(path) AS example_path,
       any_value(extension) IS NOT DISTINCT FROM CASE
           WHEN name_extension = 'jpeg' THEN 'jpg' WHEN name_extension = 'tif' THEN 'tiff'
           WHEN name_extension = 'htm' THEN 'html' WHEN name_extension IN ('md', 'csv') THEN 'txt'
           WHEN name_extension IN ('docx', 'pptx') THEN 'zip' ELSE name_extension
       END AS agrees
FROM ingested
GROUP BY name_extension, mime_type
"""

FOLDER_TOTALS_SQL = f"""
WITH {INGESTED_CTE}
SELECT left(path, cut) AS folder, count(*) AS files, sum(length)::BIGINT AS total_bytes,
       count(*) FILTER (mime_type LIKE 'image/%') AS image_files,
       count(DISTINCT content_hash) AS distinct_contents, max(modification_time) AS newest
FROM (SELECT * EXCLUDE (content), unnest(range(1, len(path) + 1)) AS cut FROM ingested)
WHERE path[cut] = '/'
GROUP BY folder
"""

FILE_FAMILIES_SQL = f"""
WITH RECURSIVE {INGESTED_CTE},
spokes AS (SELECT path, min(path) OVER (PARTITION BY content_hash) AS hub FROM versions WHERE length > 0),
links AS (SELECT path AS here, hub AS there FROM spokes UNION SELECT hub, path FROM spokes),
reached(origin, path) AS (
    SELECT path, path FROM ingested
    UNION
    SELECT origin, there FROM reached JOIN links ON here = path WHERE origin < there
),
members AS (SELECT path, min(origin) AS family FROM reached GROUP BY path),
totals AS (
    SELECT family, count(DISTINCT path) AS family_size,
           first(path ORDER BY modification_time DESC, path) AS newest_path
    FROM members JOIN versions USING (path)
    GROUP BY family
)
SELECT path, family, family_size, newest_path FROM members JOIN totals USING (family)
"""
