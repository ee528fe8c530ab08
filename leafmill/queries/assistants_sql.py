"""DuckDB SQL reference implementations of :mod:`leafmill.queries.assistants`."""

from leafmill.queries.documents_sql import valid_json


def _snake_case(expr: str) -> str:
    camel_split = rf"regexp_replace({expr}, '([a-z0-9])([A-Z])', '\1 \2', 'g')"
    acronym_split = (
        rf"regexp_replace({camel_split}, '([A-Z])([A-Z][a-z])', '\1 \2', 'g')"
    )
    return f"lower(array_to_string(regexp_extract_all({acronym_split}, '[A-Za-z0-9]+'), '_'))"


def _sync_action(interval_ms: str) -> str:
    return f"""CASE WHEN last_update_ms IS NULL THEN 'unknown'
                    WHEN last_update_ms < epoch_us(fetched_at) // 1000 - {interval_ms} THEN 'sync' ELSE 'skip' END"""


# Defines the CTEs `polls` (deduplicated), `sources` (one row per poll and source) and `judged` (file status per poll).
EVALUATED_POLLS_CTE = f"""
polls AS (SELECT DISTINCT * FROM assistant_polls),
sources AS (
    SELECT poll_id, tile_id, fetched_at,
           CASE WHEN len(json_keys(source, '$.files_source')) > 0 THEN 'files'
                WHEN len(json_keys(source, '$.index_source')) > 0 THEN 'index' END AS kind,
           json_extract(source, '$.' || kind || '_source.name') AS name,
           json_extract_string(source, '$.state') IS NOT DISTINCT FROM 'KNOWLEDGE_SOURCE_STATE_UPDATED' AS is_updated,
           CASE WHEN json_type(source, '$.last_successful_update_timestamp_ms') IN ('BIGINT', 'UBIGINT')
                THEN nullif(json_extract(source, '$.last_successful_update_timestamp_ms')::BIGINT, 0) END AS update_ms
    FROM (
        SELECT *, unnest(json_extract({valid_json("body")}, '$.knowledge_assistant.knowledge_sources[*]')) AS source
        FROM polls
    )
),
judged AS (
    SELECT poll_id, polls.tile_id, polls.fetched_at, count(kind)::INTEGER AS files_sources,
           CASE WHEN bool_and(is_updated AND update_ms IS NOT NULL) THEN max(update_ms) END AS last_update_ms
    FROM polls LEFT JOIN (FROM sources WHERE kind = 'files') USING (poll_id)
    GROUP BY ALL
)"""

DEFAULT_ACTION = _sync_action("84600000")

RESOURCE_NAMES_SQL = f"""
WITH settings AS (
    SELECT deployment_id, catalog_name AS c, coalesce(nullif(volume_name, ''), 'files') AS v,
           coalesce(nullif(schema_name, ''), CASE WHEN target_name = 'prod' THEN bundle_name
                    ELSE bundle_name || '_' || coalesce(nullif(target_name, ''), 'dev') END) AS s,
           coalesce(nullif(sync_interval_ms, ''), '84600000') AS period
    FROM deployments
),
names AS (
    SELECT deployment_id, try_cast(period AS BIGINT) AS interval_ms,
           '/Volumes/' || c || '/' || s || '/' || v AS volume_path,
           c || '.' || s || '.file_index_search_index' AS index_name,
           {_snake_case("c || '.' || s || '.file_index'")} || '_search' AS endpoint_name,
           {_snake_case("c || '_' || s || '_knowledge_assistant'")} AS assistant_name
    FROM settings
    WHERE c <> '' AND regexp_full_match(period, '[0-9]{{1,18}}')
)
SELECT deployment_id, index_name IS NOT NULL AS valid,
       interval_ms, volume_path, index_name, endpoint_name, assistant_name
FROM deployments LEFT JOIN names USING (deployment_id)
"""

REFRESH_DUE_SQL = f"""
WITH {EVALUATED_POLLS_CTE}
SELECT poll_id, tile_id, files_sources, last_update_ms, {DEFAULT_ACTION} AS action FROM judged
"""

SOURCE_HEALTH_SQL = f"""
WITH {EVALUATED_POLLS_CTE}
SELECT tile_id, kind,
       CASE WHEN json_type(name) = 'VARCHAR' THEN json_extract_string(name, '$') ELSE '' END AS source_name,
       count(*) AS sightings, count(*) FILTER (is_updated) AS updated, max(update_ms) AS last_update_ms,
       max(epoch_us(fetched_at) // 1000 - update_ms) AS max_age_ms
FROM sources
WHERE kind IS NOT NULL
GROUP BY ALL
"""

ASSISTANT_ACTIONS_SQL = f"""
WITH {EVALUATED_POLLS_CTE},
matched AS (
    SELECT deployment_id, valid, interval_ms, assistant_name, count(tile_id) AS tiles,
           CASE WHEN count(tile_id) = 1 THEN min(tile_id) END AS tile_id
    FROM ({RESOURCE_NAMES_SQL}) LEFT JOIN assistant_tiles ON contains(tile_name, assistant_name)
    GROUP BY ALL
),
latest AS (FROM judged QUALIFY row_number() OVER (PARTITION BY tile_id ORDER BY fetched_at DESC, poll_id DESC) = 1)
SELECT deployment_id, assistant_name, tile_id, last_update_ms,
       CASE WHEN NOT valid THEN 'invalid' WHEN tiles = 0 THEN 'create' WHEN tiles > 1 THEN 'ambiguous'
            ELSE {_sync_action("interval_ms")} END AS action
FROM matched LEFT JOIN latest USING (tile_id)
"""
