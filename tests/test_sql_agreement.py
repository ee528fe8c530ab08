"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from leafmill.queries import (
    assistants,
    assistants_sql,
    documents,
    documents_sql,
    indexing,
    indexing_sql,
    parsing,
    parsing_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
    volume,
    volume_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    stages.ingest_files: stages_sql.BRONZE_SQL,
    stages.parse_files: stages_sql.SILVER_SQL,
    stages.build_index: stages_sql.GOLD_SQL,
    stages.files_to_index: stages_sql.INDEX_OF_FILES_SQL,
    stages.full_refresh: stages_sql.REFRESH_ACTIONS_SQL,
    volume.detect_file_type: volume_sql.DETECTED_TYPES_SQL,
    volume.normalize_paths: volume_sql.PLAIN_PATHS_SQL,
    volume.parse_mime: volume_sql.MIME_PARTS_SQL,
    volume.current_files: volume_sql.CURRENT_FILES_SQL,
    volume.dedup_content: volume_sql.DISTINCT_CONTENTS_SQL,
    volume.snapshot_diff: volume_sql.LISTING_CHANGES_SQL,
    volume.moved_files: volume_sql.MOVED_FILES_SQL,
    volume.extension_mismatch: volume_sql.EXTENSION_AGREEMENT_SQL,
    volume.folder_inventory: volume_sql.FOLDER_TOTALS_SQL,
    volume.file_families: volume_sql.FILE_FAMILIES_SQL,
    parsing.convert_content: parsing_sql.CONVERTED_CONTENT_SQL,
    parsing.parse_text: parsing_sql.PAGES_AND_LINES_SQL,
    parsing.parse_html: parsing_sql.HTML_BLOCKS_SQL,
    parsing.parse_backlog: parsing_sql.UNPARSED_CONTENTS_SQL,
    documents.typed_items: documents_sql.TYPED_ITEMS_SQL,
    documents.page_text: documents_sql.PAGE_TEXTS_SQL,
    documents.build_index_lenient: documents_sql.LENIENT_GOLD_SQL,
    documents.parsed_quarantine: documents_sql.REJECTED_DOCUMENTS_SQL,
    documents.parsed_schema_profile: documents_sql.JSON_PROFILE_SQL,
    documents.key_audit: documents_sql.SHARED_KEYS_SQL,
    documents.reparse_diff: documents_sql.REPARSE_CHANGES_SQL,
    documents.layer_reconciliation: documents_sql.LAYER_COUNTS_SQL,
    indexing.replay_change_feed: indexing_sql.PAST_GOLD_SQL,
    indexing.net_changes: indexing_sql.NET_CHANGES_SQL,
    indexing.conditional_sync: indexing_sql.COMMIT_EFFECTS_SQL,
    indexing.create_vector_index: indexing_sql.CREATED_INDEX_SQL,
    indexing.sync_vector_index: indexing_sql.SYNC_PLAN_SQL,
    indexing.purge_removed_files: indexing_sql.PURGE_PLAN_SQL,
    indexing.embed_text: indexing_sql.HASHED_EMBEDDINGS_SQL,
    indexing.embedding_worklist: indexing_sql.UNCOVERED_TEXTS_SQL,
    indexing.validate_embeddings: indexing_sql.EMBEDDING_FAULTS_SQL,
    assistants.resource_names: assistants_sql.RESOURCE_NAMES_SQL,
    assistants.refresh_due: assistants_sql.REFRESH_DUE_SQL,
    assistants.source_health: assistants_sql.SOURCE_HEALTH_SQL,
    assistants.set_up_assistants: assistants_sql.ASSISTANT_ACTIONS_SQL,
    streams.stream_arrival_counts: streams_sql.ARRIVAL_COUNTS_SQL,
    streams.stream_upload_bursts: streams_sql.UPLOAD_BURSTS_SQL,
    streams.stream_parse_latency: streams_sql.PARSE_LATENCY_SQL,
    streams.stream_assistant_state: streams_sql.ASSISTANT_STATUS_SQL,
    streams.stream_search: streams_sql.BEST_PASSAGES_SQL,
    streams.stream_sync_index: streams_sql.STREAMED_INDEX_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
