"""Test each job's report against an equivalent SQL query."""

import math

import pytest

from tests.tables import assert_matches_sql, query_rows
from tideline.plans import (
    branches,
    branches_sql,
    catalogs,
    catalogs_sql,
    contents,
    contents_sql,
    history,
    history_sql,
    maintenance,
    maintenance_sql,
    reads,
    reads_sql,
    releases,
    releases_sql,
    sync,
    sync_sql,
    writes,
    writes_sql,
)
from tideline.streaming import portals, portals_sql, store, store_sql

REPORTS = [
    (sync.sync_datasets, sync_sql.SYNC_DATASETS),
    (sync.sync_backfill, sync_sql.SYNC_BACKFILL),
    (sync.sync_resume, sync_sql.SYNC_RESUME),
    (sync.new_releases, sync_sql.NEW_RELEASES),
    (sync.render_pointer, sync_sql.RENDER_POINTER),
    (sync.validate_configs, sync_sql.VALIDATE_CONFIGS),
    (catalogs.catalog_scan, catalogs_sql.CATALOG_SCAN),
    (catalogs.select_source, catalogs_sql.SELECT_SOURCE),
    (catalogs.explode_resources, catalogs_sql.EXPLODE_RESOURCES),
    (catalogs.csv_resources, catalogs_sql.CSV_RESOURCES),
    (catalogs.validate_dates, catalogs_sql.VALIDATE_DATES),
    (catalogs.resource_changes, catalogs_sql.RESOURCE_CHANGES),
    (catalogs.merge_resources, catalogs_sql.MERGE_RESOURCES),
    (catalogs.catalog_field_profile, catalogs_sql.CATALOG_FIELD_PROFILE),
    (catalogs.fetch_payloads, catalogs_sql.FETCH_PAYLOADS),
    (catalogs.verify_downloads, catalogs_sql.VERIFY_DOWNLOADS),
    (catalogs.source_outages, catalogs_sql.SOURCE_OUTAGES),
    (catalogs.source_health, catalogs_sql.SOURCE_HEALTH),
    (catalogs.release_cadence, catalogs_sql.RELEASE_CADENCE),
    (releases.target_paths, releases_sql.TARGET_PATHS),
    (releases.sync_lag, releases_sql.SYNC_LAG),
    (releases.read_latest_releases, releases_sql.READ_LATEST_RELEASES),
    (releases.release_history, releases_sql.RELEASE_HISTORY),
    (releases.release_line_diff, releases_sql.RELEASE_LINE_DIFF),
    (releases.repair_pointers, releases_sql.REPAIR_POINTERS),
    (releases.silent_revisions, releases_sql.SILENT_REVISIONS),
    (releases.mirror_groups, releases_sql.MIRROR_GROUPS),
    (reads.list_branches, reads_sql.LIST_BRANCHES),
    (reads.branch_ref, reads_sql.BRANCH_REF),
    (reads.resolve_refs, reads_sql.RESOLVE_REFS),
    (reads.read_files, reads_sql.READ_FILES),
    (reads.list_dir, reads_sql.LIST_DIR),
    (reads.last_commit, reads_sql.LAST_COMMIT),
    (reads.index_store, reads_sql.STORE_INDEX),
    (reads.snapshot, reads_sql.SNAPSHOT),
    (reads.export_tag_snapshots, reads_sql.EXPORT_TAG_SNAPSHOTS),
    (contents.encode_contents, contents_sql.ENCODE_CONTENTS),
    (writes.commit_files, writes_sql.COMMIT_FILES),
    (writes.create_files, writes_sql.CREATE_FILES),
    (writes.update_files, writes_sql.UPDATE_FILES),
    (writes.delete_files, writes_sql.DELETE_FILES),
    (writes.write_commits, writes_sql.WRITE_COMMITS),
    (writes.build_blobs, writes_sql.BUILD_BLOBS),
    (writes.apply_changes, writes_sql.APPLY_CHANGES),
    (branches.create_branches, branches_sql.CREATE_BRANCHES),
    (branches.delete_branches, branches_sql.DELETE_BRANCHES),
    (branches.restore_branches, branches_sql.RESTORE_BRANCHES),
    (branches.propose_changes, branches_sql.PROPOSE_CHANGES),
    (branches.proposal_diff, branches_sql.PROPOSAL_DIFF),
    (branches.competing_proposals, branches_sql.COMPETING_PROPOSALS),
    (branches.branch_divergence, branches_sql.BRANCH_DIVERGENCE),
    (history.file_history, history_sql.FILE_HISTORY),
    (history.follow_renames, history_sql.FOLLOW_RENAMES),
    (history.tag_diff, history_sql.TAG_DIFF),
    (history.directory_summary, history_sql.DIRECTORY_SUMMARY),
    (history.repo_growth, history_sql.REPO_GROWTH),
    (history.walk_ancestry, history_sql.WALK_ANCESTRY),
    (maintenance.check_store, maintenance_sql.CHECK_STORE),
    (maintenance.collect_garbage, maintenance_sql.COLLECT_GARBAGE),
    (maintenance.repack_store, maintenance_sql.REPO_INVENTORY),
    (maintenance.compact_history, maintenance_sql.COMPACT_HISTORY),
    (maintenance.storage_usage, maintenance_sql.STORAGE_USAGE),
    (maintenance.approx_hot_reads, maintenance_sql.HOT_READS),
    (store.stream_commit_files, store_sql.COMMITTED_REQUESTS),
    (store.stream_branch_files, store_sql.BRANCH_FILES),
    (portals.stream_host_failures, portals_sql.HOST_FAILURES),
    (portals.stream_failing_sources, portals_sql.FAILING_SOURCES),
    (portals.stream_match_downloads, portals_sql.MATCHED_DOWNLOADS),
]


@pytest.mark.parametrize(
    ("job", "sql"), REPORTS, ids=[job.__name__ for job, _ in REPORTS]
)
def test_report_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize(
    "job",
    [
        reads.list_branches,
        reads.read_files,
        reads.list_dir,
        sync.render_pointer,
        branches.proposal_diff,
    ],
    ids=lambda job: job.__name__,
)
def test_salted_and_sliced_plans_match_sql(spark, tables, low_limits, adaptive, job):
    assert_matches_sql(job(spark, tables), tables, dict(REPORTS)[job])


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    exact = {
        row[:2]: row[2:]
        for row in query_rows(tables, maintenance_sql.EXACT_REPO_ACTIVITY)
    }
    estimates = {
        row[:2]: row[2:]
        for row in maintenance.approx_repo_activity(spark, tables).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_size_quantiles_are_within_rank_tolerance(spark, tables):
    sizes_by_extension = dict(query_rows(tables, maintenance_sql.SORTED_SIZES))
    rows = maintenance.approx_size_quantiles(spark, tables).collect()
    assert sorted(row.extension for row in rows) == sorted(sizes_by_extension)
    for row in rows:
        sizes = sizes_by_extension[row.extension]
        assert (row.versions, row.max_size) == (len(sizes), sizes[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower = math.floor((quantile - 0.002) * len(sizes))
            upper = math.ceil((quantile + 0.002) * len(sizes)) + 1
            assert value in sizes[max(lower - 1, 0) : upper]
