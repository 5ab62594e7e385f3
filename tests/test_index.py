"""Tests for the persisted index: incremental updates match a full build, and indexed reads match history scans."""

from pathlib import Path

import pytest

from tests.costs import measured
from tests.rows import REPO, make_request
from tests.stores import write_flattened_store, build_multi_repo_store
from tests.tables import (
    StoreBuilder,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)
from tideline.functions.digests import pack_hex_columns, unpack_hex_columns
from tideline.plans import branches, branches_sql, maintenance, reads, reads_sql, writes
from tideline.sources.output import OutputFolder
from tideline.store import index, layout
from tideline.store.index import StoreIndex
from tideline.store.workspace import Workspace

READ_QUERIES = {
    reads.read_files: reads_sql.READ_FILES,
    reads.list_dir: reads_sql.LIST_DIR,
    reads.last_commit: reads_sql.LAST_COMMIT,
}


def test_incrementally_built_index_matches_history(spark, tables, out, small_buckets):
    workspace = Workspace(spark, tables, out)
    for last_seq in (4, 30):
        StoreIndex(workspace).extend(workspace["commits"].where(f"seq <= {last_seq}"))
    assert_matches_sql(
        StoreIndex(workspace).update().whole(), tables, reads_sql.STORE_INDEX
    )

    version = workspace.output.version
    StoreIndex(workspace).extend(workspace["commits"])
    for job, sql in READ_QUERIES.items():
        assert_matches_sql(job(spark, tables, out), tables, sql)
    assert OutputFolder(spark, out).version == version


@pytest.mark.parametrize("has_busy_paths", [False, True])
def test_deduplicates_index_rows_written_twice_or_closed_later(
    spark, tmp_path, out, request, has_busy_paths
):
    if has_busy_paths:
        request.getfixturevalue("low_limits")
    store = StoreBuilder()
    for step in range(9):
        files = {
            "top": str(step),
            f"d/{step}": "x",
            "d/e/f": None if step % 3 == 2 else str(step),
        }
        store.commit(
            REPO,
            "main",
            (
                files
                if step < 8
                else dict.fromkeys(["d/e/f", *(f"d/{i}" for i in range(8))])
            ),
        )
    tables = write_tables(tmp_path, **store.tables())
    workspace = Workspace(spark, tables, out)
    StoreIndex(workspace).extend(workspace["commits"].where("seq <= 2"))
    for writer in (workspace, workspace.reopen()):
        StoreIndex(writer).extend(workspace["commits"].where("seq <= 5"))
    assert_matches_sql(
        reads.index_store(spark, tables, out), tables, reads_sql.STORE_INDEX
    )


def test_index_build_limits_shuffle_and_read_shuffles_only_hashes(spark, tmp_path, out):
    tables = write_tables(tmp_path, **build_multi_repo_store(200))
    change_count = 200 * 20
    with measured(spark) as build_metrics:
        reads.index_store(spark, tables, out)
    with measured(spark) as read_metrics:
        assert_matches_sql(
            StoreIndex(Workspace(spark, tables, out)).whole(),
            tables,
            reads_sql.STORE_INDEX,
        )
    assert build_metrics.bytes_shuffled < 700 * change_count
    assert read_metrics.bytes_shuffled < 20 * change_count


def test_hex_packing_halves_digest_size_and_preserves_other_ids(spark):
    ids = [
        "0a" * 20,
        "0A" * 20,
        "abc",
        "00",
        "",
        " ",
        "\0",
        "\1ab",
        "ab\n",
        "é😀",
        "６１",
        None,
    ]
    packed_df = pack_hex_columns(
        spark.createDataFrame([(value,) for value in ids], "id string"), ["id"]
    )
    assert len(packed_df.first().id) == 21 and packed_df.distinct().count() == len(ids)
    assert [row.id for row in unpack_hex_columns(packed_df, ["id"]).collect()] == ids


def test_index_stays_consistent_after_replaying_contribution_workflows(
    spark, tables, out, tmp_path, monkeypatch
):
    StoreIndex(Workspace(spark, tables, out)).update()
    branches.replay_requests(spark, tables, out)
    indexed_results = [job(spark, tables, out).collect() for job in READ_QUERIES]

    flattened_dir = write_flattened_store(
        Workspace(spark, tables, out), tmp_path / "plain"
    )
    assert_matches_sql(
        reads.index_store(spark, tables, out), flattened_dir, reads_sql.STORE_INDEX
    )
    assert_matches_sql(
        reads.snapshot(spark, tables, out), flattened_dir, reads_sql.SNAPSHOT
    )
    assert_matches_sql(
        branches.propose_changes(spark, tables, out),
        flattened_dir,
        branches_sql.PROPOSE_CHANGES,
    )
    monkeypatch.setattr(index, "has_index", lambda workspace: False)
    for job, rows in zip(READ_QUERIES, indexed_results):
        assert_same_rows(rows, job(spark, tables, out))


def test_index_tracks_directory_emptied_and_repopulated_on_linked_branch(
    spark, tmp_path, out
):
    store = StoreBuilder()
    store.commit(REPO, "main", {"d/a": "1", "d/b": "2"})
    edits = [("main", {"path": "d/c", "content": "3"})]
    edits += [("draft", {"path": f"d/{name}", "operation": "delete"}) for name in "abc"]
    edits += [("draft", {"path": "d/e", "content": ""})]
    requests = [
        make_request(i, "commit", branch, files=[edit])
        for i, (branch, edit) in enumerate(edits)
    ]
    create_request = make_request(1, "create", "draft", base_branch="main")
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=[create_request],
        write_requests=requests,
    )
    StoreIndex(Workspace(spark, tables, out)).update()
    branches.create_branches(spark, tables, out)
    writes.commit_files(spark, tables, out)
    maintenance.collect_garbage(spark, tables, out)
    assert not index.has_index(Workspace(spark, tables, out))

    intervals_df = (
        reads.index_store(spark, tables, out)
        .where("type = 'dir'")
        .select("branch", "from_seq", "to_seq")
    )
    assert_same_rows(
        intervals_df, [("main", 1, None), ("draft", 1, 3), ("draft", 5, None)]
    )


def test_lookup_reads_one_bucket_without_scanning_file_changes(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(layout, "BUCKET_BYTES", 2**17)
    lookups = [("dir", "set1"), ("dir", None), ("last_commit", "set1/3.csv")]
    requests = [
        make_request(i, kind, repo="town/7", path=path)
        for i, (kind, path) in enumerate(lookups)
    ]
    tables = write_tables(
        tmp_path, **build_multi_repo_store(1000), read_requests=requests
    )
    workspace = StoreIndex(Workspace(spark, tables, out)).update().work
    # Deliberately corrupt the table so that any scan of it fails.
    Path(tables, "file_changes.parquet").write_text("not Parquet")

    with measured(spark) as metrics:
        listing_df = reads.list_dir(spark, tables, out).select("path")
        assert_same_rows(
            listing_df, [("set1",), *((f"set1/{seq}.csv",) for seq in range(1, 21))]
        )
        assert reads.last_commit(spark, tables, out).first().status == "ok"
    assert metrics.rows_shuffled < 400
    directory_df = workspace.about(
        spark.sql("SELECT 'town/7' AS repo, 'set1' AS parent_path")
    )["store_index"]
    assert (
        len(directory_df.inputFiles()) <= 3 < 16 <= workspace.count_files("store_index")
    )


@pytest.mark.parametrize(
    ("job", "kind", "scans"),
    [
        (reads.resolve_refs, "file", ["commits"]),
        (reads.list_dir, "dir", ["commits", "file_changes"]),
        (reads.last_commit, "last_commit", ["commits", "file_changes", "commits"]),
    ],
)
def test_unindexed_lookups_share_one_history_scan(spark, tmp_path, job, kind, scans):
    store = build_multi_repo_store(100, 100)
    read_request = make_request(1, kind, repo="town/7", path="set1/3.csv")
    tables = write_tables(tmp_path, **store, read_requests=[read_request])
    with measured(spark) as metrics:
        (result,) = job(spark, tables).collect()
    assert "not_found" not in result
    assert metrics.rows_read < 1.2 * sum(len(store[table]) for table in scans)
