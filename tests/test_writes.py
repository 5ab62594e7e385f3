"""Test the persisted output of write requests in single, repeated and concurrent runs."""

from contextlib import nullcontext

import pytest

from tests.checks import assert_valid_appended_commits, count_saved_rows
from tests.one_by_one import SerialStore, read_distinct_requests
from tests.rows import REPO, make_request
from tests.tables import (
    StoreBuilder,
    assert_matches_sql,
    assert_same_rows,
    sha,
    query_rows,
    write_rows,
    write_tables,
)
from tideline import cli
from tideline.plans import reads, reads_sql, writes, writes_sql
from tideline.sources.output import OutputFolder, WriteConflict
from tideline.store.workspace import Workspace


def live_files(spark, tables: str, out: str):
    return reads.snapshot(spark, tables, out).select(
        "repo", "branch", "path", "blob_sha"
    )


@pytest.mark.parametrize(
    "job",
    [
        writes.commit_files,
        writes.create_files,
        writes.update_files,
        writes.delete_files,
        writes.apply_writes_in_order,
    ],
    ids=lambda job: job.__name__,
)
def test_accepted_requests_are_saved_and_rerun_is_idempotent(spark, tables, out, job):
    first_report = job(spark, tables, out).collect()
    row_counts = count_saved_rows(spark, tables, out)
    assert_same_rows(job(spark, tables, out), first_report)
    assert count_saved_rows(spark, tables, out) == row_counts
    assert_valid_appended_commits(spark, tables, out)

    accepted_ids = {row.request_id for row in first_report if row.status == "ok"}
    accepted = [
        request
        for request in read_distinct_requests(tables, "write")
        if request["request_id"] in accepted_ids
    ]
    serial_store = SerialStore(tables)
    serial_store.replay(accepted)
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())
    assert_same_rows(
        Workspace(spark, tables, out)
        .saved("commits")
        .select("message", "author_name", "author_date"),
        [
            (request["message"] or "", request["author_name"], request["requested_at"])
            for request in accepted
        ],
    )


def test_mixed_requests_match_serial_execution(spark, tables, out, low_limits):
    requests = read_distinct_requests(tables, "write")
    serial_store = SerialStore(tables)
    content_by_id = {request["request_id"]: request["content"] for request in requests}
    expected = [
        (
            request_id,
            kind,
            status,
            seq,
            (
                sha(content_by_id[request_id])
                if status == "ok" and kind in ("create", "update")
                else None
            ),
        )
        for _, request_id, kind, status, seq, _ in serial_store.replay(requests)
    ]
    assert_same_rows(writes.apply_writes_in_order(spark, tables, out), expected)
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())
    assert_valid_appended_commits(spark, tables, out)


def test_branch_update_from_stale_head_raises_write_conflict(spark, tables, out):
    stale_workspace = Workspace(spark, tables, out)
    other_workspace = Workspace(spark, tables, out)
    requests_df = stale_workspace["write_requests"].where("kind = 'commit'")
    delayed_id = min(
        row[0]
        for row in query_rows(tables, writes_sql.COMMIT_FILES)
        if row[3] is not None
    )
    delayed_df = requests_df.where(f"request_id = {delayed_id}")
    other_df = requests_df.where(f"request_id != {delayed_id}")

    *uploads, head_update = writes.in_order_steps(stale_workspace, delayed_df)
    stale_workspace.output.publish(*uploads)
    assert_matches_sql(reads.snapshot(spark, tables, out), tables, reads_sql.SNAPSHOT)

    writes.commit_requests(other_workspace, other_df)
    with pytest.raises(WriteConflict):
        stale_workspace.output.publish(head_update)
    writes.commit_requests(stale_workspace.reopen(), delayed_df)
    assert_valid_appended_commits(spark, tables, out)


def test_concurrent_writers_commit_each_request_once(spark, tables, out):
    report_df = writes.concurrent_commits(spark, tables, out, writers=3)
    expected = [
        (request_id, status, commit_id, int(status == "ok"), status == "ok" or None)
        for request_id, status, *_, commit_id in query_rows(
            tables, writes_sql.COMMIT_FILES
        )
    ]
    assert_same_rows(report_df.drop("writer"), expected)
    assert_valid_appended_commits(spark, tables, out)


def test_blobs_are_stored_once(spark, tables, out):
    new_blobs_df = (
        writes.build_blobs(spark, tables, out)
        .where("NOT already_stored")
        .select("blob_sha", "size")
    )
    assert writes.build_blobs(spark, tables, out).where("NOT already_stored").isEmpty()
    assert_same_rows(
        Workspace(spark, tables, out).saved("blobs").drop("content"), new_blobs_df
    )


def test_deleting_missing_path_is_counted_but_saves_no_change(spark, tmp_path, out):
    builder = StoreBuilder()
    builder.commit(REPO, "main", {"stored": "1"})
    deletions = [
        {"path": path, "operation": "delete"} for path in ("stored", "new", "never")
    ]
    changesets = [[{"path": "new", "content": "2"}], deletions, deletions]
    requests = [
        make_request(index, "commit", "main", files=files)
        for index, files in enumerate(changesets)
    ]
    tables = write_tables(tmp_path, **builder.tables(), write_requests=requests)

    report_df = writes.commit_files(spark, tables, out)
    assert_same_rows(
        report_df.select("seq", "upserts", "deletes"), [(2, 1, 0), (3, 0, 3), (4, 0, 3)]
    )
    saved_changes_df = (
        Workspace(spark, tables, out).saved("file_changes").join(report_df, "commit_id")
    )
    assert_same_rows(
        saved_changes_df.select("seq", "path"), [(2, "new"), (3, "new"), (3, "stored")]
    )


@pytest.mark.parametrize("operation", [None, "delete"])
def test_file_changes_table_is_scanned_only_for_deletions(spark, tmp_path, operation):
    builder = StoreBuilder()
    builder.commit(REPO, "main", {"a": "1"})
    files = [{"path": "a", "content": "2", "operation": operation}]
    tables = write_tables(
        tmp_path,
        **builder.tables(),
        write_requests=[make_request(1, "commit", "main", files=files)],
    )
    # Deliberately corrupt the file so that any scan of the table fails.
    (tmp_path / "file_changes.parquet").write_text("not Parquet")
    with (
        pytest.raises(Exception, match="FAILED_READ_FILE")
        if operation
        else nullcontext()
    ):
        assert writes.commit_files(spark, tables).first().seq == 2


def test_single_file_write_is_retried_on_new_head_after_concurrent_commit(
    spark, tmp_path, out, monkeypatch
):
    builder = StoreBuilder()
    original_publish = OutputFolder.publish
    builder.commit(REPO, "main", {})
    requests = [
        make_request(index, "create", "main", path=path, content="1")
        for index, path in enumerate("ab")
    ]
    requests.append(
        make_request(2, "commit", "main", files=[{"path": "a", "content": "2"}])
    )
    tables = write_tables(tmp_path, **builder.tables(), write_requests=requests)

    def publish_after_concurrent_commit(output, *batches):
        monkeypatch.setattr(OutputFolder, "publish", original_publish)
        writes.commit_files(spark, tables, out)
        original_publish(output, *batches)

    monkeypatch.setattr(OutputFolder, "publish", publish_after_concurrent_commit)
    report_df = writes.create_files(spark, tables, out)
    assert_same_rows(
        report_df.select("request_id", "status", "seq"),
        [(0, "already_exists", None), (1, "ok", 3)],
    )


def test_edits_use_previously_read_hash_as_precondition(spark, tmp_path, out):
    builder = StoreBuilder()
    builder.commit(REPO, "main", {"a": "1", "b": "2"})
    requests = [
        make_request(1, "update", "main", path="a", content="3", sha="ignored"),
        make_request(2, "update", "main", path="a", content="4"),
        make_request(3, "delete", "main", path="b"),
        make_request(4, "update", "main", path="b", content="5"),
        make_request(5, "update", "main", path="a"),
        make_request(6, "delete", None, path="a"),
    ]
    tables = write_tables(tmp_path, **builder.tables(), write_requests=requests * 2)
    for _ in range(2):
        assert_same_rows(
            writes.edit_files(spark, tables, out),
            [
                (1, "update", sha("1"), "ok", True, sha("3"), "3"),
                (2, "update", sha("1"), "conflict", True, sha("3"), "3"),
                (3, "delete", sha("2"), "ok", False, None, None),
                (4, "update", sha("2"), "not_found", False, None, None),
                (5, "update", sha("1"), "invalid", True, sha("3"), "3"),
                (6, "delete", None, "not_found", False, None, None),
            ],
        )
        assert count_saved_rows(spark, tables, out)["commits"] == 2


def test_cli_read_update_read_round_trip(spark, tmp_path, out):
    builder = StoreBuilder()
    builder.commit(REPO, "main", {"a": "old"})
    tables = write_tables(tmp_path, **builder.tables())

    def run_job(job: str, table: str, row: dict):
        write_rows(
            path := tmp_path / f"request{row['request_id']}.parquet", table, [row]
        )
        assert (
            cli.main(
                [job, "--input", tables, "--output", out, "--requests-path", str(path)]
            )
            == 0
        )
        return OutputFolder(spark, out).read(f"{job}_report").first()

    read_result = run_job(
        "read_files", "read_requests", make_request(1, "file", ref="main", path="a")
    )
    run_job(
        "update_files",
        "write_requests",
        make_request(
            2, "update", "main", path="a", content="new", sha=read_result.blob_sha
        ),
    )
    assert (
        run_job(
            "read_files", "read_requests", make_request(3, "file", ref="main", path="a")
        ).content
        == "new"
    )
