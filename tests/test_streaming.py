"""Test streaming jobs with out-of-order rows, duplicate deliveries and mid-stream crashes."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.checks import assert_valid_appended_commits
from tests.one_by_one import decode_response
from tests.rows import make_poll
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    query_rows,
    write_rows,
    write_tables,
)
from tideline.plans import catalogs_sql, contents, sync_sql
from tideline.sources.output import OutputFolder
from tideline.streaming import portals, portals_sql, store, store_sql
from tideline.streaming.inbox import Inbox


@pytest.fixture
def crash(spark, tables, out, monkeypatch):
    """Return a runner that crashes a job after its first batch is saved but before Spark checkpoints it as complete."""
    original_publish = OutputFolder.publish

    def publish_and_crash(output, *batches):
        original_publish(output, *batches)
        raise OSError("simulated crash")

    def run(job, inbox: Inbox | None) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(OutputFolder, "publish", publish_and_crash)
            job(spark, tables, out, inbox)

    return run


@pytest.fixture
def deliver(spark, tables, out, tmp_path, crash):
    """Return a runner that feeds a job two overlapping deliveries, with a crash or a clean stop after the first."""
    inbox = Inbox(str(tmp_path / "inbox"))

    def write_delivery(table_names: tuple[str, ...], delivery_index: int) -> None:
        for table_name in table_names:
            rows = read_rows(tables, table_name)
            Random(7).shuffle(rows)
            delivery_rows = (
                rows[: len(rows) // 2]
                if delivery_index == 0
                else rows[len(rows) // 3 :]
            )
            write_rows(
                Path(inbox.path, table_name, f"{delivery_index}.parquet"),
                table_name,
                delivery_rows,
            )

    def run(job, *table_names: str, clean_stop: bool = False) -> DataFrame:
        write_delivery(table_names, 0)
        if not clean_stop:
            crash(job, inbox)
        else:
            job(spark, tables, out, inbox)
        write_delivery(table_names, 1)
        return job(spark, tables, out, inbox)

    return run


def test_sync_commits_each_release_once(spark, tables, out, deliver):
    files = deliver(store.sync_stream, "catalog_polls").collect()
    backfill_sql = (
        f"SELECT * FROM ({sync_sql.SYNC_BACKFILL}) JOIN datasets USING (dataset_id)"
    )
    expected = query_rows(
        tables,
        f"SELECT repo, branch, path, 1, true FROM ({backfill_sql}) WHERE status = 'committed'",
    )
    assert_same_rows([row[:5] for row in files], expected)
    target_payloads = set(
        query_rows(
            tables, f"SELECT repo, branch, path, payload_sha FROM ({sync_sql.TARGETS})"
        )
    )
    assert all((*row[:3], row.blob_sha) in target_payloads for row in files)
    assert_valid_appended_commits(spark, tables, out)

    failed_polls_df = OutputFolder(spark, out).read("failed_polls")
    assert max(Counter(row.poll_id for row in failed_polls_df.collect()).values()) == 1
    is_deterministic_failure = (
        "status NOT IN ('committed', 'up_to_date', 'download_error')"
    )
    assert_matches_sql(
        failed_polls_df.where(is_deterministic_failure).select("poll_id", "status"),
        tables,
        f"SELECT poll_id, status FROM ({backfill_sql}) WHERE {is_deterministic_failure}",
    )


def test_each_request_is_committed_once(spark, tables, out, deliver):
    report_df = deliver(store.stream_commit_files, "write_requests")
    assert_matches_sql(
        report_df.drop("seq"),
        tables,
        f"SELECT * EXCLUDE (seq) FROM ({store_sql.COMMITTED_REQUESTS})",
    )
    assert_valid_appended_commits(spark, tables, out)


def test_late_commits_do_not_overwrite_newer_files(tables, deliver):
    assert_matches_sql(
        deliver(store.stream_branch_files, "commits"), tables, store_sql.BRANCH_FILES
    )


def test_file_mirror_uses_latest_response_per_file(spark, tables, out, deliver):
    latest_by_file, errors = {}, set()
    for row in sorted(
        read_rows(tables, "content_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    ):
        status, *file_fields = decode_response(row)
        if status == "error":
            errors.add((row["response_id"], row["body"]))
        else:
            latest_by_file[row["repo"], row["ref"], row["path"]] = (
                status == "exists"
                and (
                    row["response_id"],
                    row["fetched_at"],
                    *file_fields,
                )
            )
    assert_same_rows(
        deliver(store.stream_file_mirror, "content_responses"),
        [key + row for key, row in latest_by_file.items() if row],
    )
    contents.decode_contents(spark, write_tables(Path(out).parent / "no_answers"), out)
    assert_same_rows(
        OutputFolder(spark, out).read("failed_answers").select("response_id", "body"),
        errors,
    )


def test_each_release_is_announced_once(tables, deliver):
    notifications = deliver(
        portals.stream_release_feed, "catalog_polls", clean_stop=True
    ).collect()
    columns = "dataset_id, published_date, poll_id, download_url"
    candidates = set(
        query_rows(
            tables,
            f"SELECT {columns} FROM ({catalogs_sql.SELECT_SOURCE}) WHERE status = 'ok'",
        )
    )
    assert set(notifications) <= candidates
    assert_same_rows(
        [row[:2] for row in notifications], {row[:2] for row in candidates}
    )


def test_late_polls_update_window_aggregates(tables, deliver):
    assert_matches_sql(
        deliver(portals.stream_host_failures, "catalog_polls"),
        tables,
        portals_sql.HOST_FAILURES,
    )


def test_failure_streaks_handle_out_of_order_polls(tables, deliver):
    assert_matches_sql(
        deliver(portals.stream_failing_sources, "catalog_polls"),
        tables,
        portals_sql.FAILING_SOURCES,
    )


def test_polls_and_downloads_join_regardless_of_arrival_order(tables, deliver):
    matches_df = deliver(portals.stream_match_downloads, "catalog_polls", "downloads")
    assert_matches_sql(matches_df, tables, portals_sql.MATCHED_DOWNLOADS)


def test_log_replay_is_resumable_and_idempotent(spark, tables, out, crash):
    crash(store.stream_branch_files, None)
    for _ in range(2):
        assert_matches_sql(
            store.stream_branch_files(spark, tables, out),
            tables,
            store_sql.BRANCH_FILES,
        )


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (portals.stream_failing_sources, "failure_streaks", 1),
        (portals.stream_host_failures, "host_windows", 4),
    ],
    ids=["streaks", "windows"],
)
def test_single_poll_batch_writes_only_affected_keys(
    spark, tables, out, tmp_path, job, table, rows
):
    inbox = Inbox(str(tmp_path / "inbox"))
    late_poll = make_poll(-1, read_rows(tables, "datasets")[0]["dataset_id"], None)
    for delivery_index, polls in enumerate(
        (read_rows(tables, "catalog_polls"), [late_poll])
    ):
        write_rows(
            Path(inbox.path, "catalog_polls", f"{delivery_index}.parquet"),
            "catalog_polls",
            polls,
        )
        job(spark, tables, out, inbox)
    assert spark.read.parquet(OutputFolder(spark, out).paths(table)[1]).count() == rows
