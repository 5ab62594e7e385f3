"""Test the sync jobs and their persisted output."""

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_valid_appended_commits, count_saved_rows
from tests.rows import dataset, make_download, make_resource, make_poll
from tests.tables import (
    StoreBuilder,
    assert_matches_sql,
    assert_same_rows,
    make_catalog_json,
    read_rows,
    sha,
    write_rows,
    write_tables,
)
from tideline import cli
from tideline.operators import commits, payloads
from tideline.plans import catalogs, reads, reads_sql, releases, sync, sync_sql
from tideline.sources.output import OutputFolder
from tideline.store.workspace import Workspace


@pytest.fixture
def store() -> dict[str, list[dict]]:
    builder = StoreBuilder()
    builder.repo("town/data")
    builder.commit("town/data", "main", {"README.md": "Open data"})
    return builder.tables()


def test_each_failure_type_is_reported_without_blocking_other_datasets(
    spark, tmp_path, out, store
):
    bodies = [
        make_catalog_json(
            make_resource("a.json"),
            make_resource("a.csv"),
            make_resource("a.geojson", "whenever"),
        ),
        make_catalog_json(
            make_resource("a.json"), make_resource("a.CSV"), make_resource("a.csv?dl=1")
        ),
        make_catalog_json(make_resource("a.csv"), make_resource("b.csv", "2020-11-25")),
        make_catalog_json(
            make_resource("a.csv"),
            make_resource("a.csv"),
            make_resource("b.csv", "Nov 24, 2020"),
            None,
        ),
        make_catalog_json({"url": None}, make_resource("b.csv", "Nov 24, 2020")),
        make_catalog_json(make_resource("b.csv")),
        make_catalog_json(make_resource("a.csv")),
    ]
    tables = write_tables(
        tmp_path,
        **store,
        datasets=[
            dataset(dataset_id, branch="gone" if dataset_id == 6 else "main")
            for dataset_id in range(9)
        ],
        catalog_polls=[
            *(make_poll(index, index, body) for index, body in enumerate(bodies)),
            make_poll(7, 7, "", 400),
        ],
        downloads=[
            make_download(1, "a.csv", "id\n1\n"),
            make_download(2, "b.csv", None, 400),
        ],
    )
    assert (
        cli.main(["sync_datasets", "--input", tables, "--output", out])
        == cli.EXIT_DATASETS_FAILED
    )

    output = OutputFolder(spark, out)
    source_suffix = "on the data source (https://portal.example/parks)"
    candidates_json = (
        '[{"downloadUrl":"https://portal.example/a.csv","publishedDate":"2020-11-24"},'
        '{"downloadUrl":"https://portal.example/b.csv","publishedDate":"2020-11-25"}]'
    )
    invalid_date_message = 'The published date (Nov 24, 2020) is invalid. Check if it is in the format or "yyyy-mm-dd"'
    errors_df = output.read("sync_errors")
    assert_same_rows(
        errors_df.select("dataset_id", "step", "status", "message"),
        [
            (1, "source", "no_csv", f"CSV download link is not found {source_suffix}"),
            (
                2,
                "source",
                "multiple_csv",
                f"More than one CSV download link are found {source_suffix}: {candidates_json}",
            ),
            (3, "source", "invalid_date", invalid_date_message),
            (4, "source", "source_error", None),
            (5, "download", "download_error", None),
            (6, "commit", "commit_error", None),
            (7, "source", "source_error", None),
        ],
    )
    assert all(
        (row.message is None) != (row.detail is None) for row in errors_df.collect()
    )
    assert_same_rows(
        reads.snapshot(spark, tables, out).select("path", "blob_sha", "seq"),
        [
            ("README.md", sha("Open data"), 1),
            ("set0/parks_2020_11_24.csv", sha("id\n1\n"), 2),
            ("set0/latest.json", sha('{"fileName": "parks_2020_11_24.csv"}\n'), 2),
        ],
    )


def test_pointer_references_last_committed_release_until_repaired(
    spark, tmp_path, out, store
):
    tables = write_tables(
        tmp_path,
        **store,
        datasets=[dataset(1)],
        catalog_polls=[
            make_poll(1, 1, make_catalog_json(make_resource("new.csv", "2021-1-1"))),
            make_poll(2, 1, make_catalog_json(make_resource("old.csv"))),
        ],
        downloads=[
            make_download(1, "new.csv", "new"),
            make_download(2, "old.csv", "old"),
        ],
    )
    assert cli.main(["sync_backfill", "--input", tables, "--output", out]) == 0
    assert releases.read_latest_releases(spark, tables, out).first().content == "old"

    assert releases.repair_pointers(spark, tables, out).first().action == "update"
    assert releases.read_latest_releases(spark, tables, out).first().content == "new"
    assert releases.repair_pointers(spark, tables, out).first().action == "none"
    assert count_saved_rows(spark, tables, out)["commits"] == 3
    assert_valid_appended_commits(spark, tables, out)


def test_sync_is_atomic_and_idempotent(spark, tables, out):
    sync.upload_releases(Workspace(spark, tables, out))
    partial_counts = count_saved_rows(spark, tables, out)
    assert partial_counts["blobs"] > 0
    assert_matches_sql(reads.snapshot(spark, tables, out), tables, reads_sql.SNAPSHOT)

    commit_count = (
        sync.sync_datasets(spark, tables, out).where("status = 'committed'").count()
    )
    expected_counts = {
        **partial_counts,
        "commits": commit_count,
        "file_changes": 2 * commit_count,
    }
    assert count_saved_rows(spark, tables, out) == expected_counts
    assert_valid_appended_commits(spark, tables, out)

    assert (
        sync.sync_datasets(spark, tables, out).where("status = 'committed'").isEmpty()
    )
    assert count_saved_rows(spark, tables, out) == expected_counts


def test_each_dataset_is_routed_to_exactly_one_table(spark, tables, out):
    assert_matches_sql(
        sync.route_errors(spark, tables, out).drop("detail"),
        tables,
        sync_sql.ERROR_MESSAGES,
    )
    output = OutputFolder(spark, out)
    routed_ids = [
        row.dataset_id
        for table in ("sync_errors", "sync_passed")
        for row in output.read(table).collect()
    ]
    assert sorted(routed_ids) == sorted(
        row["dataset_id"] for row in read_rows(tables, "datasets")
    )


def test_payloads_are_staged_unchanged_and_suspect_payloads_are_quarantined(
    spark, tables, out
):
    fetched_df = (
        catalogs.fetch_payloads(spark, tables, out)
        .where("status = 'ok'")
        .select("download_id", "blob_sha")
    )
    verdicts_df = catalogs.verify_downloads(spark, tables, out).select(
        "download_id", "verdict"
    )
    output = OutputFolder(spark, out)
    assert_same_rows(
        [
            (row.download_id, sha(row.content))
            for row in output.read("payloads").collect()
        ],
        fetched_df.distinct(),
    )
    suspect_df = verdicts_df.where("verdict NOT IN ('ok', 'unchecked')").distinct()
    assert_same_rows(
        output.read("suspect_payloads").select("download_id", "verdict"), suspect_df
    )


def test_live_sync_downloads_only_new_releases(spark, tmp_path, out, store):
    (tmp_path / "parks.csv").write_bytes("id\r\né\r\n".encode())
    for name, target in (("good", "parks.csv"), ("dead_link", "missing.csv")):
        (tmp_path / name).write_text(
            make_catalog_json(
                {**make_resource(""), "url": (tmp_path / target).as_uri()}
            )
        )
    catalog_names = ["good", "dead_link", "missing"]
    datasets = [
        dataset(index, source_url=(tmp_path / name).as_uri())
        for index, name in enumerate(catalog_names)
    ]
    tables = write_tables(tmp_path, **store, datasets=datasets)

    for status in ("committed", "up_to_date"):
        report_df = sync.sync_live_sources(spark, tables, out, schemes="file")
        assert_same_rows(
            report_df.select("dataset_id", "status"),
            [(0, status), (1, "download_error"), (2, "source_error")],
        )
    workspace = Workspace(spark, tables, out)
    assert workspace["catalog_polls"].count() == 6
    assert_same_rows(
        workspace["downloads"].select("content"), [("id\r\né\r\n",), (None,), (None,)]
    )


def test_recorded_responses_are_opt_in_and_datasets_sync_in_id_order(
    spark, tmp_path, store
):
    datasets = [
        dataset(n, data_dir="shared", source_url=f"https://portal.example/{n}")
        for n in range(6)
    ]
    responses = [
        {
            "url": row["source_url"],
            "http_status": 200,
            "body": make_catalog_json(make_resource("a.csv")),
        }
        for row in datasets[1:]
    ]
    responses.append(
        {"url": make_resource("a.csv")["url"], "http_status": 200, "body": ""}
    )
    tables = write_tables(tmp_path, **store, datasets=datasets)
    write_rows(tmp_path / "portal_answers.parquet", "portal_answers", responses)

    statuses = [
        row.status
        for row in sync.sync_recorded_answers(spark, tables)
        .orderBy("dataset_id")
        .collect()
    ]
    assert statuses == ["source_error", "committed", *["up_to_date"] * 4]
    assert {
        row.status
        for row in sync.sync_live_sources(spark, tables, schemes="none").collect()
    } == {"source_error"}


def test_only_committed_contents_are_hashed(spark, tmp_path, out, store, monkeypatch):
    def hash_or_fail_if_unused(content_col):
        return F.when(
            F.col(content_col) == "spare", F.raise_error("hashed in vain")
        ).otherwise(F.sha2(content_col, 256))

    for module in (commits, payloads):
        monkeypatch.setattr(module, "content_hash", hash_or_fail_if_unused)
    tables = write_tables(
        tmp_path,
        **store,
        datasets=[dataset(1), dataset(2, branch="gone")],
        catalog_polls=[
            make_poll(1, 1, make_catalog_json(make_resource("a.csv"))),
            make_poll(2, 2, make_catalog_json(make_resource("b.csv"))),
        ],
        downloads=[
            make_download(1, "a.csv", "wanted"),
            make_download(2, "a.csv", "spare"),
            make_download(3, "b.csv", "spare"),
        ],
    )
    assert_same_rows(
        sync.route_errors(spark, tables, out).select("dataset_id", "status"),
        [(2, "commit_error")],
    )
    assert_same_rows(
        sync.sync_datasets(spark, tables, out).select("blob_sha"),
        [(sha("wanted"),), (None,)],
    )


def test_contents_are_filtered_by_broadcast_semi_join_before_shuffle(
    spark, tables, low_limits
):
    downloads_df = Workspace(spark, tables)["downloads"]
    contents_df = payloads.payload_downloads(
        spark.range(100).toDF("download_id"), downloads_df
    )
    plan = contents_df._jdf.queryExecution().executedPlan().toString()
    pre_shuffle_plan = plan[: plan.index("FileScan")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "BroadcastHashJoin" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan
