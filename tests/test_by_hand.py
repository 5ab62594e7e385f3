"""Tests that run jobs on a small store and compare the results with manually computed rows."""

from datetime import date, datetime

import pytest

from tests.rows import (
    REPO,
    dataset,
    make_download,
    make_resource,
    make_poll,
    make_request,
)
from tests.tables import (
    StoreBuilder,
    assert_same_rows,
    at,
    make_catalog_json,
    sha,
    write_tables,
)
from tideline.cli import discover_jobs
from tideline.sources.output import OutputFolder

OLD = "id\r\n1\r\n1\r\n"
NEW = "\ufeffid\n1\n2\n3\n"
FIRST, SECOND, THIRD = (f"set1/parks_2025_0{month}_01.csv" for month in (1, 2, 3))
POINTER = '{"fileName": "parks_2025_03_01.csv"}\n'


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> str:
    """Write a store with `main` (c0, c1, c5), `draft` (c0, c1, c4) and a second repo with two dataset releases."""
    store = StoreBuilder()
    store.repo(REPO)
    store.repo("town/empty")
    store.tag(
        REPO,
        "v1",
        store.commit(
            REPO, "main", {"a": "1", "d/x": "22", "d10/y": "3"}, author_name="Ann"
        ),
    )
    store.tag(
        REPO,
        "draft",
        store.commit(REPO, "main", {"a": "4", "d/e/z": "5"}, author_name="Bo"),
    )
    store.branch(REPO, "draft", "main")
    store.commit(REPO, "draft", {"a": "6", "d/x": "7"})
    store.commit(
        REPO, "main", {"d/x": None}, author_name="Cy", author_date=datetime(2025, 6, 9)
    )
    store.commit("town/data", "main", {FIRST: OLD, SECOND: NEW}, author_date=at(11))
    file_reads = [
        (None, "a"),
        ("v1", "a"),
        ("draft", "a"),
        ("c1", "d/x"),
        ("main", "d/x"),
        ("Main", "a"),
    ]
    files = [
        {"path": "a", "content": "8"},
        {"path": "n", "content": "1"},
        {"path": "d10/y", "operation": "delete"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        **store.tables(),
        datasets=[dataset(1)],
        catalog_polls=[
            make_poll(1, 1, make_catalog_json(make_resource("b.csv", "2025-02-01"))),
            make_poll(2, 1, make_catalog_json(make_resource("c.csv", "2025-03-01"))),
        ],
        downloads=[
            make_download(1, "b.csv", None, 500),
            make_download(2, "c.csv", "id\n"),
        ],
        read_requests=[
            *(
                make_request(n, "file", ref=ref, path=path)
                for n, (ref, path) in enumerate(file_reads)
            ),
            *(
                make_request(10 + n, "dir", ref="draft", path=path)
                for n, path in enumerate(["d", "a", "none"])
            ),
            *(
                make_request(20 + n, "last_commit", path=path)
                for n, path in enumerate(["a", "d/x", "none"])
            ),
            *(
                make_request(30 + n, "branch_ref", ref=ref)
                for n, ref in enumerate(["draft", "v1"])
            ),
            *(
                make_request(40 + n, "branches", repo=repo)
                for n, repo in enumerate([REPO, "town/empty", "town/none"])
            ),
        ],
        write_requests=[
            *(
                make_request(n, "create", "main", path=path, content="é", message="m")
                for n, path in enumerate("nna")
            ),
            *(
                make_request(
                    10 + n, "update", "main", path="a", content="9", sha=sha(old)
                )
                for n, old in enumerate("14")
            ),
            *(
                make_request(20 + n, "delete", "main", path=path, sha=sha("4"))
                for n, path in enumerate(["a", "d/x"])
            ),
            make_request(30, "commit", "main", files=files),
            make_request(31, "commit", "main", files=[]),
            make_request(32, "commit", "none", files=files[:1]),
            make_request(40, "create", "main", path="no content"),
        ],
        branch_requests=[
            make_request(n, "pull", name, issuer="town")
            for n, name in enumerate(["draft", "main", "none"])
        ],
    )


EXPECTED = {
    "resolve_refs": (
        "request_id resolved_as branch seq commit_id",
        [(request_id, "default", "main", 3, "c5") for request_id in (0, 20, 21, 22)]
        + [(request_id, "branch", "draft", 3, "c4") for request_id in (2, 10, 11, 12)]
        + [
            (1, "tag", "draft", 1, "c0"),
            (3, "commit", "draft", 2, "c1"),
            (4, "branch", "main", 3, "c5"),
        ]
        + [(5, "not_found", None, None, None)],
    ),
    "read_files": (
        "request_id content",
        [(0, "4"), (1, "1"), (2, "6"), (3, "22"), (4, None), (5, None)],
    ),
    "list_dir": (
        "request_id status type path size",
        [
            (10, "ok", "dir", "d/e", 0),
            (10, "ok", "file", "d/x", 1),
            (11, "ok", "file", "a", 1),
        ]
        + [(12, "not_found", None, None, None)],
    ),
    "last_commit": (
        "request_id commit_id author_name",
        [(20, "c1", "Bo"), (21, "c5", "Cy"), (22, None, None)],
    ),
    "branch_ref": (
        "status full_ref commit_id",
        [("ok", "refs/heads/draft", "c4"), ("not_found", None, None)],
    ),
    "list_branches": (
        "request_id status branch commit_id",
        [
            (40, "ok", "main", "c5"),
            (40, "ok", "draft", "c4"),
            (41, "ok", None, None),
            (42, "not_found", None, None),
        ],
    ),
    "snapshot": (
        "branch path seq",
        [
            ("main", "a", 2),
            ("main", "d/e/z", 2),
            ("main", "d10/y", 1),
            ("main", FIRST, 1),
            ("main", SECOND, 1),
        ]
        + [
            ("draft", "a", 3),
            ("draft", "d/x", 3),
            ("draft", "d/e/z", 2),
            ("draft", "d10/y", 1),
        ],
    ),
    "propose_changes": (
        "status commits_ahead paths_touched",
        [("ok", 1, 2), ("no_changes", 0, 0), ("not_found", None, None)],
    ),
    "proposal_diff": (
        "path old_sha new_sha main_sha conflict",
        [
            ("a", sha("4"), sha("6"), sha("4"), False),
            ("d/x", sha("22"), sha("7"), None, True),
        ],
    ),
    "tag_diff": (
        "tag previous_tag path change",
        [("draft", "v1", "a", "modified"), ("draft", "v1", "d/e/z", "added")],
    ),
    "repo_growth": (
        "month_start commit_count seq live_files live_bytes",
        [(date(2025, 4, 1), 2, 2, 4, 5), (date(2025, 6, 1), 1, 3, 3, 3)],
    ),
    "create_files": (
        "request_id status size seq",
        [
            (0, "ok", 2, 4),
            (1, "conflict", None, None),
            (2, "already_exists", None, None),
            (40, "invalid", None, None),
        ],
    ),
    "update_files": (
        "request_id status blob_sha",
        [(10, "conflict", None), (11, "ok", sha("9"))],
    ),
    "delete_files": (
        "status result",
        [("ok", "a has been deleted successfully."), ("not_found", None)],
    ),
    "commit_files": (
        "status seq upserts deletes",
        [
            ("ok", 4, 2, 1),
            ("invalid", None, None, None),
            ("not_found", None, None, None),
        ],
    ),
    "build_blobs": (
        "blob_sha uses already_stored",
        [(sha("8"), 2, False), (sha("1"), 1, True)],
    ),
    "apply_changes": (
        "path effect",
        [("a", "replaced"), ("n", "added"), ("d/e/z", "kept")],
    ),
    "select_source": (
        "poll_id status published_date",
        [(1, "ok", "2025-02-01"), (2, "ok", "2025-03-01")],
    ),
    "fetch_payloads": (
        "poll_id status download_id size",
        [(1, "download_error", None, None), (2, "ok", 2, 3)],
    ),
    "target_paths": ("path stored", [(SECOND, True), (THIRD, False)]),
    "new_releases": ("poll_id status path", [(2, "new", THIRD)]),
    "render_pointer": (
        "pos path content",
        [(0, THIRD, "id\n"), (1, "set1/latest.json", POINTER)],
    ),
    "sync_stream": (
        "path commit_count with_pointer blob_sha",
        [(THIRD, 1, True, sha("id\n"))],
    ),
    "sync_lag": (
        "host announced stored median_lag max_lag",
        [("portal.example", 2, 1, 600.0, 600.0)],
    ),
    "release_line_diff": (
        "path lines_added lines_removed header_changed",
        [(SECOND, 2, 1, False)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_report_matches_expected_rows(spark, town, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        discover_jobs()[name](spark, town).select(columns.split()), expected_rows
    )


def test_encodes_uploads_and_quarantines_incomplete_ones(spark, town, out):
    encoded_df = discover_jobs()["encode_contents"](spark, town, out)
    assert encoded_df.where("request_id = 0").first().content == "w6k="
    assert (40,) in OutputFolder(spark, out).read("incomplete_uploads").select(
        "request_id"
    ).collect()


def test_load_releases_parses_csv_and_quarantines_invalid_records(spark, tmp_path, out):
    # The malformed contents are synthetic test data.
    edge_case_csv = '\ufeffa,,a\r\n\n"x,""y""\n", q"r\\,s\rt\n1,2\n""\n,,\r'
    contents = [
        edge_case_csv,
        "a\n" + "7\n" * 30_000,
        'a\n"open',
        'a\n"shut"on',
        "",
        "gone",
    ]
    store = StoreBuilder()
    store.commit(
        "town/data",
        "main",
        {f"set1/parks_2025_1_{day}.csv": text for day, text in enumerate(contents, 1)},
    )
    store.contents.remove("gone")
    tables = write_tables(tmp_path, **store.tables(), datasets=[dataset(1)])

    discover_jobs()["load_releases"](spark, tables, out)
    values_df = discover_jobs()["load_releases"](spark, tables, out)
    records = {1: ['x,"y"\n', ' q"r\\', "s\rt"], 4: ["", "", "\r"]}
    assert_same_rows(
        values_df.selectExpr(
            "day(release_date)", "record_no", "pos", "column_name", "value"
        ),
        [
            (1, n, pos, ["a", "", "a"][pos], value)
            for n, fields in records.items()
            for pos, value in enumerate(fields)
        ]
        + [(2, n, 0, "a", "7") for n in range(1, 30_001)],
    )
    assert_same_rows(
        OutputFolder(spark, out)
        .read("rejected_records")
        .selectExpr("day(release_date)", "reason", "record_no"),
        [
            (1, "field_count", 2),
            (1, "field_count", 3),
            (3, "malformed", None),
            (4, "malformed", None),
        ]
        + [(6, "unavailable", None)],
    )
