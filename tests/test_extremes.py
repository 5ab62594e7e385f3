"""Stress tests for long commit histories, large payloads and commits with many files."""

import base64
import json

from tests.tables import (
    StoreBuilder,
    assert_same_rows,
    at,
    make_catalog_json,
    sha,
    write_tables,
)
from tideline.plans import catalogs, contents, history, writes

REPO = "town/archive"


def test_tracks_file_renamed_in_every_commit_of_long_history(spark, tmp_path):
    store = StoreBuilder()
    store.repo(REPO)
    root = store.commit(REPO, "main", {"name0": "text"})
    for step in range(300):
        store.commit(
            REPO, "main", {f"name{step % 7}": None, f"name{(step + 1) % 7}": "text"}
        )
    store.tag(REPO, "middle", store.commits[99]["commit_id"])
    tables = write_tables(tmp_path, **store.tables())

    assert_same_rows(
        history.follow_renames(spark, tables),
        [(REPO, f"name{300 % 7}", "name0", 1, root, 300)],
    )
    assert_same_rows(
        history.walk_ancestry(spark, tables),
        [
            (REPO, "branch", "main", 301, root, "root"),
            (REPO, "tag", "middle", 100, root, "root"),
        ],
    )


def test_parses_catalog_with_large_and_deeply_nested_fields(spark, tmp_path):
    resource = {
        "notes": 'say "hi" ' * 300_000,
        "deep": "DEEP",
        "url": "a.csv",
        "data_last_updated": "2025-1-1",
    }
    body = make_catalog_json(*[{"url": "a.pdf"}] * 20_000, resource).replace(
        '"DEEP"', "[" * 900 + "]" * 900
    )
    poll = {
        "poll_id": 1,
        "dataset_id": 1,
        "polled_at": at(0),
        "http_status": 200,
        "body": body,
    }
    tables = write_tables(
        tmp_path, datasets=[{"dataset_id": 1, "source_url": "x"}], catalog_polls=[poll]
    )

    assert_same_rows(
        catalogs.select_source(spark, tables), [(1, 1, "ok", "a.csv", "2025-1-1")]
    )
    assert_same_rows(
        catalogs.catalog_field_profile(spark, tables).select(
            "field", "json_type", "resource_count"
        ),
        [
            ("notes", "string", 1),
            ("deep", "array", 1),
            ("url", "string", 20_001),
            ("data_last_updated", "string", 1),
        ],
    )


def test_decodes_file_exceeding_default_json_parser_limit(spark, tmp_path):
    text = "é,1\n" * 3_500_000
    body = json.dumps(
        {"sha": "s", "content": base64.encodebytes(text.encode()).decode()}
    )
    response = {
        "response_id": 1,
        "repo": REPO,
        "path": "big.csv",
        "http_status": 200,
        "body": body,
    }
    decoded_df = contents.decode_contents(
        spark, write_tables(tmp_path, content_responses=[response])
    )
    assert decoded_df.selectExpr("sha2(content, 256)").first()[0] == sha(text)


def test_commits_single_request_with_many_files(spark, tmp_path):
    store = StoreBuilder()
    store.commit(REPO, "main", {})
    files = [{"path": f"file{i % 30_000}", "content": str(i)} for i in range(50_000)]
    request = {
        "request_id": 1,
        "requested_at": at(0),
        "kind": "commit",
        "repo": REPO,
        "branch": "main",
        "files": files,
    }
    tables = write_tables(tmp_path, **store.tables(), write_requests=[request])
    assert_same_rows(
        writes.commit_files(spark, tables).drop("commit_id"),
        [(1, "ok", 2, None, 30_000, 0)],
    )
