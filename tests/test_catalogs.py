"""Tests for ingesting catalogs and logged file content responses."""

from tests.one_by_one import decode_response
from tests.rows import make_poll
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_rows,
    write_tables,
)
from tideline.plans import catalogs, catalogs_sql, contents
from tideline.sources.output import OutputFolder
from tideline.store.workspace import Workspace


def test_unreadable_polls_are_quarantined_with_raw_bodies(spark, tables, out):
    reasons = {
        row.poll_id: row.reason
        for row in catalogs.catalog_scan(spark, tables, out).collect()
    }
    polls = {
        (row["poll_id"], row["body"], reasons[row["poll_id"]])
        for row in read_rows(tables, "catalog_polls")
    }
    output = OutputFolder(spark, out)
    assert_same_rows(
        output.read("unreadable_catalogs").select("poll_id", "body", "reason"),
        [row for row in polls if row[2]],
    )
    urls_df = output.read("parsed_catalogs").selectExpr(
        "poll_id", "posexplode(resources.url) AS (pos, url)"
    )
    assert_matches_sql(
        urls_df,
        tables,
        f"SELECT poll_id, pos, url FROM ({catalogs_sql.EXPLODE_RESOURCES})",
    )


def test_merging_loads_is_order_independent_and_idempotent(spark, tables, out):
    workspace = Workspace(spark, tables, out)
    older_df, newer_df = (
        workspace["catalog_polls"].where(f"{negation} polled_at < '2025-04-07 02:00'")
        for negation in ("", "NOT")
    )
    for load_df in (newer_df, older_df, newer_df):
        catalogs.merge_poll_load(workspace.output, load_df)
    assert len(workspace.output.paths("resources")) == 2
    merged_df = catalogs.RESOURCES.read(workspace.output).drop(
        "last_poll_id", "revision"
    )
    assert_matches_sql(merged_df, tables, catalogs_sql.MERGE_RESOURCES)


def test_last_duplicate_json_key_determines_field_type(spark, tmp_path):
    body = '{"result": {"resources": [{"a": 1, "a": "1", "b": {"c": 1, "c": 2}, "": "", " d": 1e999}, null]}}'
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
    profile_df = catalogs.catalog_field_profile(spark, tables).select(
        "field", "json_type"
    )
    assert_same_rows(
        profile_df, [("a", "string"), ("b", "object"), ("", "string"), (" d", "number")]
    )


def test_responses_are_decoded_and_failures_quarantined(spark, tables, out):
    responses = {
        row["response_id"]: row for row in read_rows(tables, "content_responses")
    }
    expected = [
        (response_id, row["repo"], row["path"], *decode_response(row))
        for response_id, row in responses.items()
    ]
    assert_same_rows(contents.decode_contents(spark, tables, out), expected)
    output = OutputFolder(spark, out)
    files = [(row[0], row[5]) for row in expected if row[3] == "exists"]
    failures = [
        (row[0], responses[row[0]]["body"]) for row in expected if row[3] == "error"
    ]
    assert_same_rows(
        output.read("decoded_files").select("response_id", "content"), files
    )
    assert_same_rows(
        output.read("failed_reads").select("response_id", "body"), failures
    )


def test_json_numbers_preserve_original_text(spark, tmp_path):
    def make_body(first_date: str) -> str:
        return f"""{{"result": {{"note": "a \\" : 1.50", "resources": [
            {{"id": 1.10, "url": "a.csv", "data_last_updated": {first_date}, "size": -0}},
            {{"id": 1.1, "size": 12 }}, {{"id": 1e3, "size": 1.0}}]}}}}"""

    tables = write_tables(
        tmp_path,
        catalog_polls=[
            make_poll(1, 1, make_body("2025.10")),
            make_poll(2, 1, make_body("2025.1")),
        ],
    )
    exploded_df = (
        catalogs.explode_resources(spark, tables)
        .where("poll_id = 1")
        .select("resource_id", "size")
    )
    assert_same_rows(exploded_df, [("1.10", None), ("1.1", 12), ("1e3", None)])
    dates = [("2025.10",), ("2025.1",)]
    assert_same_rows(
        catalogs.csv_resources(spark, tables).select("published_date"), dates
    )
    assert_same_rows(
        catalogs.validate_dates(spark, tables).select("data_last_updated"),
        [*dates, (None,)],
    )
    assert_same_rows(
        catalogs.merge_resources(spark, tables).select("resource_id"),
        [("1.10",), ("1.1",), ("1e3",)],
    )
    assert_same_rows(
        catalogs.resource_changes(spark, tables).select("resource_id"), [("1.10",)]
    )


def test_spoofed_end_sentinels_and_malformed_numbers_are_invalid_json(spark, tmp_path):
    bodies = [
        '{"result":{"resources":[]}},{"_end":"here"}] junk',
        '{"result":{}},"_end"] junk',
    ]
    invalid_fields = ['"b": 01', '"b": 1.', '"b": +1', "1: 2"]
    bodies += [
        f'{{"a": 1.5, {field}, "result":{{"resources":[]}}}}'
        for field in invalid_fields
    ]
    tables = write_tables(
        tmp_path,
        catalog_polls=[
            make_poll(poll_id, 1, body) for poll_id, body in enumerate(bodies)
        ],
    )
    assert_same_rows(
        catalogs.catalog_scan(spark, tables).select("reason"),
        [("not_json",)] * len(bodies),
    )
