"""Edge-case tests for column expressions. The malformed JSON and base64 inputs are synthetic."""

import base64
import json
from datetime import date

from pyspark.sql import functions as F

from tideline.functions import dates, json_text, paths, text


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that an expression over column `x` maps each key of `cases` to its expected value."""
    input_df = spark.range(1).select(
        F.explode(F.lit(list(cases)).cast("array<string>")).alias("x")
    )
    assert dict(input_df.select("x", expression).collect()) == cases


def test_date_pattern_validates_format_only(spark):
    valid = [
        "2020-11-17",
        "2020-1-7",
        "2020-01-7",
        "2020-1-07",
        "2020-13-45",
        "\t2020-11-17\xa0",
        "2020-11-17\n",
    ]
    invalid = [
        "11/17/2020",
        "17 November 2020",
        None,
        "",
        "2020-01",
        "2020-11-24T00:00",
        "2020-11-24\x85",
        "٢٠٢٠-1-1",
    ]
    assert_expression_results(
        spark,
        dates.matches_date_pattern("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    valid = {
        "2024-2-29": date(2024, 2, 29),
        " 0001-1-1 ": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_expression_results(
        spark,
        dates.parse_date("x"),
        valid | dict.fromkeys(["2025-2-29", "0000-1-1", "2025-0-1", "2025-04", None]),
    )


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_transition_df = session.sql(
        "SELECT TIMESTAMP_NTZ'2025-03-09 01:30:00' a, TIMESTAMP_NTZ'2025-03-09 03:30:00.25' b"
    )
    minutes = dates.epoch_minutes("b") - dates.epoch_minutes("a")
    assert tuple(
        dst_transition_df.select(dates.seconds_between("a", "b"), minutes).first()
    ) == (7200.25, 120)


def test_replace_first_substitutes_only_first_match_literally(spark):
    cases = {
        "$f and $f": "$0\\é and $f",
        "none": "none",
        "\U0001f600$f": "\U0001f600$0\\é",
        "": "",
    }
    assert_expression_results(
        spark, text.replace_first("x", "$f", F.lit("$0\\é")), cases
    )


def test_base64_round_trip(spark):
    texts = ["", "é\U0001f600", "x" * 100, "\N{ZERO WIDTH NO-BREAK SPACE}a\r\n"]
    assert_expression_results(
        spark,
        text.encode_base64("x"),
        {item: base64.b64encode(item.encode()).decode() for item in texts},
    )
    assert_expression_results(
        spark,
        text.decode_base64(text.encode_base64("x")),
        {item: item for item in texts},
    )


def test_base64_is_decoded_strictly(spark):
    cases = {
        "YW\r\nJj\n": "abc",
        "7aCA": "\N{REPLACEMENT CHARACTER}" * 3,
        "YQ": None,
        "Y Q=": None,
        "YQ==YQ==": None,
    }
    assert_expression_results(spark, text.decode_base64("x"), cases)


def test_text_lines_handles_bom_and_line_endings(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    assert_expression_results(
        spark,
        text.text_lines("x"),
        {
            "": [],
            f"{bom}{bom}a\r\n\r\nb\r": [f"{bom}a", "b"],
            "a\r\r\nb\rc": ["a\r", "b\rc"],
        },
    )


def test_json_must_be_exactly_one_value(spark):
    valid = ["null", "7", '"a"', " [1, {}] ", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "\t"}',
        '{"a": 1',
        '"a',
    ]
    assert_expression_results(
        spark,
        json_text.is_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_expression_results(
        spark,
        json_text.parse_object("x", "a string")["a"],
        dict.fromkeys([*invalid, "[]"]) | {'{"a": 1, "a": 2}': "2"},
    )


def test_compact_json_uses_minimal_escaping(spark):
    texts = ['"\\/', "\x0b\x1f\b\t\n", "\\" + "u000B", "é\x7f\U0001f600"]
    expected = {item: json.dumps([item], ensure_ascii=False) for item in texts}
    assert_expression_results(spark, json_text.compact_json(F.array("x")), expected)


def test_counts_and_extracts_path_segments(spark):
    assert_expression_results(
        spark, paths.segment_count("x"), {"": 1, "é": 1, "a/b/c": 3, "/a//": 4}
    )
    assert_expression_results(
        spark,
        paths.leading_segments("x", F.lit(2)),
        {"a": "a", "a/b/c": "a/b", "a//b": "a/", "/a/b": "/a"},
    )


def test_derives_file_extension_url_host_and_fork_repo_name(spark):
    assert_expression_results(
        spark,
        paths.extension("x"),
        {"a.b/c": "", "a/b.tar.GZ": "gz", ".É": "É", "a.": ""},
    )
    assert_expression_results(
        spark,
        paths.url_host("x"),
        {"https://a:1/b://c": "a:1", "x://a?b": "a?b", "a/b": None, "x:///": ""},
    )
    assert_expression_results(
        spark,
        paths.fork_repo_name("x", F.lit("me")),
        {"you/park": "me/park", "a/b/c": "me/b/c", "solo": None},
    )
