"""Tests for the ML models: label correctness, data leakage and holdout accuracy."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.rows import make_poll
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_catalog_json,
    sample_dir,
    query_rows,
    write_tables,
)
from tideline.models import formats, polls
from tideline.plans.catalogs_sql import ENTRIES, SOURCES
from tideline.store.workspace import Workspace

ORDER_BY_CLAUSE = "ORDER BY polled_at, poll_id"
NEW_RELEASES_SQL = f"""
SELECT poll_id, dataset_id, row_number() OVER (PARTITION BY dataset_id, published_date {ORDER_BY_CLAUSE}) = 1,
       polled_at < '2025-06-01'
FROM ({SOURCES}) WHERE status = 'ok' QUALIFY row_number() OVER (PARTITION BY dataset_id {ORDER_BY_CLAUSE}) > 1"""
FAILURES_SQL = f"""
SELECT poll_id, dataset_id, status <> 'ok', polled_at < '2025-06-01'
FROM ({SOURCES}) QUALIFY row_number() OVER (PARTITION BY dataset_id {ORDER_BY_CLAUSE}) > 1"""
FORMATS_SQL = f"""
SELECT url, nullif(upper(trim(format, ' ')), '') AS declared, sha256(url)[1] IN ('0', '1', '2', '3') AS held_out
FROM ({ENTRIES}) WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC, pos) = 1"""


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (polls.predict_new_release, NEW_RELEASES_SQL),
        (polls.predict_poll_failure, FAILURES_SQL),
    ],
    ids=[
        "release",
        "failure",
    ],
)
def test_predictions_beat_base_rate_and_are_deterministic(spark, job, sql):
    tables = sample_dir("sf0.1")
    examples = query_rows(tables, sql)
    predictions = job(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in examples if not row[3]]
    )
    base_rate = fmean(row[2] for row in examples if row[3])
    assert fmean((row.probability - row[2]) ** 2 for row in predictions) < 0.7 * fmean(
        (base_rate - row[2]) ** 2 for row in predictions
    )
    assert_same_rows(job(spark, tables), predictions)


@pytest.mark.parametrize(
    ("examples", "features"),
    [
        (polls.release_examples, polls.RELEASE_FEATURES),
        (polls.failure_examples, polls.FAILURE_FEATURES),
    ],
    ids=["release", "failure"],
)
def test_features_do_not_leak_current_response_or_future_polls(
    spark, tables, examples, features
):
    polls_df = Workspace(spark, tables)["catalog_polls"]
    feature_rows = (
        examples(polls_df)
        .selectExpr("polled_at", "poll_id", *features)
        .orderBy("polled_at", "poll_id")
        .collect()
    )
    expected = feature_rows[: len(feature_rows) // 2]
    cutoff = expected[-1]
    modified_body = make_catalog_json(
        {"url": "other.csv", "data_last_updated": "1999-9-9"}
    )
    modified_df = polls_df.where(
        f"(polled_at, poll_id) <= (TIMESTAMP_NTZ'{cutoff.polled_at}', {cutoff.poll_id}L)"
    ).withColumn(
        "body",
        F.when(F.col("poll_id") == cutoff.poll_id, modified_body).otherwise(
            F.col("body")
        ),
    )
    assert_same_rows(
        examples(modified_df).selectExpr("polled_at", "poll_id", *features), expected
    )


def test_format_predictions_are_accurate_on_holdout_urls(spark):
    tables = sample_dir("sf0.1")
    predictions_df = formats.infer_resource_format(spark, tables)
    assert_matches_sql(predictions_df.drop("predicted"), tables, FORMATS_SQL)
    assert (
        fmean(
            row.predicted == row.declared
            for row in predictions_df.collect()
            if row.held_out and row.declared
        )
        > 0.93
    )


def test_format_model_supports_high_cardinality_labels(spark, tmp_path):
    def make_resource(label: int, i: int) -> dict:
        return {
            "url": f"https://portal.example/{i}.x{label}",
            "mimetype": f"text/x{label}",
            "format": f"X{label}",
        }

    poll_rows = [
        make_poll(
            label,
            label,
            make_catalog_json(*(make_resource(label, i) for i in range(12))),
        )
        for label in range(400)
    ]
    predictions = formats.infer_resource_format(
        spark, write_tables(tmp_path, catalog_polls=poll_rows)
    ).collect()
    assert len(predictions) == 4800 and all(
        row.predicted == row.declared for row in predictions
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    body = make_catalog_json({"url": "a.csv", "data_last_updated": "2025-6-1"})
    poll_rows = [
        {
            "poll_id": day,
            "dataset_id": 1,
            "polled_at": at(1440 * day),
            "http_status": 200,
            "body": body,
        }
        for day in (70, 71)
    ]
    tables = write_tables(tmp_path, catalog_polls=poll_rows)
    assert_same_rows(polls.predict_poll_failure(spark, tables), [(71, 1, False, 0.5)])
    assert formats.infer_resource_format(spark, tables).first().predicted is None
