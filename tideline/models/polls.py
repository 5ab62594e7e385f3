"""Predict poll outcomes. Features use only the poll's timestamp and its dataset's earlier polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import parse_date, seconds_between
from tideline.models.training import fit_and_predict
from tideline.operators import catalogs
from tideline.operators.catalogs import POLL_ORDER
from tideline.operators.joins import skew_join
from tideline.operators.ordered import (
    Measure,
    last_before,
    min_before,
    scan,
    sum_before,
)
from tideline.sources.staging import stage
from tideline.store.workspace import Workspace

TRAINING_CUTOFF = "2025-06-01"

RELEASE_FEATURES = (
    "ln(days_since_poll + 0.05)",
    "ln(days_per_release)",
    "log1p(days_since_release)",
    "(releases - 0.5) / polls",
    "log1p(age)",
    "least(age / days_per_release, 2)",
    "coalesce(age >= published_gap, false)",
    "published_gap IS NULL",
)

FAILURE_FEATURES = (
    "(failures + 0.5) / (polls + 2)",
    "previous.status = 'source_error'",
    "int(previous.status = 'source_error') * log1p(days_since_poll)",
    "coalesce(last_content_status != 'ok', false)",
    "int(previous.status != 'ok') * log1p(days_failing)",
    "int(failures = polls) * log1p(polls)",
    "log1p(days_since_poll)",
)


def _with_poll_history(polls: DataFrame, **measures: Measure) -> DataFrame:
    base_measures = {
        "polls": sum_before(F.lit(1)),
        "first_polled_at": min_before("polled_at"),
    }
    return scan(polls, ["dataset_id"], POLL_ORDER, **base_measures, **measures)


def _days_between(start: Column | str, end: str = "polled_at") -> Column:
    return seconds_between(start, end) / 86_400


def release_examples(polls: DataFrame) -> DataFrame:
    """Return each dataset's ok polls after its first, with the `is_new` label and point-in-time cadence features."""
    release_key = ["dataset_id", "published_date"]
    release_polls = stage(
        catalogs.get_release_polls(polls, "published_date").distinct()
    )
    first_polls = release_polls.groupBy(*release_key).agg(
        F.min_by("poll_id", F.struct(*POLL_ORDER)).alias("debut")
    )
    labelled = skew_join(release_polls, first_polls, release_key).withColumns(
        {"is_new": F.expr("poll_id = debut"), "day": parse_date("published_date")}
    )
    with_history = _with_poll_history(
        labelled,
        releases=sum_before(F.col("is_new").cast("int")),
        previous_poll=last_before("polled_at"),
        previous_release=last_before(F.when(F.col("is_new"), F.col("polled_at"))),
        first_day=min_before("day"),
        previous_day=last_before("day"),
    )
    last_published_at = F.coalesce(
        F.col("previous_day").cast("timestamp_ntz"), "previous_release"
    )
    return with_history.where("polls > 0").withColumns(
        {
            "days_since_poll": _days_between("previous_poll"),
            "days_since_release": _days_between("previous_release"),
            # Smooth the estimate with a prior of one release every two weeks.
            "days_per_release": (_days_between("first_polled_at", "previous_poll") + 14)
            / F.col("releases"),
            "age": F.greatest(_days_between(last_published_at), F.lit(0)),
            "published_gap": F.expr(
                "try_divide(datediff(previous_day, first_day), releases - 1)"
            ),
        }
    )


def failure_examples(polls: DataFrame) -> DataFrame:
    """Return each dataset's polls after its first, with the `failed` label and point-in-time failure history.

    Fetch failures are transient while catalog content errors persist, so they are tracked separately.
    """
    statuses = catalogs.poll_statuses(polls).withColumn(
        "failed", F.col("status") != "ok"
    )
    with_history = _with_poll_history(
        statuses,
        failures=sum_before(F.col("failed").cast("int")),
        previous=last_before(F.struct("polled_at", "status")),
        last_content_status=last_before(F.nullif("status", F.lit("source_error"))),
        last_ok_at=last_before(F.when(~F.col("failed"), F.col("polled_at"))),
    )
    return with_history.where("polls > 0").withColumns(
        {
            "days_since_poll": _days_between("previous.polled_at"),
            "days_failing": _days_between(
                F.coalesce("last_ok_at", "first_polled_at"), "previous.polled_at"
            ),
        }
    )


def predict_new_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that a poll finds a new release, to help prioritize polling."""
    workspace = Workspace(spark, data_dir, out_dir)
    examples = release_examples(workspace["catalog_polls"])
    return fit_and_predict(
        workspace.output,
        "new_release_model",
        examples,
        "is_new",
        RELEASE_FEATURES,
        cutoff,
    )


def predict_poll_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that a dataset's next poll fails, to plan retries and alert maintainers."""
    workspace = Workspace(spark, data_dir, out_dir)
    examples = failure_examples(workspace["catalog_polls"])
    return fit_and_predict(
        workspace.output,
        "poll_failure_model",
        examples,
        "failed",
        FAILURE_FEATURES,
        cutoff,
    )
