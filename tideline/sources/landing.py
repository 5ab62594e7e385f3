"""Landing zone helpers for logs delivered as JSON Lines directories and as incremental loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json_text import UNLIMITED_SIZE_OPTIONS
from tideline.sources.schemas import SCHEMAS

# Spark's default format would truncate timestamps to milliseconds.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def land_polls(polls: DataFrame, path: str) -> None:
    polls.write.options(**_OPTIONS).json(path)


def read_landed_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read landed polls. Fail fast on a malformed line, which (unlike a malformed catalog body) would lose a poll."""
    reader = spark.read.schema(SCHEMAS["catalog_polls"])
    return reader.options(mode="FAILFAST", **UNLIMITED_SIZE_OPTIONS, **_OPTIONS).json(
        path
    )


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, max_loads: int
) -> list[Column]:
    """Return predicates that split `df` by `arrival_col` into at most `max_loads` consecutive loads of similar size."""
    fractions = [index / max_loads for index in range(max_loads)]
    quantiles = (
        df.select(
            F.percentile_approx(arrival_col, fractions, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    bounds = [
        F.lit(quantile).cast("timestamp_ntz") for quantile in dict.fromkeys(quantiles)
    ][1:]
    lower_predicates = [F.lit(True), *(F.col(arrival_col) >= bound for bound in bounds)]
    upper_predicates = [*(F.col(arrival_col) < bound for bound in bounds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]
