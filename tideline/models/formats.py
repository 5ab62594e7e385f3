"""Infer a resource's format from its URL, name, media type and size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.paths import extension
from tideline.functions.text import ascii_upper, content_hash, parse_whole_number
from tideline.operators import catalogs
from tideline.operators.joins import lookup, skew_join
from tideline.operators.ordered import last_per_key
from tideline.sources.staging import stage
from tideline.store.workspace import Workspace

_SMOOTHING = 0.1
# Logarithms are stored as fixed-point integers in this unit, so their sums do not depend on row order.
_LOG_UNIT = 1e-6

# Weight of the URL's file extension relative to the name tokens, which are numerous and mostly uninformative.
_EXTENSION_WEIGHT = 3


def build_format_examples(polls: DataFrame) -> DataFrame:
    """Return each URL's latest listing with its `declared` format, features (`clues`) and `held_out` flag."""
    entries = catalogs.listed_resources(
        polls, "url", "name", "mimetype", "size", "format"
    ).where("url IS NOT NULL")
    ranked = entries.withColumn("precedence", -F.col("pos")).drop(
        "dataset_id", "pos", "is_object"
    )
    return last_per_key(ranked, ["url"], [*catalogs.POLL_ORDER, "precedence"]).select(
        "url",
        F.nullif(ascii_upper(F.trim("format")), F.lit("")).alias("declared"),
        (content_hash("url") < "4").alias("held_out"),
        _extract_features().alias("clues"),
    )


def _extract_features() -> Column:
    file_ext = F.nullif(
        extension(F.trim(F.regexp_extract("url", r"\A[^?#]*", 0))), F.lit("")
    )
    size_bucket = F.floor(F.log2(parse_whole_number("size") + 1) / 2)
    name_tokens = F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.coalesce("name", F.lit(""))), F.lit(r"\p{L}+"), 0
        )
    )
    metadata = F.array(
        F.concat(F.lit("type:"), F.lower("mimetype")),
        F.concat(F.lit("size:"), size_bucket),
    )
    return F.array_compact(
        F.concat(
            F.array_repeat(F.concat(F.lit("ending:"), file_ext), _EXTENSION_WEIGHT),
            metadata,
            name_tokens,
        )
    )


def fit_format_model(training: DataFrame) -> DataFrame:
    """Fit a naive Bayes model as a table with one row per observed feature (`clue`) and `format` pair, however rare.

    A format's score is its `prior`, plus `per_clue` for every feature of the resource, plus the `weight` of each
    feature observed with that format. Rows with a null `clue` hold the `count` of training examples per format.
    """
    features = training.selectExpr(
        "declared AS format", "explode(array_append(clues, NULL)) AS clue"
    )
    counts = stage(features.groupBy("clue", "format").count())
    vocabulary_size = counts.select("clue").distinct().count()
    format_stats = counts.groupBy("format").agg(
        _fixed_point_log(F.expr("sum(count) FILTER (WHERE clue IS NULL)")).alias(
            "prior"
        ),
        _fixed_point_log(
            _SMOOTHING / (F.sum("count") + _SMOOTHING * vocabulary_size)
        ).alias("per_clue"),
    )
    return skew_join(counts, format_stats, ["format"]).withColumn(
        "weight", _fixed_point_log(1 + F.col("count") / _SMOOTHING)
    )


def predict_formats(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted`, the highest-scoring format that shares a feature with the example.

    Falls back to the most frequent format, or null if the model is empty. Identical feature arrays are scored once.
    """
    features = (
        examples.select("clues")
        .distinct()
        .select("clues", F.explode("clues").alias("clue"))
    )
    score = F.max(F.col("prior") + F.size("clues") * F.col("per_clue")) + F.sum(
        "weight"
    )
    scores = (
        skew_join(features, model, ["clue"])
        .groupBy("clues", "format")
        .agg(score.alias("score"))
    )
    best_formats = last_per_key(scores, ["clues"], ["score", "format"])
    most_frequent_format = (
        model.where("clue IS NULL")
        .select(F.max(F.struct("count", "format"))["format"])
        .scalar()
    )
    predicted = F.coalesce("format", most_frequent_format).alias("predicted")
    return lookup(examples, best_formats, ["clues"]).select(
        *examples.columns, predicted
    )


def _fixed_point_log(value: Column) -> Column:
    return F.round(F.log(value) / _LOG_UNIT).cast("bigint")


def infer_resource_format(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every resource's format, to fill in missing formats and find CSV files that the suffix rule misses.

    A quarter of the URLs, selected by hash, are held out of training so the report shows the model's accuracy.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    examples = stage(build_format_examples(workspace["catalog_polls"]))
    model = workspace.output.save(
        "format_model",
        fit_format_model(examples.where("declared IS NOT NULL AND NOT held_out")),
    )
    return predict_formats(examples, model).select(
        "url", "declared", "held_out", "predicted"
    )
