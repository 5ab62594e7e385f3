"""Fit, save and apply models."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.sources.output import OutputFolder, Write
from tideline.sources.staging import stage

M = TypeVar("M", bound=Model)

# Partial sums are merged in arbitrary order, which changes the last digits of a fit. Round to keep runs reproducible.
_DECIMALS = 6


def save_and_load(output: OutputFolder, name: str, model: M) -> M:
    """Publish the model under `name` and return the reloaded copy."""
    output.publish([Write(name, model.save, full=True)])
    return type(model).load(output.paths(name)[-1])


def fit_and_predict(
    output: OutputFolder,
    name: str,
    examples: DataFrame,
    label_col: str,
    features: Sequence[str],
    cutoff: str,
) -> DataFrame:
    """Fit a logistic regression on the polls before `cutoff` and score the rest with the positive-class `probability`.

    `features` are SQL expressions that must not be null. One low-weight synthetic example per class acts as a prior,
    so fitting succeeds even when the training period is empty or has only one class.
    """
    feature_table = stage(
        examples.select(
            "poll_id",
            "dataset_id",
            label_col,
            (F.col("polled_at") < F.lit(cutoff).cast("timestamp_ntz")).alias(
                "for_training"
            ),
            F.array(*(F.expr(feature).cast("double") for feature in features)).alias(
                "features"
            ),
        )
    )
    prior = output.spark.range(0, 2, 1, 1).selectExpr(
        "double(id)", f"array_repeat(0D, {len(features)})", "0.01D"
    )
    training = (
        feature_table.where("for_training")
        .selectExpr(f"double({label_col}) AS label", "features", "1D AS weight")
        .union(prior)
    )
    vector_columns = {"features": array_to_vector(F.col("features"))}

    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.005, maxIter=50, tol=1e-4
    )
    model = save_and_load(
        output, name, estimator.fit(training.withColumns(vector_columns))
    )
    scored = model.transform(
        feature_table.where("NOT for_training").withColumns(vector_columns)
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], _DECIMALS)
    return scored.select(
        "poll_id", "dataset_id", label_col, probability.alias("probability")
    )
