"""Bounded samples of labelled texts, for fitting classifiers."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import wrap_arrow_task, to_string_list, text_or_empty
from tideline.sources.output import empty_table

MAX_CLASSES = 10_000

Model = TypeVar("Model")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a single-partition sample of `text` and `label`, capped at `max_rows` rows and `max_bytes` of total text.

    `labels` has `doc_id` and `label`; rows in which either is null are ignored. Classes are balanced as far as their
    sizes allow, and texts are never truncated. Rows are sampled by a hash of the id before any text is read, so the
    sample is deterministic and no text is shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} distinct values")
    if not class_counts:
        return empty_table(docs.sparkSession, "text string, label string")

    class_size = F.create_map(*(F.lit(value) for row in class_counts for value in row))[
        F.col("label")
    ]
    expected_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * class_size
    sort_keys = ["rank", "doc_id", "label"]
    sampled = (
        labels.withColumn("rank", expected_rank)
        .where(F.col("rank") < 2 * max_rows)
        .orderBy(sort_keys)
        .limit(max_rows)
    )

    text_bytes = F.octet_length("text")
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", text_or_empty())
    )
    texts = (
        texts.where(text_bytes <= max_bytes // 2)
        .orderBy(*sort_keys, "text")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_keys, "text").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .select("text", "label")
    )


def fit_on_sample(sample: DataFrame, fit: Callable[[pa.Array, list], Model]) -> Model:
    """Deduplicate a `labelled_sample` and call `fit` on it in one task. Only the model is collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = dict.fromkeys(
            row
            for batch in batches
            for row in zip(to_string_list(batch["text"]), batch["label"].tolist())
        )
        model = fit(
            pa.array([text for text, _ in rows], pa.string()),
            [label for _, label in rows],
        )
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    model_rows = (
        sample.coalesce(1)
        .mapInArrow(wrap_arrow_task(sample.sparkSession, fit_partition), "model binary")
        .collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(pa.array([], pa.string()), [])
    )
