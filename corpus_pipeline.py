"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and pack documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory containing the labels and
the benchmark. All stages except the last filter rows without changing the columns, and return an empty DataFrame
for empty input. See each operator's docstring for how it handles null IDs and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tideline.llm.batches import shrink_executor_heaps
from tideline.llm.decontamination import drop_contaminated
from tideline.llm.exact_duplicates import drop_exact_duplicates
from tideline.llm.near_duplicates import drop_near_duplicates
from tideline.llm.packing import pack_documents, build_piece_manifest
from tideline.llm.reports import END_OF_DOCUMENT, read_table, toxicity_model
from tideline.sources.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    shrink_executor_heaps(spark)
    return docs.where(toxicity_model(spark, sf_dir).score() < 0.5)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per cluster at 80% five-word shingle similarity. Texts without words are kept."""
    shrink_executor_heaps(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    shrink_executor_heaps(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document piece with its position.

    An empty text is encoded as a single end-of-document token.
    """
    shrink_executor_heaps(spark)
    return build_piece_manifest(pack_documents(docs, END_OF_DOCUMENT))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
