"""Compact row keys for documents, so per-document results can be shuffled and joined without the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.joins import anti_join_wide_rows
from tideline.sources.staging import stage

ROW_KEY_COLUMN = "row"


def row_key() -> Column:
    """Return a struct of the id and text hash, usable as a join key even if ids are null or shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        ROW_KEY_COLUMN
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` is in `excluded_keys`, preserving all columns."""
    keyed = docs.select(row_key(), F.struct("*").alias("document"))
    return anti_join_wide_rows(
        keyed, stage(excluded_keys.select(ROW_KEY_COLUMN)), [ROW_KEY_COLUMN]
    ).select("document.*")
