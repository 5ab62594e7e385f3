"""Helpers for building small synthetic test corpora from random syllables."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ko mi nu fe ga ve zo ki ju wa he".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row node root size rank label digest locator rest document matches turns part _key _word".split()


def words(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        word + "." * (i % 9 == 8)
        for i, word in enumerate(words(seed, num_words, syllables))
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, adding extra columns to expose column name collisions in operators."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    ).coalesce(2)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))
