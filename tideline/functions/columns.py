"""Small helpers for building expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a regular column's expression into every pushed-down filter, which would parse the same JSON
    document several times. Generator output is never inlined.
    """
    record = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def null_unless(condition: Column, *column_names: str) -> list[Column]:
    """Return the named columns, set to null unless the condition is true."""
    return [F.when(condition, F.col(name)).alias(name) for name in column_names]


def is_success(http_status: ColumnOrName) -> Column:
    """Check whether an HTTP status is 2xx. A null status (no response) returns false."""
    return F.coalesce(as_column(http_status).between(200, 299), F.lit(False))
