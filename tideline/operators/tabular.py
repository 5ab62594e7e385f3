"""Parse CSV content stored in a DataFrame column, where each value has its own header.

Spark's CSV reader expects files with a single schema and silently repairs malformed quoting, so the grammar is defined
with regular expressions instead. A field that starts with a quote extends to its closing quote, and a doubled quote
inside it is an escaped quote. Other quotes, backslashes and carriage returns without a line feed are literal text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name, with_columns_evaluated_once

RELEASE_COLUMNS = ["dataset_id", "path", "release_date"]

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def csv_records(content: Column) -> Column:
    """Split CSV text into records, skipping empty lines. Return null on an unclosed quote or text after a closing one."""
    text = F.regexp_replace(content, _BYTE_ORDER_MARK, "")
    records = F.regexp_extract_all(
        text, F.lit(rf"\G({_RECORD_PATTERN})(?:\r?\n|\z)"), 1
    )
    return F.when(
        text.rlike(rf"\A(?:{_RECORD_PATTERN}\r?\n)*+{_RECORD_PATTERN}\z"),
        F.array_remove(records, ""),
    )


def csv_fields(record: Column) -> Column:
    """Split a record from `csv_records` into unquoted fields, preserving whitespace."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with parsed `records`, setting `fault` if the content is missing or malformed."""
    error_reason = F.expr(
        "CASE WHEN content IS NULL THEN 'unavailable' WHEN records IS NULL THEN 'malformed' END"
    )
    return (
        with_columns_evaluated_once(files, records=csv_records(F.col("content")))
        .withColumn("fault", error_reason)
        .drop("content")
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode the output of `parse_csv_files` into one row per `record`, with its `fields` and the `header`.

    `fits` indicates whether the field count matches the header. `record_no` starts at 1 after the header, and records
    with the wrong field count keep their number.
    """
    passthrough_columns = [name for name in parsed.columns if name != "records"]
    with_header = with_columns_evaluated_once(
        parsed, header=csv_fields(F.get("records", 0))
    )
    records = with_header.select(
        *passthrough_columns,
        "header",
        F.posexplode("records").alias("record_no", "record"),
    )
    records = records.where("record_no > 0").withColumn(
        "record_no", F.col("record_no").cast("bigint")
    )
    records = with_columns_evaluated_once(records, fields=csv_fields(F.col("record")))
    return records.withColumn("fits", F.size("fields") == F.size("header"))


def csv_values(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the `content` of staged releases into values (one row per field) and rejected files or records.

    Requires no shuffle.
    """
    parsed = parse_csv_files(files)
    records = explode_records(parsed)
    cells = F.posexplode(F.arrays_zip("header", "fields")).alias("pos", "cell")
    values = records.where("fits").select(*RELEASE_COLUMNS, "record_no", cells)
    rejected = union_by_name(
        parsed.where("fault IS NOT NULL").selectExpr(
            *RELEASE_COLUMNS, "fault AS reason"
        ),
        records.where("NOT fits").selectExpr(
            *RELEASE_COLUMNS, "'field_count' AS reason", "record_no", "record"
        ),
    )
    values = values.selectExpr(
        *RELEASE_COLUMNS,
        "record_no",
        "pos",
        "cell.header AS column_name",
        "cell.fields AS value",
    )
    return values, rejected
