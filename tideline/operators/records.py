"""Track a dataset's records across releases, with a validity interval for each value (SCD Type 2).

Records are keyed by their first field and columns are matched by name, so a publisher may reorder either.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.operators import tabular
from tideline.operators.joins import anti_join, skew_join, bloom_prefilter
from tideline.operators.ordered import (
    OrderedGroups,
    aggregate,
    first_after,
    last_before,
    scan,
)
from tideline.sources.staging import stage

_VERSION_KEY = ["dataset_id", "version"]
_RECORD_KEY = [*_VERSION_KEY, "record_key"]
_CELL_KEY = ["dataset_id", "record_key", "column_name"]

# Deduplicate column names: sort cells by name and position, then keep the last cell for each name.
_CELLS_SORTED_BY_NAME = "sort_array(transform(header, (name, pos) -> struct(name AS column_name, pos, fields[pos] AS value)))"
_LAST_CELL_PER_NAME = (
    "filter(cells, (cell, i) -> NOT cell.column_name <=> get(cells, i + 1).column_name)"
)


def record_history(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the value validity intervals and the rejected rows for staged releases with `version` and `content`.

    A release with no valid records is skipped and closes no interval. For duplicate keys, the last record is kept.
    """
    parsed = tabular.parse_csv_files(files)
    records = (
        tabular.explode_records(parsed)
        .where("fits")
        .withColumn("record_key", F.get("fields", 0))
    )
    last_record = F.expr(
        "max_by(struct(record_no, release_date, header, fields), record_no) AS last"
    )
    deduplicated = aggregate(
        records, _RECORD_KEY, last_record, F.count("*").alias("copies")
    )
    deduplicated = stage(deduplicated.select(*_RECORD_KEY, "copies", "last.*"))

    releases = deduplicated.select(*_VERSION_KEY, "release_date").distinct()
    releases = scan(
        releases,
        ["dataset_id"],
        ["version"],
        following=first_after(F.struct("version", "release_date")),
    )
    cells = skew_join(
        deduplicated, releases.drop("release_date"), _VERSION_KEY
    ).withColumn("cells", F.expr(_CELLS_SORTED_BY_NAME))
    cells = cells.selectExpr(
        *_RECORD_KEY, "release_date", "following", f"inline({_LAST_CELL_PER_NAME})"
    ).drop("pos")

    duplicate_keys = deduplicated.where("copies > 1").selectExpr(
        *_RECORD_KEY, "record_no AS last_no"
    )
    superseded = skew_join(
        bloom_prefilter(records, duplicate_keys, _RECORD_KEY),
        duplicate_keys,
        _RECORD_KEY,
    ).where("record_no < last_no")
    release_columns = [*tabular.RELEASE_COLUMNS, "version"]
    rejected = union_by_name(
        anti_join(
            parsed.selectExpr(
                *release_columns, "coalesce(fault, 'no_records') AS reason"
            ),
            releases,
            _VERSION_KEY,
        ),
        superseded.selectExpr(
            *release_columns, "'repeated_key' AS reason", "record_no", "record"
        ),
    )
    return _merge_value_runs(cells), rejected


def _merge_value_runs(cells: DataFrame) -> DataFrame:
    """Merge consecutive releases in which a cell's value is unchanged into one validity interval."""
    in_next_release = "after.version <=> following.version"
    is_run_start = "NOT (before.version <=> version AND before.value <=> value)"
    run_end = F.expr(
        f"""
        IF(following IS NOT NULL AND {in_next_release} AND after.value = value, NULL, struct(
            following.version AS to_version,
            following.release_date AS valid_to,
            CASE WHEN following IS NULL THEN 'current' WHEN {in_next_release} THEN 'changed' ELSE 'removed' END AS ending))"""
    )
    with_adjacent = OrderedGroups.of(cells, _CELL_KEY, ["version"]).measure(
        before=last_before(F.struct("following.version", "value")),
        after=first_after(F.struct("version", "value")),
    )
    run_boundaries = (
        with_adjacent.where(F.expr(is_run_start) | run_end.isNotNull())
        .measure(later_end=first_after(run_end))
        .rows()
    )
    return (
        run_boundaries.where(is_run_start)
        .withColumn("own_end", F.coalesce(run_end, "later_end"))
        .selectExpr(
            *_CELL_KEY,
            "version AS from_version",
            "value",
            "release_date AS valid_from",
            "own_end.*",
        )
    )
