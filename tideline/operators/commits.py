"""Build new commits: ids, sequence numbers following the branch head, file changes and blobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import byte_size, content_hash
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, StoreState
from tideline.operators.joins import bloom_prefilter
from tideline.operators.ordered import Measure, last_before, scan, sum_before

# The mode of a regular, non-executable file.
FILE_MODE = "100644"


@dataclass(frozen=True)
class NewCommits:
    """Rows to append to the store. `blobs` computes the blobs not yet stored, or is None if the commits add no content.

    If `file_changes` is expensive to compute, `touched` holds a superset of its repos, commits and paths.
    """

    blobs: Callable[[], DataFrame] | None
    file_changes: DataFrame
    commits: DataFrame
    touched: DataFrame | None = None


def derive_commit_id(origin: str, *columns: str) -> Column:
    """Derive a deterministic commit id from `origin` and `columns`, so a restarted job produces the same id."""
    return F.sha2(F.concat(F.lit(origin), F.to_json(F.struct(*columns))), 256)


def chain_commits(
    rows: DataFrame, order: Sequence[str], **extra_measures: Measure
) -> DataFrame:
    """Chain each branch's new commits after its `head_seq` and `head_id`, adding `seq` and `parent_id`.

    Rows without a `commit_id` pass through with nulls.
    """
    is_commit = F.isnotnull("commit_id")
    scanned = scan(
        rows,
        BRANCH_KEY,
        order,
        seq=sum_before(F.when(is_commit, 1)),
        parent_id=last_before("commit_id"),
        **extra_measures,
    )
    return scanned.withColumns(
        {
            "seq": F.when(is_commit, F.expr("head_seq + coalesce(seq, 0) + 1")),
            "parent_id": F.when(is_commit, F.coalesce("parent_id", "head_id")),
        }
    )


def history_rows(
    chained_commits: DataFrame, date_col: str, *extra_columns: str
) -> DataFrame:
    """Build rows for the `commits` table from chained commits with a `message`, an `author_name` and a date column."""
    return chained_commits.where("commit_id IS NOT NULL").selectExpr(
        *BRANCH_KEY,
        "seq",
        "commit_id",
        "parent_id",
        "coalesce(message, '') AS message",
        "author_name",
        f"{date_col} AS author_date",
        *extra_columns,
    )


def to_file_changes(files: DataFrame) -> DataFrame:
    """Build rows for the `file_changes` table."""
    return files.select(
        *COMMIT_KEY, "path", F.lit(FILE_MODE).alias("mode"), "blob_sha", "size"
    )


def with_hash_and_size(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"blob_sha": content_hash("content"), "size": byte_size("content")}
    )


def blob_rows(contents: DataFrame, wanted: DataFrame, store: StoreState) -> DataFrame:
    """Build deduplicated rows for the `blobs` table from the hashed `contents` that are in `wanted` but not yet stored.

    Missing blobs are identified by hash alone, so stored contents are neither read nor shuffled. `wanted` should be
    staged.
    """
    wanted = wanted.select("blob_sha").dropna()
    missing_hashes = wanted.distinct().join(
        store.held_hashes(wanted), "blob_sha", "left_anti"
    )
    candidates = bloom_prefilter(
        contents.select("blob_sha", "size", "content"), missing_hashes, ["blob_sha"]
    )
    return candidates.dropDuplicates(["blob_sha"]).join(missing_hashes, "blob_sha")
