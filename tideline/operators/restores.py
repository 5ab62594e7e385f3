"""Roll branches back to a tagged version with a new commit, so that the reverted history remains readable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators import history
from tideline.operators.commits import (
    FILE_MODE,
    NewCommits,
    derive_commit_id,
    history_rows,
)
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, skew_join, bloom_prefilter
from tideline.operators.ordered import aggregate
from tideline.operators.sync import AUTHOR
from tideline.sources.staging import stage

RESTORE_MESSAGE = "revert: restore the files of %s"


def get_latest_tags(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Return `tag`, `tag_seq`, `head_seq` and `head_id` for each branch that has commits after its latest tag.

    A tag's position is the first history row with its commit. Ties go to the tag whose name sorts last.
    """
    head = F.max(F.expr("struct(seq AS head_seq, commit_id AS head_id)")).alias("head")
    tag_positions = aggregate(
        lookup(commits, tags, COMMIT_KEY),
        [*BRANCH_KEY, "tag"],
        F.min("seq").alias("tag_seq"),
        head,
    )
    latest_tag = F.expr(
        "max(struct(tag_seq, tag)) FILTER (WHERE tag IS NOT NULL) AS target"
    )
    branches = aggregate(
        tag_positions, BRANCH_KEY, latest_tag, F.max("head").alias("head")
    )
    return branches.select(*BRANCH_KEY, "target.*", "head.*").where(
        "tag_seq < head_seq"
    )


def plan_restores(commits: DataFrame, tags: DataFrame, changes: DataFrame) -> DataFrame:
    """Return files whose `old_sha` at the head differs from `new_sha` at the latest tag, with the restore `commit_id`.

    The result is staged, and has the columns of `get_latest_tags` and the `size` and `mode` of the restored file.
    """
    commits = commits.select(*COMMIT_KEY, "branch", "seq")
    latest_tags = stage(get_latest_tags(commits, tags))
    branch_commits = skew_join(
        commits, latest_tags.select(*BRANCH_KEY, "tag_seq"), BRANCH_KEY
    )
    file_versions = aggregate(
        history.change_log(
            branch_commits,
            bloom_prefilter(changes, latest_tags, ["repo"]),
            "size",
            "mode",
            "tag_seq",
        ),
        FILE_KEY,
        F.expr("max_by(blob_sha, seq) AS old_sha"),
        F.expr(
            "max_by(struct(blob_sha AS new_sha, size, mode), seq) FILTER (WHERE seq <= tag_seq) AS tagged"
        ),
    )
    changed_files = file_versions.select(*FILE_KEY, "old_sha", "tagged.*").where(
        "NOT old_sha <=> new_sha"
    )
    restore_columns = {
        "commit_id": derive_commit_id(
            "restore", *BRANCH_KEY, "head_seq", "head_id", "tag"
        ),
        "size": F.expr("IF(new_sha IS NULL, NULL, size)"),
        "mode": F.coalesce("mode", F.lit(FILE_MODE)),
    }
    return stage(
        skew_join(changed_files, latest_tags, BRANCH_KEY).withColumns(restore_columns)
    )


def build_restore_commits(restore_plan: DataFrame) -> NewCommits:
    """Build one commit per branch in `plan_restores`. No blobs are added, as the content is already stored."""
    commits = restore_plan.select(
        *COMMIT_KEY, "branch", "tag", "head_seq", "head_id"
    ).distinct()
    commit_columns = {
        "seq": F.col("head_seq") + 1,
        "parent_id": F.col("head_id"),
        "message": F.format_string(RESTORE_MESSAGE, "tag"),
        "author_name": F.lit(AUTHOR),
        "now": F.expr("convert_timezone('UTC', localtimestamp())"),
    }
    changes = restore_plan.selectExpr(
        *COMMIT_KEY, "path", "mode", "new_sha AS blob_sha", "size"
    )
    return NewCommits(
        None, changes, history_rows(commits.withColumns(commit_columns), "now")
    )
