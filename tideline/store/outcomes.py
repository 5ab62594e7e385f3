"""The request outcome log, which makes every request job idempotent.

Outcomes are saved in the same atomic batch as the branch updates they describe. A request that has an outcome, whether
accepted or rejected, is never reprocessed. `source` is the originating log (`write` or `branch`), or `merge` for
merging a pull request, which is tracked separately from opening it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.joins import semi_join, anti_join, bloom_prefilter
from tideline.sources.output import Write
from tideline.store.layout import append
from tideline.store.workspace import Workspace

TABLE = "request_outcomes"


def read_outcomes(workspace: Workspace, source: str) -> DataFrame:
    return workspace[TABLE].where(F.col("source") == source)


def get_pending_requests(
    workspace: Workspace, source: str, requests: DataFrame
) -> DataFrame:
    if not workspace.has(TABLE):
        return requests
    return anti_join(
        requests, _get_candidate_outcomes(workspace, source, requests), ["request_id"]
    )


def all_processed(workspace: Workspace, source: str, requests: DataFrame) -> bool:
    """Return whether every request already has an outcome, in which case the job can skip reading the store."""
    return (
        workspace.has(TABLE)
        and get_pending_requests(workspace, source, requests).isEmpty()
    )


def answers(workspace: Workspace, source: str, requests: DataFrame) -> DataFrame:
    return semi_join(
        _get_candidate_outcomes(workspace, source, requests), requests, ["request_id"]
    )


def record(
    workspace: Workspace, outcomes: DataFrame, source: str | None = None
) -> Write:
    """Build a write that appends `outcomes` to the log. Omit `source` if they already have that column."""
    df = outcomes if source is None else outcomes.withColumn("source", F.lit(source))
    return append(
        TABLE, workspace.conform(TABLE, df), exclusive=["source", "request_id"]
    )


def _get_candidate_outcomes(
    workspace: Workspace, source: str, requests: DataFrame
) -> DataFrame:
    return bloom_prefilter(
        read_outcomes(workspace.about(requests.select("request_id")), source),
        requests,
        ["request_id"],
    )
