"""Reports across all branches, for stores in which many branches link to the same history.

A linked branch consists of history segments, each covering a `source` branch's own rows `up_to` a seq. Each segment's
result is computed once and then joined to every branch that contains it. Cost therefore scales with the stored history
plus the output, rather than with the number of branches times the length of their history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators import history
from tideline.operators.history import BRANCH_KEY, FILE_KEY
from tideline.operators.joins import (
    lookup,
    semi_join,
    range_join,
    salted_lookup,
    skew_join,
)
from tideline.operators.links import Histories
from tideline.operators.ordered import (
    Measure,
    aggregate,
    last_before,
    last_per_key,
    min_after,
    scan,
    sum_before,
)
from tideline.operators.skew import stage_and_find_hot_keys
from tideline.sources.staging import stage

_SEGMENT_KEY = ["repo", "source", "up_to"]


class HistorySegments:
    """A mapping of branches to their history segments, as rows of repo, `branch`, `source` and `up_to`."""

    def __init__(self, branch_segments: DataFrame):
        self._heirs, self._busy = stage_and_find_hot_keys(
            branch_segments.select("branch", *_SEGMENT_KEY), _SEGMENT_KEY
        )
        self._ends = stage(
            self._heirs.select(*_SEGMENT_KEY).distinct().toDF(*BRANCH_KEY, "at_seq")
        )

    def last_rows(
        self, events: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Return the latest event per segment and `keys`, with `measures` computed over the preceding events."""
        events = history.history_up_to(self._ends, events)
        ranges = scan(
            events,
            [*BRANCH_KEY, *keys],
            ["seq"],
            distinct=True,
            next_seq=min_after("seq"),
            **measures,
        )
        return range_join(ranges, self._ends, BRANCH_KEY).drop("next_seq")

    def hand_down(self, last_rows: DataFrame) -> DataFrame:
        """Fan out `last_rows` to every branch that contains their segment, setting `branch` accordingly."""
        segment_rows = last_rows.withColumnsRenamed(
            {"branch": "source", "at_seq": "up_to"}
        )
        branch_rows = salted_lookup(self._heirs, segment_rows, _SEGMENT_KEY, self._busy)
        return branch_rows.where("seq IS NOT NULL").drop("source", "up_to")


def get_inherited_segments(histories: Histories) -> DataFrame:
    """Return the segments inherited by active branches."""
    return histories.inherited().where("NOT removed").drop("removed")


def inherited_files(
    branch_segments: DataFrame, log: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the latest change per file and segment, as change `log` rows of the inheriting branches."""
    segments = HistorySegments(branch_segments)
    latest_changes = lookup(
        segments.last_rows(log, ["path"]),
        links.selectExpr(*BRANCH_KEY, "true AS is_linked"),
        BRANCH_KEY,
    )
    # A deletion in a source matters only if the source has inherited files itself.
    return segments.hand_down(
        latest_changes.where("blob_sha IS NOT NULL OR is_linked")
    ).select(*log.columns)


def inherited_after_cutoff(branch_segments: DataFrame, log: DataFrame) -> DataFrame:
    """Return each segment's `log` rows after its cutoff (`cut`), or all of its rows if the cutoff is null."""
    source_key = ["repo", "source"]
    points = log.withColumnsRenamed({"branch": "source", "seq": "at_seq"})
    log_starts = points.groupBy(*source_key).agg(F.min("at_seq").alias("beginning"))
    ranges = skew_join(branch_segments, log_starts, source_key).selectExpr(
        *BRANCH_KEY,
        "source",
        "greatest(cut + 1, beginning) AS seq",
        "up_to + 1 AS next_seq",
    )
    ranges = stage(ranges.where("seq < next_seq"))
    lower_bounds = ranges.groupBy(*source_key).agg(F.min("seq").alias("earliest"))
    matched = range_join(
        ranges,
        skew_join(points, lower_bounds, source_key).where("at_seq >= earliest"),
        source_key,
    )
    return matched.withColumn("seq", F.col("at_seq")).select(*log.columns)


def files_at_heads(
    histories: Histories, changes: DataFrame, *columns: str
) -> DataFrame:
    """Return `history.live_files` for all active branches, applying their own changes over their inherited state."""
    if histories.links is None:
        return history.live_files(histories.commits, changes, *columns)
    log = stage(
        history.change_log(histories.marked_rows(), changes, *columns, "living")
    )
    combined_log = log.where("living").unionByName(
        inherited_files(get_inherited_segments(histories), log, histories.links)
    )
    return last_per_key(combined_log.drop("living"), FILE_KEY, ["seq"]).where(
        "blob_sha IS NOT NULL"
    )


def get_effective_changes(
    target_branches: DataFrame, histories: Histories, changes: DataFrame, *columns: str
) -> DataFrame:
    """Return enough of the change log of the staged `target_branches` for each file's latest row to give its state."""
    if histories.links is None:
        return history.change_log(
            semi_join(histories.commits, target_branches, BRANCH_KEY), changes, *columns
        )
    segments = stage(
        histories.with_layers(target_branches.select(*BRANCH_KEY).distinct())
    )
    source_commits = semi_join(
        histories.own_rows(),
        segments.selectExpr("repo", "source AS branch"),
        BRANCH_KEY,
    )
    log = stage(history.change_log(source_commits, changes, *columns))
    inherited = inherited_files(
        segments.where("source != branch"), log, histories.links
    )
    return semi_join(log, target_branches, BRANCH_KEY).unionByName(inherited)


def totals_at_heads(
    histories: Histories,
    events: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    latest_columns: Sequence[str],
) -> DataFrame:
    """Aggregate own and inherited `events` per active branch and `keys`.

    Sums `sum_columns` and takes the last non-null value of `latest_columns`. Each event must belong to a row of
    `Histories.marked_rows`, with at most one event per row and value of `keys`.
    """
    events = stage(events)
    segments = HistorySegments(get_inherited_segments(histories))
    measures = {
        f"earlier_{name}": (sum_before if name in sum_columns else last_before)(name)
        for name in (*sum_columns, *latest_columns)
    }
    segment_totals = segments.last_rows(events, keys, **measures).withColumns(
        {
            **{
                name: F.expr(f"{name} + coalesce(earlier_{name}, 0)")
                for name in sum_columns
            },
            **{name: F.coalesce(name, f"earlier_{name}") for name in latest_columns},
        }
    )
    return aggregate(
        events.where("living").unionByName(
            segments.hand_down(segment_totals).select(*events.columns)
        ),
        [*BRANCH_KEY, *keys],
        *(F.sum(name).alias(name) for name in sum_columns),
        *(
            F.expr(f"max_by({name}, seq) FILTER (WHERE {name} IS NOT NULL) AS {name}")
            for name in latest_columns
        ),
    )
