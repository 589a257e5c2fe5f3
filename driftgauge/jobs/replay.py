"""Replay history in order, for backtests where an action in one week affects all later weeks."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from driftgauge.session import materialize

# Weeks evaluated per Spark job. If one triggers an action, the job's work on later weeks is wasted.
LOOKAHEAD_WEEKS = 8


class ReplaySegment(NamedTuple):
    """The replayed weeks, the last one's row if it triggered an action, and the remaining weeks."""

    weeks: DataFrame
    action: Row | None
    remaining: Sequence[int]


def replay_until_action(
    rows: DataFrame,
    weeks: Sequence[int],
    compute_metrics: Callable[[DataFrame], DataFrame],
    flag_actions: Callable[[DataFrame], DataFrame],
) -> ReplaySegment:
    """Replay ``weeks`` in order, up to and including the first that triggers an action.

    ``compute_metrics`` aggregates its input to one row per week. ``flag_actions`` adds the boolean
    ``act`` column to all weeks evaluated so far.
    """
    metric_dfs = []
    for start in range(0, len(weeks), LOOKAHEAD_WEEKS):
        chunk = weeks[start : start + LOOKAHEAD_WEEKS]
        metric_dfs.append(
            materialize(
                compute_metrics(rows.filter(col("week").between(chunk[0], chunk[-1])))
            )
        )
        flagged_df = flag_actions(reduce(DataFrame.unionByName, metric_dfs))
        action = flagged_df.filter("act").orderBy("week").first()
        if action is not None:
            remaining_weeks = [week for week in weeks if week > action.week]
            return ReplaySegment(
                flagged_df.filter(col("week") <= action.week), action, remaining_weeks
            )
    return ReplaySegment(flagged_df, None, [])
