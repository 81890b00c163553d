"""As-of join: match each row to the nearest event with the same key, without a range join.

A range join would pair every row of a hot key with every one of its events. Instead, both sides
are unioned into one timeline per key, and a running aggregate carries the nearest event forward.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.running import agg_preceding, with_window_columns

MATCH_COLUMN = "match"

_TIMELINE_COLUMNS = ("_moment", "_is_event", "_spread")


def with_nearest_event(
    rows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_id: str,
    row_time: str,
    event_time: str,
    direction: Literal["before", "after"],
    max_distance: int | None = None,
) -> DataFrame:
    """Add `match`: the nearest event strictly before or after each row, or null if there is none.

    The match is a struct of the event's columns other than `key`. Timestamp ties are broken by
    those columns in order, taking the maximum for "before" and the minimum for "after".
    Null keys never match.
    """
    sign, agg_fn = {"before": (1, F.max), "after": (-1, F.min)}[direction]
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    time_col, is_event_col, salt_col = _TIMELINE_COLUMNS

    # Rows sort before events with the same timestamp, so they do not match them. The hash is a
    # salt that lets a hot timestamp be split across slices.
    left_df = rows.withColumns(
        {
            time_col: sign * F.col(row_time),
            is_event_col: F.lit(0),
            salt_col: F.hash(row_id),
        }
    )
    right_df = events.where(F.col(key).isNotNull()).select(
        key,
        (sign * F.col(event_time)).alias(time_col),
        F.lit(1).alias(is_event_col),
        F.hash(event_time, *payload_cols).alias(salt_col),
        F.struct(event_time, *payload_cols).alias("_event"),
    )
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)
    matched_df = with_window_columns(
        timeline,
        [key],
        _TIMELINE_COLUMNS,
        **{MATCH_COLUMN: agg_preceding(agg_fn, F.col("_event"))},
    )

    match = F.col(MATCH_COLUMN)
    if max_distance is not None:
        match = F.when(
            F.abs(match[event_time] - F.col(row_time)) <= max_distance, match
        )
    return matched_df.where(F.col(is_event_col) == 0).select(
        *rows.columns, match.alias(MATCH_COLUMN)
    )
