"""As-of lookups that return the events nearest to each key's anchor time, including ties.

The nearest time is found by aggregation and the events are then selected with a semi join, so a key's events are never
sorted or collected in one task. Pass `None` for `anchors` if the events already have the anchor time column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup


def first_events(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the earliest events for each key. Events with a null time are ignored, and null keys form one group."""
    timestamped_events = events.filter(F.col(time_col).isNotNull())
    earliest_times = events.groupBy(key).agg(F.min(time_col).alias(time_col))
    return lookup(
        timestamped_events,
        earliest_times,
        [key, time_col],
        "left_semi",
        null_safe=True,
        summary=True,
    )


def first_on_or_after(
    events: DataFrame,
    anchors: DataFrame | None,
    key: str,
    time_col: str,
    anchor_col: str,
) -> DataFrame:
    """Return each key's earliest events on or after its anchor time. `anchors` must have one row per key."""
    return _get_nearest_events(
        events,
        anchors,
        key,
        time_col,
        F.col(time_col) >= F.col(anchor_col),
        F.min(time_col),
    )


def last_before(
    events: DataFrame,
    anchors: DataFrame | None,
    key: str,
    time_col: str,
    anchor_col: str,
) -> DataFrame:
    """Return each key's latest events strictly before its anchor time. `anchors` must have one row per key."""
    return _get_nearest_events(
        events,
        anchors,
        key,
        time_col,
        F.col(time_col) < F.col(anchor_col),
        F.max(time_col),
    )


def _get_nearest_events(
    events: DataFrame,
    anchors: DataFrame | None,
    key: str,
    time_col: str,
    is_eligible: Column,
    time_agg: Column,
) -> DataFrame:
    if anchors is None:
        events = candidates = events.filter(is_eligible)
    else:
        candidates = lookup(events.select(key, time_col), anchors, key).filter(
            is_eligible
        )
    nearest_times = candidates.groupBy(key).agg(time_agg.alias(time_col))
    return lookup(
        events, nearest_times, [key, time_col], "left_semi", summary=True
    ).select(events.columns)
