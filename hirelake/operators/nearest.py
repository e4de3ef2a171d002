"""Nearest-timestamp (as-of) join between two sets of events, without a per-key cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from hirelake.functions.dates import SECOND_MICROS
from hirelake.operators.frames import union_all
from hirelake.operators.ordered import (
    next_non_null,
    compute_window_measures,
    previous_non_null,
    running_min,
    running_total,
)
from hirelake.storage import pin

# Timeline event kinds, in their sort order for equal timestamps.
_OPENS, _TARGET, _PROBE, _CLOSES = range(4)


def join_nearest_in_time(
    probes_df: DataFrame, targets_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Match each probe (`probe`, `key`, `at`) to the nearest target (`target`, `key`, `at`) with the same key.

    Gaps are floored to whole seconds and ties go to the smallest target. The result has `probe`, `target`,
    `gap_seconds` and the number of `candidates` within `max_gap_seconds`. Unmatched probes are dropped.

    Targets, probes and the bounds of each probe's search range are unioned into one timeline per key. A running
    count between the bounds gives the candidate count, and the previous and next targets give the gap. Cost
    scales with the row count, regardless of how many rows share a key or timestamp.
    """
    timeline_df = pin(
        _build_timeline(
            probes_df, targets_df, reach=(max_gap_seconds + 1) * SECOND_MICROS - 1
        )
    ).dropna(subset="key")
    windowed_df = compute_window_measures(
        timeline_df.withColumn("target_at", when(col("kind") == _TARGET, col("at"))),
        ["key"],
        ["at", "kind", "probe"],
        passed=running_total("targets"),
        before=previous_non_null("target_at"),
        after=next_non_null("target_at"),
    )

    def max_for_kind(kind: int, value: Column) -> Column:
        return F.max(when(col("kind") == kind, value))

    gap_seconds = _floor_to_seconds(
        least(col("at") - col("before"), col("after") - col("at"))
    )
    matched_probes_df = (
        windowed_df.filter(col("kind") != _TARGET)
        .groupBy("key", "probe")
        .agg(
            max_for_kind(_PROBE, col("at")).alias("probe_at"),
            max_for_kind(_PROBE, gap_seconds).alias("gap_seconds"),
            (
                max_for_kind(_CLOSES, col("passed"))
                - max_for_kind(_OPENS, col("passed"))
            ).alias("candidates"),
        )
        .filter("candidates > 0")
    )
    return _break_ties(
        matched_probes_df,
        timeline_df.filter(col("kind") == _TARGET).select("key", "at", "target"),
    )


def _build_timeline(
    probes_df: DataFrame, targets_df: DataFrame, reach: int
) -> DataFrame:
    event_micros = unix_micros("at")
    target_events_df = targets_df.groupBy("key", event_micros.alias("at")).agg(
        F.min("target").alias("target"), count("*").alias("targets")
    )
    offsets = {_OPENS: -reach, _PROBE: 0, _CLOSES: reach}
    probe_events = [
        struct((event_micros + offset).alias("at"), lit(kind).alias("kind"))
        for kind, offset in offsets.items()
    ]
    return union_all(
        [
            target_events_df.withColumn("kind", lit(_TARGET)),
            probes_df.select(
                "key", "probe", inline(array(*probe_events)), lit(0).alias("targets")
            ),
        ]
    )


def _break_ties(matched_probes_df: DataFrame, target_events_df: DataFrame) -> DataFrame:
    """Select the smallest target at each probe's gap. Tied targets fall in a one-second range on either side.

    Each range spans the end of one clock second and the start of the next. A running minimum per clock second,
    descending to the range's lower bound and ascending to its upper bound, gives the smallest target in both parts.
    """
    descending = lit(-1).alias("direction")
    ascending = lit(1).alias("direction")
    probe_at = col("probe_at")
    gap_micros = col("gap_seconds") * SECOND_MICROS
    span_micros = SECOND_MICROS - 1
    bounds = []
    for range_start in (probe_at - gap_micros - span_micros, probe_at + gap_micros):
        bounds += [
            struct(range_start.alias("at"), descending),
            struct((range_start + span_micros).alias("at"), ascending),
        ]
    events_df = union_all(
        [
            target_events_df.withColumn(
                "direction", explode(array(descending, ascending))
            ),
            matched_probes_df.select(
                "key", "probe", "gap_seconds", "candidates", inline(array(*bounds))
            ),
        ]
    )
    bucketed_df = pin(
        events_df.withColumns(
            {
                "second": _floor_to_seconds(col("at")),
                "place": col("at") * col("direction"),
            }
        )
    )
    windowed_df = compute_window_measures(
        bucketed_df,
        ["key", "second", "direction"],
        ["place", "probe"],
        smallest=running_min("target"),
    )
    bounds_df = windowed_df.filter(isnotnull("probe"))
    return bounds_df.groupBy("probe", "gap_seconds", "candidates").agg(
        F.min("smallest").alias("target")
    )


def _floor_to_seconds(micros: Column) -> Column:
    return call_function(
        "div", micros - pmod(micros, lit(SECOND_MICROS)), lit(SECOND_MICROS)
    )
