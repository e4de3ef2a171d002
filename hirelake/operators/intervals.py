"""Count and merge intervals without expanding them into one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
)


def count_open_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count intervals per key on each day that one starts or ends. `first_day` and `last_day` are inclusive.

    Each output row has the number of intervals `started`, `ended` and `open` on that `day`. The window
    runs over daily aggregates, so each window partition has at most one row per day.
    """
    boundary_events = inline(
        array(
            struct(
                col("first_day").alias("day"),
                lit(1).alias("started"),
                lit(0).alias("ended"),
            ),
            struct(
                col("last_day").alias("day"),
                lit(0).alias("started"),
                lit(1).alias("ended"),
            ),
        )
    )
    daily_counts_df = (
        intervals_df.select(*keys, boundary_events)
        .groupBy(*keys, "day")
        .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("day")
    return daily_counts_df.withColumn(
        "open",
        F.sum(col("started") - col("ended")).over(cumulative_window) + col("ended"),
    )


def merge_intervals(intervals_df: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Merge each key's intervals (`first_seen`, `last_seen`, `sightings`) that are less than `gap_micros` apart.

    Intervals that start in the same time bucket of width `gap_micros` always merge. They are
    pre-aggregated, so the window processes at most one row per key and bucket.
    """
    merge_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    ]
    start_micros = unix_micros("first_seen")
    bucketed_df = intervals_df.groupBy(
        key, (start_micros - pmod(start_micros, lit(gap_micros))).alias("stretch")
    ).agg(*merge_aggs)

    window = Window.partitionBy(key).orderBy("stretch")
    max_previous_end = F.max(unix_micros("last_seen")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "after_pause", start_micros - max_previous_end >= gap_micros
        )
        .withColumn("spell", count_if("after_pause").over(window))
        .groupBy(key, "spell")
        .agg(*merge_aggs)
        .drop("spell")
    )
