"""Skew-tolerant running aggregates and lag/lead values over ordered groups.

A window function processes each group in a single task. `split_skewed_groups` range-partitions oversized
groups into consecutive slices. `with_window_measures` then evaluates each slice independently and adjusts
the results using one summary row derived from the preceding and following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from hirelake.operators.balance import detect_skewed_keys
from hirelake.operators.frames import union_all
from hirelake.session import get_shuffle_parallelism
from hirelake.storage import pin

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over `column` that can be computed from per-slice partial results.

    `within_slice` computes a row's value within its own slice. `slice_summary` aggregates a slice to one
    value, `from_other_slices` derives each slice's adjustment from those summaries, and `combine` applies it.
    """

    column: str
    within_slice: Callable[[str, WindowSpec], Column]
    slice_summary: Callable[[str, Column], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(column: str) -> WindowMeasure:
    """Return a measure for the group's cumulative sum, including the current row."""
    return _sum_measure(column, Window.currentRow)


def group_total(column: str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    return _sum_measure(column, Window.unboundedFollowing)


def running_min(column: str) -> WindowMeasure:
    """Return a measure for the group's cumulative minimum, including the current row."""

    def build_min_fn(frame_end: int) -> Callable[[str, WindowSpec], Column]:
        return lambda name, window: F.min(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(
        column,
        within_slice=build_min_fn(Window.currentRow),
        slice_summary=lambda name, _: F.min(name),
        from_other_slices=build_min_fn(-1),
        combine=least,
    )


def previous_non_null(column: str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return _neighbour_measure(column, "lag", max_by)


def next_non_null(column: str) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return _neighbour_measure(column, "lead", min_by)


def compute_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each of `measures`, partitioned by `keys` and sorted by `order`.

    `rows` is evaluated more than once, so materialize it with `pin` first if it is expensive to compute.
    """
    return union_all(
        with_window_measures(part, keys, order, **measures)
        for part in split_skewed_groups(rows, keys, order)
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[DataFrame]:
    """Split `rows` for `with_window_measures` into non-skewed groups and, if any, range-partitioned skewed groups."""
    is_skewed = detect_skewed_keys(rows, keys)
    return (
        [rows]
        if is_skewed is None
        else [
            rows.filter(~is_skewed),
            _range_partition(rows.filter(is_skewed), [*keys, *order]),
        ]
    )


def with_window_measures(
    part: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add `measures` to one DataFrame returned by `split_skewed_groups`, which may have been filtered since."""
    is_sliced = _SLICE_COLUMN in part.columns
    partition_cols = [*keys, _SLICE_COLUMN] if is_sliced else keys
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    windowed_df = part.withColumns(
        {
            name: measure.within_slice(measure.column, window)
            for name, measure in measures.items()
        }
    )
    if not is_sliced:
        return windowed_df

    # There is at most one skewed group and one range boundary per task, so at most two summary rows per task.
    summaries_df = part.groupBy(*partition_cols).agg(
        *(
            measure.slice_summary(measure.column, struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    adjustments = struct(
        *(
            measure.from_other_slices(name, summary_window).alias(name)
            for name, measure in measures.items()
        )
    )
    adjustments_df = summaries_df.select(
        struct(*partition_cols).alias("_cell"), adjustments.alias("_carry")
    )
    adjusted_cols = {
        name: measure.combine(col(name), col("_carry")[name])
        for name, measure in measures.items()
    }
    joined_df = windowed_df.join(
        broadcast(adjustments_df), struct(*partition_cols) == col("_cell"), "left"
    )
    return joined_df.withColumns(adjusted_cols).drop("_cell", "_carry")


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result before two query plans depend on them.
    partitioned_df = rows.repartitionByRange(
        get_shuffle_parallelism(rows.sparkSession), *order
    )
    return pin(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _sum_measure(column: str, frame_end: int) -> WindowMeasure:
    def sum_over_window(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(
        column,
        within_slice=sum_over_window,
        slice_summary=lambda name, _: F.sum(name),
        from_other_slices=lambda name, window: sum_over_window(name, window)
        - col(name),
        combine=lambda partial_sum, adjustment: partial_sum + adjustment,
    )


def _neighbour_measure(
    column: str, function_name: str, boundary_agg: Callable[[str, Column], Column]
) -> WindowMeasure:
    def find_nearest_non_null(name: str, window: WindowSpec) -> Column:
        return expr(f"{function_name}(`{name}`) IGNORE NULLS").over(window)

    return WindowMeasure(
        column,
        within_slice=find_nearest_non_null,
        slice_summary=lambda name, sort_key: boundary_agg(
            name, when(isnotnull(name), sort_key)
        ),
        from_other_slices=find_nearest_non_null,
        combine=coalesce,
    )
