"""Compute exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from hirelake.operators.ordered import (
    group_total,
    compute_window_measures,
    running_total,
)
from hirelake.storage import pin


def describe_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count (`rows`), non-null count (`values`), `mean` and interpolated `quantiles`.

    Spark's built-in exact percentile holds all distinct values of a group in one buffer. To avoid that,
    this counts each distinct value first and derives ranks from the cumulative counts.
    """
    counts_df = pin(
        df.groupBy(*keys, value_col).agg(
            count("*").alias("rows"), count(value_col).alias("values")
        )
    )
    ranked_df = compute_window_measures(
        counts_df,
        keys,
        [value_col],
        reached=running_total("values"),
        size=group_total("values"),
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("reached") > position, col(value_col)))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("size") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    return ranked_df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        try_divide(F.sum(col(value_col) * col("values")), F.sum("values")).alias(
            "mean"
        ),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
