"""Deduplicate to one row per key.

Both operators are aggregations, so map-side partial aggregation shuffles only one row per key
from each task, regardless of how often the key occurs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from hirelake.functions.common import ColumnOrName


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return `columns` from each key's first row by `order`, plus `aggregates` over all rows for that key."""
    return _select_row_per_group(min_by, rows, keys, order, columns, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return `columns` from each key's last row by `order`, plus `aggregates` over all rows for that key."""
    return _select_row_per_group(max_by, rows, keys, order, columns, aggregates)


def _select_row_per_group(
    select_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    selected_row = select_fn(
        struct(*(name for name in columns if name not in keys)), struct(*order)
    )
    extra_aggs = [column.alias(name) for name, column in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(selected_row.alias("_chosen"), *extra_aggs)
        .select(*keys, "_chosen.*", *aggregates)
    )
