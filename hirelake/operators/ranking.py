"""Value counts and top-N rows per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    named_struct,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from hirelake.functions.common import ColumnOrName
from hirelake.session import get_shuffle_parallelism

_MAX_SALTS = 1024


def count_values(df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    """Return each distinct non-null value as `item`, with its row count `n`."""
    items_df = df.select(value_col).toDF("item")
    return items_df.groupBy("item").agg(count("item").alias("n")).filter("n > 0")


def count_values_by_section(df: DataFrame, sections: Mapping[str, Column]) -> DataFrame:
    """Count the non-null elements of several array columns in one pass, returning `section`, `item` and count `n`."""
    section_map = create_map(
        *(expr for name, items in sections.items() for expr in (lit(name), items))
    )
    sections_df = df.select(explode(section_map).alias("section", "items"))
    items_df = sections_df.select("section", explode("items").alias("item")).filter(
        isnotnull("item")
    )
    return items_df.groupBy("section", "item").agg(count("*").alias("n"))


def top_by_count(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent items, breaking ties by ascending `item`."""
    return counts_df.orderBy(desc("n"), "item").limit(limit)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group with their `rank`. Spark pushes a small limit below the shuffle."""
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col("rank") <= limit)


def collect_by_rank(rank_col: str, value_col: ColumnOrName) -> Column:
    """Aggregate a group's values into an array sorted by `rank_col`. Use only for groups of bounded size."""
    entry = named_struct(lit("rank"), rank_col, lit("value"), value_col)
    return sort_array(collect_list(entry))["value"]


def salted_top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group (up to thousands), with their `rank` and the total `group_size`.

    Salting spreads each group across many tasks, and only the top rows per salt enter the final ranking.
    """
    salt = pmod(
        xxhash64(*order), lit(min(get_shuffle_parallelism(df.sparkSession), _MAX_SALTS))
    )
    salted_window = Window.partitionBy(*keys, "_salt")
    top_per_salt_df = (
        df.withColumn("_salt", salt)
        .withColumns(
            {
                "_place": row_number().over(salted_window.orderBy(*order)),
                "_share": count("*").over(salted_window),
            }
        )
        .filter(col("_place") <= limit)
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum(when(col("_place") == 1, col("_share"))).over(group_window)
    ranked_df = top_per_salt_df.withColumns(
        {
            "rank": row_number().over(group_window.orderBy(*order)),
            "group_size": group_size,
        }
    )
    return ranked_df.filter(col("rank") <= limit).drop("_salt", "_place", "_share")
