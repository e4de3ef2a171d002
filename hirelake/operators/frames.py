"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, isnotnull, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def unnest(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode `array_col` into one row per non-null element, stored in `output_col`.

    Use this for arrays that are expensive to compute: with a plain `explode`, Spark may evaluate the
    array a second time just to filter out the empty ones.
    """
    return (
        df.withColumn(output_col, explode_outer(array_col))
        .drop(array_col)
        .filter(isnotnull(output_col))
    )
