"""Load-balancing helpers for skewed keys, broadcast joins and under-partitioned inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hirelake.session import get_shuffle_parallelism

# The skew threshold: a single task can comfortably process a group of up to this many rows.
HEAVY_GROUP_ROWS = 10_000

# The maximum number of lookup table rows to broadcast.
BROADCAST_ROWS = 100_000

# The maximum number of dictionary entries to inline as literals in an expression.
LITERAL_ROWS = 2_000


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores, to parallelize expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table, assuming narrow rows. Larger tables fall back to a shuffle join."""
    return broadcast(lookup) if _is_small(lookup) else lookup


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows that a later join would not match in `keys_df`, before expensive processing of wide rows.

    The filter is skipped if `keys_df` is too large to broadcast, as a shuffle would cost more than it saves.
    """
    return (
        rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if _is_small(keys_df)
        else rows
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if there are few enough to inline as literals; otherwise return None."""
    rows = df.take(LITERAL_ROWS + 1)
    return rows if len(rows) <= LITERAL_ROWS else None


def is_skewed(size: str) -> Column:
    """Check whether the group row count in column `size` exceeds the skew threshold."""
    return col(size) > HEAVY_GROUP_ROWS


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches the skewed groups, or None if there are none.

    Only the largest groups are included, at most one per shuffle task. Any other group is no larger
    than those, so it holds less than one task's even share of the rows.
    """
    key_hash = xxhash64(*keys)
    skewed_counts = (
        rows.groupBy(key_hash.alias("group")).count().filter(is_skewed("count"))
    )
    largest_groups = skewed_counts.orderBy(desc("count")).take(
        get_shuffle_parallelism(rows.sparkSession)
    )
    return (
        key_hash.isin([row["group"] for row in largest_groups])
        if largest_groups
        else None
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup with one row per join key, salting skewed keys with a hash of `salt_by`.

    Adaptive query execution splits skewed joins automatically, but not if one side was just aggregated on
    the join keys, as such a lookup usually is. Only the lookup rows of skewed keys are replicated.
    """
    is_skewed_key = detect_skewed_keys(rows, join_keys)
    if is_skewed_key is None:
        return rows.join(lookup, list(join_keys), how)
    num_salts = (
        when(is_skewed_key, get_shuffle_parallelism(rows.sparkSession))
        .otherwise(1)
        .cast("bigint")
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _is_small(rows: DataFrame) -> bool:
    return rows.offset(BROADCAST_ROWS).isEmpty()
