"""Approximate market-wide aggregates, using mergeable sketches to avoid shuffling raw values."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    substring,
)

from hirelake.catalog import named_query
from hirelake.functions.common import null_if_empty
from hirelake.functions.dates import to_utc_date
from hirelake.functions.places import department
from hirelake.functions.text import name_key
from hirelake.sources.tables import current_offers, read_table

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Tracking this many items per label that could reach `min_share` limits the count error to a tenth of that share.
_TRACKED_PER_LABEL = 36

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def estimate_market_reach(sightings: DataFrame) -> DataFrame:
    """Estimate distinct offers and employers per department and month. The `all` period merges monthly sketches."""
    metrics = {"offers": null_if_empty("id"), "employers": name_key("entreprise.nom")}
    month = substring(to_utc_date("fetched_at").cast("string"), 1, 7)
    monthly = sightings.groupBy(
        department("lieu_travail.libelle").alias("department"), month.alias("period")
    ).agg(
        *(
            hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
            for name, column in metrics.items()
        )
    )
    by_period = monthly.withColumn(
        "period", explode(array("period", lit("all")))
    ).groupBy("department", "period")
    return by_period.agg(
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics)
    )


def frequent_competences(sightings: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return competences with an estimated share of mentions of at least `min_share`, using a frequent-items sketch."""
    offers = current_offers(sightings, "competences")
    labels = offers.select(explode(array_compact("competences.libelle")).alias("label"))
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(_TRACKED_PER_LABEL / min_share)
    sketches = (
        labels.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(label, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("mentions"),
        )
    )
    # With no sketches, a grouped aggregation returns no rows, whereas a global one would fail.
    merged = sketches.groupBy(col("mentions") > 0).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
        F.sum("mentions").alias("total_mentions"),
    )
    estimates = merged.select(
        inline("top").alias("competence", "mentions"), "total_mentions"
    )
    return estimates.filter(col("mentions") >= min_share * col("total_mentions"))


@named_query
def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offers and employers per department, by month and over the whole period.

    Distinct counts are not additive across months, but HyperLogLog sketches can be merged. The standard error is
    below one percent.
    """
    return estimate_market_reach(read_table(spark, data_dir, "api_offers"))


@named_query
def approx_top_competences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for competences that make up roughly 0.5% or more of all mentions.

    Competence labels are free text with a long tail, and only the most frequent matter. A fixed-size sketch
    finds them without counting every label.
    """
    return frequent_competences(read_table(spark, data_dir, "api_offers"))
