"""Data quality reports, profiling and sampling for extracted and enriched offers."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    flatten,
    inline,
    lit,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from hirelake.catalog import named_query
from hirelake.functions.common import is_non_empty, percent
from hirelake.functions.keywords import KEYWORD_FLAGS
from hirelake.functions.text import shorten
from hirelake.operators.ranking import count_values_by_section, top_per_group
from hirelake.plans.api.enrich import (
    DATE_COLUMNS,
    TEXT_FIELDS,
    enrich_offers,
    flat_sightings,
)
from hirelake.plans.api.etl import API_JOBS_SCHEMA, as_api_jobs
from hirelake.schemas import UNSPECIFIED
from hirelake.sources.tables import first_offers, read_table

log = logging.getLogger(__name__)


def missing_columns(enriched: DataFrame) -> list[str]:
    """Return the warehouse columns that are missing from the offers and would be loaded as null."""
    return [
        name
        for name in StructType.fromDDL(API_JOBS_SCHEMA).fieldNames()
        if name not in enriched.columns
    ]


def build_quality_report(enriched: DataFrame) -> DataFrame:
    """Compute counts and percentages per `section` and `item`, plus mean salaries, in one pass over the offers."""
    if missing := missing_columns(enriched):
        log.warning(
            "The enriched offers lack warehouse columns: %s", ", ".join(missing)
        )

    def build_metric(
        section: str, item: Column, count: Column, amount: Column | None = None
    ) -> Column:
        amount = lit(None).cast("double") if amount is None else amount
        return struct(
            lit(section).alias("section"),
            item.alias("item"),
            count.alias("n"),
            amount.alias("amount"),
        )

    metrics = array(
        build_metric("total", lit("offers"), F.count("*")),
        build_metric("contract", col("contract_type_std"), F.count("*")),
        build_metric("experience", col("experience_level"), F.count("*")),
        *(
            build_metric("technology", lit(flag.removeprefix("has_")), F.sum(flag))
            for flag in KEYWORD_FLAGS
        ),
        *(
            build_metric("salary", lit(name), F.count(name), F.sum(name))
            for name in ("min_salary", "max_salary")
        ),
    )
    # Pre-aggregate by contract type and experience level (at most 50 groups), then sum the partial metrics.
    grouped = enriched.to(StructType.fromDDL(API_JOBS_SCHEMA)).groupBy(
        "contract_type_std", "experience_level"
    )
    report = (
        grouped.agg(metrics.alias("lines"), F.count("*").alias("offers"))
        .agg(
            flatten(collect_list("lines")).alias("lines"),
            F.sum("offers").alias("offers"),
        )
        .select(inline("lines"), "offers")
        .groupBy("section", "item", "offers")
        .agg(
            F.sum("n").alias("n"), try_divide(F.sum("amount"), F.sum("n")).alias("mean")
        )
    )
    return report.select(
        "section", "item", "n", percent(col("n"), col("offers"), 1).alias("pct"), "mean"
    )


def profile_offers(sightings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent contract labels, work locations and skills among the offers."""
    offers = first_offers(
        flat_sightings(sightings), "type_contrat_libelle", "lieu", "competences"
    )
    sections = {
        "contract": array("type_contrat_libelle"),
        "place": array(coalesce("lieu", lit(UNSPECIFIED))),
        "competence": col("competences.libelle"),
    }
    total_offers = (
        sightings.filter(is_non_empty("id")).agg(count_distinct("id")).scalar()
    )
    ranked = top_per_group(
        count_values_by_section(offers, sections),
        ["section"],
        [desc("n"), "item"],
        top_n,
    )
    return ranked.withColumnRenamed("rank", "item_rank").withColumn(
        "total_offers", total_offers
    )


def sample_offers(sightings: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """Return a uniform sample of offers with truncated text. The sample depends only on the ids and the seed."""
    ids = sightings.filter(is_non_empty("id")).select("id").distinct()
    sampled_ids = ids.orderBy(xxhash64(lit(seed), "id"), "id").limit(size)
    offers = first_offers(
        sightings.join(sampled_ids, "id", "left_semi"),
        "intitule",
        "entreprise",
        "description",
    )
    truncated_columns = {
        "entreprise": shorten("entreprise.nom", 100),
        "description": shorten("description", 150),
    }
    return offers.withColumns(truncated_columns)


@named_query
def api_transform_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contract, experience and technology distributions and salary coverage of the enriched offers.

    A sudden shift in these distributions is the first sign that the source changed its wording. Only the first
    sighting of each offer id is counted. Mean salaries mix periods and currencies, so use them only to detect drift.
    """
    sightings = flat_sightings(read_table(spark, data_dir, "api_offers"))
    offers = first_offers(
        sightings, *TEXT_FIELDS, *DATE_COLUMNS, "type_contrat", "salaire"
    )
    return build_quality_report(as_api_jobs(enrich_offers(offers)))


@named_query
def api_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent contract labels, work locations and skills in the extracted offers.

    This profiles an extract before enrichment. Offers are deduplicated by id, values are compared without
    normalization, and every row includes the total offer count for reference.
    """
    return profile_offers(read_table(spark, data_dir, "api_offers"))


@named_query
def offer_sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 1,000 offers for inspection.

    Spot checks reveal problems that aggregates hide. The sample depends only on the ids and a seed, so everyone sees
    the same offers. Long employer names and descriptions are truncated for display.
    """
    return sample_offers(read_table(spark, data_dir, "api_offers"))
