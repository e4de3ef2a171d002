"""Build the curated postings table, deduplicated across the API and web sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit

from hirelake.catalog import named_query
from hirelake.functions.dates import to_utc_date
from hirelake.functions.labels import warehouse_contract
from hirelake.lake import Lake
from hirelake.operators.frames import union_all
from hirelake.parallel import run_concurrently
from hirelake.plans.api.enrich import flat_sightings
from hirelake.plans.market.duplicates import (
    MATCHED_OFFER_COLUMNS,
    MATCHED_POSTING_COLUMNS,
    match_sources,
)
from hirelake.plans.web.clean import with_clean_texts, with_description_skills
from hirelake.schemas import API_SOURCE, BOARD_SOURCE
from hirelake.sinks.table import Table
from hirelake.sources.tables import current_offers, get_latest_postings, read_table

PROCESSED_JOBS_SCHEMA = """
    source string, job_key string, title string, company string, location string, contract_type string,
    skills array<string>, seen_on date
"""
PROCESSED_SKILLS_SCHEMA = "source string, job_key string, skill string"
CURATED_POSTINGS_SCHEMA = f"{PROCESSED_JOBS_SCHEMA}, web_copies bigint"

# Maps API offer columns to their web posting equivalents.
_OFFER_COLUMN_MAPPING = {
    "intitule": "title",
    "entreprise": "company",
    "lieu": "location",
    "type_contrat": "contract_type",
    "fetched_at": "collected_at",
}


def curated_table(lake: Lake) -> Table:
    """Return the curated table of postings from both sources."""
    return Table(
        lake.spark,
        lake.curated("postings"),
        CURATED_POSTINGS_SCHEMA,
        partition_by=["source"],
    )


def build_unified_jobs(
    sightings: DataFrame, records: DataFrame, skill_terms: DataFrame
) -> DataFrame:
    """Union the current offers and postings under a common schema, extract their skills and clean them."""
    offers = current_offers(
        flat_sightings(sightings), *_OFFER_COLUMN_MAPPING, "description"
    ).withColumnsRenamed(_OFFER_COLUMN_MAPPING)
    postings = get_latest_postings(
        records, *MATCHED_POSTING_COLUMNS, "contract_type", "description"
    )
    combined = union_all(
        [
            offers.withColumnRenamed("id", "job_key").withColumn(
                "source", lit(API_SOURCE)
            ),
            postings.withColumnRenamed("url", "job_key").withColumn(
                "source", lit(BOARD_SOURCE)
            ),
        ]
    )
    cleaned = with_clean_texts(
        with_description_skills(combined, skill_terms), ("title", "company", "location")
    )
    derived_columns = {
        "contract_type": warehouse_contract("contract_type"),
        "seen_on": to_utc_date("collected_at"),
    }
    return cleaned.withColumns(derived_columns)


def publish_postings(
    sightings: DataFrame, records: DataFrame, skill_terms: DataFrame, lake: Lake
) -> Table:
    """Overwrite the processed jobs and skills tables, and the curated table, which excludes web duplicates."""
    spark = lake.spark
    jobs_table = Table(spark, lake.processed("jobs"), PROCESSED_JOBS_SCHEMA)
    offers = current_offers(flat_sightings(sightings), *MATCHED_OFFER_COLUMNS)
    _, matches = run_concurrently(
        spark,
        lambda: jobs_table.replace(build_unified_jobs(sightings, records, skill_terms)),
        lambda: match_sources(
            offers, get_latest_postings(records, *MATCHED_POSTING_COLUMNS)
        ),
    )
    keys_by_source = create_map(lit(API_SOURCE), "id", lit(BOARD_SOURCE), "url")
    matched_keys = matches.select(explode(keys_by_source).alias("source", "job_key"))
    match_counts = matched_keys.groupBy("source", "job_key").agg(
        count("*").alias("web_copies")
    )
    jobs = jobs_table.read()
    with_counts = jobs.join(match_counts, ["source", "job_key"], "left").fillna(
        {"web_copies": 0}
    )

    curated = curated_table(lake)
    skills_table = Table(spark, lake.processed("skills"), PROCESSED_SKILLS_SCHEMA)
    run_concurrently(
        spark,
        lambda: curated.replace(
            with_counts.filter((col("source") == API_SOURCE) | (col("web_copies") == 0))
        ),
        lambda: skills_table.replace(jobs.withColumn("skill", explode("skills"))),
    )
    return curated


@named_query
def curated_postings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish postings from both sources, excluding web duplicates of API offers, and read them back.

    Analysts need one table in which a vacancy listed on both sources counts once. The API offer is kept, with its
    duplicate count in `web_copies`. The table is partitioned by source and fully overwritten on each run.
    """
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("api_offers", "web_postings", "skill_terms")
    )
    return publish_postings(*inputs, Lake.fresh(spark)).read()
