"""Warehouse table of scraped postings, with the same enrichment as API offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, sha2

from hirelake.catalog import named_query
from hirelake.functions.dates import parse_instant, parse_relative_timestamp
from hirelake.functions.labels import experience_level, remote_policy
from hirelake.functions.salary import salary_columns
from hirelake.functions.text import strip_markup, without_placeholder
from hirelake.lake import Lake, generate_batch_id
from hirelake.parallel import run_concurrently
from hirelake.plans.api.enrich import with_keywords
from hirelake.plans.web.clean import (
    accepted_records,
    prepare_records,
    get_rejected_records,
)
from hirelake.schemas import BOARD_SOURCE
from hirelake.sinks.quarantine import quarantine
from hirelake.sinks.table import Table
from hirelake.sources.tables import get_latest_postings, read_table
from hirelake.storage import pin

WEB_JOBS_SCHEMA = """
    url string, id string, title string, company string, location string, contract_type string,
    description_clean string, min_salary double, max_salary double, salary_periodicity string, currency string,
    remote_policy string, experience_level string, published_at timestamp, scrape_date timestamp,
    keyword_count int, has_python int, has_java int, has_javascript int, has_sql int, has_aws int,
    has_machine_learning int, etl_timestamp timestamp, source string
"""


def web_jobs_table(lake: Lake) -> Table:
    """Return the warehouse table of enriched postings."""
    return Table(lake.spark, lake.warehouse("web_jobs"), WEB_JOBS_SCHEMA, key=["id"])


def enrich_postings(postings: DataFrame) -> DataFrame:
    """Add salary, experience, remote policy, publication time and keywords to raw postings."""
    description = without_placeholder("description")
    published_at = coalesce(
        parse_relative_timestamp("publication_date", "collected_at"),
        parse_instant("publication_date"),
    )
    derived_columns = {
        **salary_columns(without_placeholder("salary")),
        "experience_level": experience_level(description),
        "remote_policy": remote_policy(description),
        "published_at": published_at,
    }
    return with_keywords(
        postings.withColumns(derived_columns), strip_markup(description)
    )


def load_web_jobs(records: DataFrame, lake: Lake, batch_id: str) -> Table:
    """Upsert the latest record for each URL. The id is a hash of the URL, so it is stable across runs."""
    prepared = pin(
        prepare_records(enrich_postings(get_latest_postings(records, *records.columns)))
    )
    accepted = accepted_records(prepared).withColumns(
        {
            "id": sha2("url", 256),
            "description_clean": col("description"),
            "scrape_date": col("scraped_at"),
            "etl_timestamp": current_timestamp(),
            "source": lit(BOARD_SOURCE),
        }
    )
    table = web_jobs_table(lake)
    run_concurrently(
        lake.spark,
        lambda: table.merge(accepted),
        lambda: quarantine(get_rejected_records(prepared), lake, "web_jobs", batch_id),
    )
    return table


@named_query
def web_jobs_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of enriched scraped postings and return its rows.

    Job board postings get the same salary, experience and technology columns as API offers, so the same analysis
    works on both. The table has one row per URL, taken from its latest record.
    """
    return load_web_jobs(
        read_table(spark, data_dir, "web_postings"),
        Lake.fresh(spark),
        generate_batch_id(),
    ).read()
