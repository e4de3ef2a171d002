"""End-to-end pipeline: extract raw records from stored crawls, load the warehouse and publish the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, format_string, inline, isnotnull, lit

from hirelake.catalog import named_query
from hirelake.functions.labels import experience_band
from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.balance import prefilter_by_keys, salted_join
from hirelake.operators.picks import last_per_key
from hirelake.pages import recovery
from hirelake.pages.fields import extract_fields
from hirelake.pages.layouts import NAMED_LAYOUT, Layout
from hirelake.plans.market.report import publish_market_report
from hirelake.plans.scraping.crawls import (
    PAGE_LIMIT,
    build_crawl_log,
    get_crawl_searches,
)
from hirelake.plans.staging import LoadCounts
from hirelake.plans.warehouse.tables import Warehouse
from hirelake.plans.web.etl import Outputs, load_records
from hirelake.plans.web.searches import of_searches
from hirelake.schemas import PLACEHOLDERS
from hirelake.sinks.envelopes import (
    envelope_stem,
    land_postings,
    landings,
    read_envelopes,
)
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table, read_repartitioned_table
from hirelake.storage import pin

CRAWLS_ZONE = "web_crawls"
LOAD_ORDER = ["collected_at", "crawl_id", "page_no", "url"]


def extract_posting_records(
    job_pages: DataFrame, layout: Layout = NAMED_LAYOUT
) -> DataFrame:
    """Extract the nine raw record fields from each fetched posting page, filling missing values with placeholders."""
    recovered = extract_fields(job_pages, layout).withColumns(
        {
            "contract_type": recovery.coalesce_candidates(
                recovery.contract_candidates()
            ),
            "description": recovery.coalesce_candidates(
                recovery.description_candidates()
            ),
            "experience": experience_band("experience"),
            "salary": recovery.extract_salary_with_origin()["value"],
            "publication_date": recovery.coalesce_candidates(
                recovery.publication_date_candidates()
            ),
        }
    )
    return recovery.with_repaired_fields(recovered).fillna(PLACEHOLDERS)


def scrape_crawls(
    search_pages: DataFrame,
    job_pages: DataFrame,
    lake: Lake,
    page_limit: int = PAGE_LIMIT,
    keywords: Sequence[str] = (),
    locations: Sequence[str] = (),
    layout: Layout = NAMED_LAYOUT,
) -> None:
    """Join each crawl's links to their posting pages and write one envelope per non-empty crawl to the landing zone.

    Failed fetches are skipped. For crawls already in the landing zone, only new postings are written.
    """
    if keywords or locations:
        search_pages = of_searches(search_pages, keywords, locations)
        job_pages = prefilter_by_keys(
            job_pages, search_pages.select("crawl_id").distinct()
        )
    pages_with_links = build_crawl_log(search_pages, page_limit).filter(
        col("outcome") == "found"
    )
    links = pages_with_links.select(
        "crawl_id", "page_no", explode("links").alias("url")
    )
    fetched_pages = job_pages.filter(isnotnull("html"))
    latest_fetches = last_per_key(
        fetched_pages, ["crawl_id", "url"], ["fetched_at", "page_id"], ["page_id"]
    )
    file_name = format_string("%s_c%d.json", envelope_stem("saved_at"), "crawl_id")
    crawls = (
        get_crawl_searches(search_pages)
        .withColumnRenamed("started_at", "saved_at")
        .withColumn("file_name", file_name)
    )
    # Parsing is expensive, so filter the pages first using only their metadata columns.
    page_keys = pin(links.join(latest_fetches, ["crawl_id", "url"]).drop("url"))
    metadata = salted_join(
        page_keys, crawls.drop("url"), ["crawl_id"], salt_by="page_id"
    ).drop("crawl_id")
    pages = job_pages.join(page_keys.select("page_id"), "page_id", "left_semi")
    records = (
        extract_posting_records(pages, layout)
        .withColumnRenamed("fetched_at", "collected_at")
        .join(metadata, "page_id")
    )
    land_postings(
        records, ["page_no", "url"], [*LOAD_ORDER, *PLACEHOLDERS], lake, CRAWLS_ZONE
    )


def read_scraped_records(lake: Lake) -> DataFrame:
    """Read the posting records of all crawls in the landing zone."""
    return read_envelopes(lake, CRAWLS_ZONE).select(inline("jobs"))


def load_crawls(
    skill_terms: DataFrame, lake: Lake, batch_id: str, outputs: Outputs
) -> LoadCounts:
    """Incrementally clean and load the landed records not yet in the warehouse, in fetch order.

    Late-arriving data must not overwrite newer crawls, so everything from the earliest new ingest date is reprocessed.
    """
    watermark_table = Table(
        lake.spark, lake.raw(f"{CRAWLS_ZONE}_loaded"), "landing int"
    )
    watermark = max(
        (row.landing for row in watermark_table.read().collect()), default=0
    )
    latest_landing = max(
        (landing.number for landing in landings(lake, CRAWLS_ZONE)), default=0
    )
    envelopes = read_envelopes(lake, CRAWLS_ZONE)
    if watermark:
        min_ingest_date = (
            read_envelopes(lake, CRAWLS_ZONE, after=watermark)
            .agg(F.min("ingest_date"))
            .first()[0]
        )
        envelopes = envelopes.filter(col("ingest_date") >= lit(min_ingest_date))
    counts = load_records(
        envelopes.select(inline("jobs")),
        LOAD_ORDER,
        skill_terms,
        lake,
        "crawls",
        batch_id,
        outputs,
    )
    if outputs.warehouse:
        watermark_table.replace(
            lake.spark.range(1, numPartitions=1).select(
                lit(latest_landing).alias("landing")
            )
        )
    return counts


@named_query
def web_scrape_run(
    spark: SparkSession, data_dir: str, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Extract raw posting records from the stored crawls, write them to the landing zone and read them back.

    Runs the scraper offline, without a browser. Each link on a planned result page is joined to the latest successful
    fetch of that URL in the same crawl. Fields that cannot be recovered are filled with placeholders.
    """
    lake = Lake.fresh(spark)
    scrape_crawls(*_read_crawl_tables(spark, data_dir), lake, page_limit)
    fetched_at = col("collected_at").alias("fetched_at")
    return read_scraped_records(lake).select(
        "crawl_id", "page_no", "url", fetched_at, *PLACEHOLDERS
    )


@named_query
def scrape_load_report(
    spark: SparkSession, data_dir: str, page_limit: int = 3
) -> DataFrame:
    """Scrape the stored crawls, load them into the warehouse and return the resulting market report.

    Runs the job board pipeline end to end. Each stage reads the persisted output of the previous one, so stages
    can also be run individually from the CLI.
    """
    warehouse = Warehouse.fresh(spark, data_dir)
    lake = warehouse.lake
    scrape_crawls(*_read_crawl_tables(spark, data_dir), lake, page_limit)
    load_crawls(
        read_table(spark, data_dir, "skill_terms"),
        lake,
        generate_batch_id(),
        Outputs(warehouse),
    )
    return publish_market_report(*warehouse.read(), lake)


def _read_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_repartitioned_table(
        spark, data_dir, "search_pages"
    ), read_repartitioned_table(spark, data_dir, "job_pages")
