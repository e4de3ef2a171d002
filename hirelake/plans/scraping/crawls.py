"""Job board search result pages: link extraction, pagination and fetch backlogs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from hirelake.catalog import named_query
from hirelake.functions.dates import DAY_MICROS
from hirelake.functions.urls import to_absolute_url, search_url
from hirelake.operators.balance import salted_join
from hirelake.operators.frames import unnest
from hirelake.operators.picks import first_per_key, last_per_key
from hirelake.pages.selectors import all_texts, attribute_values, parse_fetched_pages
from hirelake.plans.web.searches import SEARCH
from hirelake.sources.tables import read_table, read_repartitioned_table
from hirelake.storage import pin

PAGE_LIMIT = 10

POSTING_LINK_SELECTOR = "a[href*='/companies/'][href*='/jobs/']"
PAGINATION_SELECTORS = ("[class*='Pagination']", "[class*='pagination']")


def read_result_pages(search_pages: DataFrame) -> DataFrame:
    """Parse each fetched result page into its distinct posting `links` and the `last_page` in its pagination."""
    links = transform(
        attribute_values(POSTING_LINK_SELECTOR, "href"),
        lambda href: to_absolute_url(href, "url"),
    )
    # Cast to double so page numbers of any length compare correctly with the page limit.
    page_numbers = transform(
        concat(*map(all_texts, PAGINATION_SELECTORS)),
        lambda text: when(text.rlike(r"\A\d+\z"), text.cast("double")),
    )
    columns = {"links": array_distinct(links), "last_page": array_max(page_numbers)}
    return (
        parse_fetched_pages(
            search_pages, [POSTING_LINK_SELECTOR, *PAGINATION_SELECTORS]
        )
        .withColumns(columns)
        .drop("page")
    )


def extract_links(search_pages: DataFrame) -> DataFrame:
    """Return one row per fetched result page and posting link, with the link in `url`."""
    return unnest(read_result_pages(search_pages), "links", "url")


def get_crawl_searches(search_pages: DataFrame) -> DataFrame:
    """Return each crawl's search parameters, the `url` of its first fetch and its `started_at` timestamp."""
    order_by = ["fetched_at", "page_id"]
    return first_per_key(
        search_pages,
        ["crawl_id"],
        order_by,
        [*SEARCH, "url"],
        started_at=F.min("fetched_at"),
    )


def build_crawl_log(search_pages: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Return one row per crawl and page with its `attempts`, `links`, `outcome` and the crawl's `planned_pages`.

    Uses the latest successful fetch of each page. The planned page count comes from the pagination on page 1.
    """
    keys = ["crawl_id", "page_no"]
    latest = pin(
        last_per_key(
            read_result_pages(search_pages),
            keys,
            ["fetched_at", "page_id"],
            ["links", "last_page"],
        )
    )
    plans = latest.filter(col("page_no") == 1).select(
        "crawl_id",
        least("last_page", lit(page_limit)).cast("int").alias("planned_pages"),
    )
    attempts = search_pages.groupBy(*keys).agg(count("*").alias("attempts"))
    crawl_log = salted_join(attempts, plans, ["crawl_id"], "page_no", "left").join(
        latest.drop("last_page"), keys, "left"
    )
    return crawl_log.fillna({"planned_pages": 0}).withColumn("outcome", _page_outcome())


def links_to_fetch(search_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """Return links that were never fetched successfully, or last fetched over a day before their latest listing."""
    listing_stats = (
        extract_links(search_pages)
        .groupBy("url")
        .agg(
            F.max("fetched_at").alias("last_listed"),
            count_distinct("crawl_id").alias("crawls"),
        )
    )
    fetch_stats = job_pages.groupBy("url").agg(
        F.max(when(isnotnull("html"), col("fetched_at"))).alias("last_fetched"),
        count_if(isnull("html")).alias("failures"),
    )
    is_stale = unix_micros("last_listed") - unix_micros("last_fetched") > DAY_MICROS
    reason = (
        when(isnotnull("last_fetched"), "stale")
        .when(col("failures") > 0, "failed")
        .otherwise("never_tried")
    )
    backlog = (
        listing_stats.join(fetch_stats, "url", "left")
        .fillna({"failures": 0})
        .filter(isnull("last_fetched") | is_stale)
    )
    return backlog.select(
        "url",
        reason.alias("reason"),
        "last_listed",
        "last_fetched",
        "crawls",
        "failures",
    )


def result_pages_to_fetch(
    search_pages: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Return each crawl's missing planned result pages and their URLs. Until page 1 is fetched, only it is planned."""
    crawl_log = build_crawl_log(search_pages, page_limit)
    plans = crawl_log.groupBy("crawl_id").agg(
        greatest(F.max("planned_pages"), lit(1)).alias("last_page")
    )
    crawls = plans.join(get_crawl_searches(search_pages), "crawl_id")
    pages = crawls.withColumn("page_no", explode(sequence(lit(1), "last_page")))
    backlog = (
        pages.join(crawl_log, ["crawl_id", "page_no"], "left")
        .filter(isnull("links"))
        .fillna({"attempts": 0})
    )
    url = search_url("url", "search_query", "search_location", "page_no")
    reason = when(col("attempts") > 0, "failed").otherwise("never_tried")
    return backlog.select(
        "crawl_id", "page_no", url.alias("url"), reason.alias("reason"), "attempts"
    )


@named_query
def search_link_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct posting links from each stored result page.

    These links form the scraper's work queue. URLs are made absolute and their query strings are removed, so
    tracking parameters do not create duplicate postings.
    """
    return extract_links(
        read_repartitioned_table(spark, data_dir, "search_pages")
    ).select("page_id", "url", "crawl_id", "page_no")


@named_query
def search_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's planned page count and the outcome of every result page.

    Useful for diagnosing crawls with few results. The page count comes from the pagination on page 1, capped at
    ten. The outcome is `failed`, `unplanned`, `empty` or `found`.
    """
    crawl_log = build_crawl_log(
        read_repartitioned_table(spark, data_dir, "search_pages")
    )
    link_count = zeroifnull(array_size("links")).cast("bigint").alias("links")
    return crawl_log.select(
        "crawl_id", "page_no", "attempts", link_count, "planned_pages", "outcome"
    )


@named_query
def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posting links that need to be fetched or refetched.

    This is the fetcher's work queue. The reason is `never_tried`, `failed` (every attempt failed) or `stale`
    (listed again more than a day after the last successful fetch).
    """
    return links_to_fetch(
        read_repartitioned_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "job_pages"),
    )


@named_query
def search_page_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages each crawl still needs to fetch, with their request URLs.

    Postings on a missing result page go undiscovered. A planned page is pending if it was `never_tried` or if every
    attempt `failed`.
    """
    return result_pages_to_fetch(
        read_repartitioned_table(spark, data_dir, "search_pages")
    )


def _page_outcome() -> Column:
    return (
        when(isnull("links"), "failed")
        .when(~col("page_no").between(1, col("planned_pages")), "unplanned")
        .when(array_size("links") == 0, "empty")
        .otherwise("found")
    )
