"""Tests comparing the scraping queries with a page-by-page Python reference implementation."""

import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import quote, urlencode

import pytest

from hirelake.plans.scraping import crawls, postings, run
from hirelake.schemas import TABLE_SCHEMAS
from hirelake.sources.tables import read_table
from hirelake.statements import statement
from tests import plain_scraper
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_fetched_pages(folder, table_name):
    return [
        page
        for page in read_stored_rows(folder, table_name)
        if page["html"] is not None
    ]


@pytest.mark.parametrize(
    ("query", "part"),
    [(postings.page_field_extract, "fields"), (postings.page_title_company, "names")],
)
def test_extracted_fields_and_repaired_names_match_reference(
    spark, folder, query, part
):
    pages = read_fetched_pages(folder, "job_pages")
    expected = [
        {"page_id": page["page_id"], **plain_scraper.parse_posting(page)[part]}
        for page in pages
    ]
    assert_same_rows(collect_rows(query(spark, folder)), expected)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (postings.page_description_pick, "description"),
        (postings.page_location_recover, "location"),
        (postings.page_contract_recover, "contract_type"),
        (postings.page_salary_scan, "salary"),
        (postings.page_publication_time, "publication_date"),
    ],
)
def test_recovered_field_and_source_match_reference(spark, folder, query, column):
    pages = read_fetched_pages(folder, "job_pages")
    parsed = {
        page["page_id"]: plain_scraper.parse_posting(page)["found"][column]
        for page in pages
    }
    expected = [
        {"page_id": page_id, column: value, "found_by": source}
        for page_id, (value, source) in parsed.items()
    ]
    assert_same_rows(collect_rows(query(spark, folder)), expected)


def test_link_extraction_matches_reference(spark, folder):
    expected = [
        {
            "url": url,
            **{name: page[name] for name in ("page_id", "crawl_id", "page_no")},
        }
        for page in read_fetched_pages(folder, "search_pages")
        for url in plain_scraper.links(page)
    ]
    assert_same_rows(collect_rows(crawls.search_link_harvest(spark, folder)), expected)


def test_crawl_log_matches_reference(spark, folder):
    log_entries = plain_scraper.build_crawl_log(
        read_stored_rows(folder, "search_pages"), limit=10
    )
    expected = [entry | {"links": len(entry["links"])} for entry in log_entries]
    assert_same_rows(collect_rows(crawls.search_crawl_log(spark, folder)), expected)


def test_crawl_backlog_matches_reference(spark, folder):
    listings = [
        page | {"url": url}
        for page in read_fetched_pages(folder, "search_pages")
        for url in plain_scraper.links(page)
    ]
    attempts = plain_scraper.group_rows(read_stored_rows(folder, "job_pages"), "url")
    expected = []
    for key, pages in plain_scraper.group_rows(listings, "url").items():
        last_listed, page = max(
            page["fetched_at"] for page in pages
        ), plain_scraper.get_latest_fetch(attempts[key])
        failures = sum(attempt["html"] is None for attempt in attempts[key])
        if not page or last_listed - page["fetched_at"] > timedelta(hours=24):
            timestamps = {
                "last_listed": last_listed,
                "last_fetched": page and page["fetched_at"],
            }
            counts = {
                "crawls": len({page["crawl_id"] for page in pages}),
                "failures": failures,
            }
            reason = "stale" if page else "failed" if failures else "never_tried"
            expected.append({"url": key[0], "reason": reason, **timestamps, **counts})
    assert_same_rows(collect_rows(crawls.crawl_backlog(spark, folder)), expected)


def test_search_page_backlog_matches_reference(spark, folder):
    attempts = read_stored_rows(folder, "search_pages")
    planned_pages = {
        entry["crawl_id"]: entry["planned_pages"]
        for entry in plain_scraper.build_crawl_log(attempts, limit=10)
    }
    expected = []
    for (crawl_id,), pages in plain_scraper.group_rows(attempts, "crawl_id").items():
        first_fetch = min(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
        for page_no in range(1, max(planned_pages[crawl_id], 1) + 1):
            responses = [page["html"] for page in pages if page["page_no"] == page_no]
            if all(html is None for html in responses):
                params = {
                    "query": first_fetch["search_query"],
                    "aroundQuery": first_fetch["search_location"],
                    "page": page_no,
                }
                query = urlencode(
                    {name: value for name, value in params.items() if value},
                    quote_via=quote,
                )
                row = {
                    "crawl_id": crawl_id,
                    "page_no": page_no,
                    "url": f"{first_fetch['url'].split('?')[0]}?{query}",
                }
                expected.append(
                    row
                    | {
                        "reason": "failed" if responses else "never_tried",
                        "attempts": len(responses),
                    }
                )
    assert_same_rows(collect_rows(crawls.search_page_backlog(spark, folder)), expected)


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_scrape_run_matches_reference(spark, folder):
    expected = plain_scraper.scrape(
        read_stored_rows(folder, "search_pages"),
        read_stored_rows(folder, "job_pages"),
        limit=10,
    )
    assert_same_rows(collect_rows(run.web_scrape_run(spark, folder)), list(expected))


def test_end_to_end_scrape_report_matches_reference(spark, folder, tmp_path):
    tables = {name: read_stored_rows(folder, name) for name in TABLE_SCHEMAS}
    scraped = plain_scraper.scrape(tables["search_pages"], tables["job_pages"], limit=3)
    sorted_rows = sorted(
        scraped,
        key=lambda row: (
            row["fetched_at"],
            row["crawl_id"],
            row["page_no"],
            row["url"],
        ),
    )
    records = [
        row | {"record_id": index, "collected_at": row["fetched_at"]}
        for index, row in enumerate(sorted_rows)
    ]
    sql = f"""
        WITH records AS (SELECT * FROM web_postings), batch AS ({statement("cleaned_records")}),
        listed AS ({statement("loaded_jobs")})
        SELECT * FROM ({statement("report_lines")})
    """
    expected = run_duckdb_query(
        write_tables(tmp_path, tables | {"web_postings": records}), sql
    )
    assert_same_rows(
        collect_rows(run.scrape_load_report(spark, folder)), expected.to_pylist()
    )


def test_scrape_crawls_writes_envelopes_for_selected_search_idempotently(
    spark, odd_dir, lake
):
    pages = read_table(spark, odd_dir, "search_pages"), read_table(
        spark, odd_dir, "job_pages"
    )
    run.scrape_crawls(*pages, lake, keywords=["data"])
    original_mtimes = get_file_mtimes(lake.raw(run.CRAWLS_ZONE))
    envelopes = [
        json.loads(line)
        for path in original_mtimes
        for line in Path(path).read_text().split("\n")
        if line
    ]
    assert envelopes
    for envelope in envelopes:
        assert envelope["metadata"]["query"] == "data"
        assert envelope["metadata"]["total_jobs"] == len(envelope["jobs"]) > 0
        assert len({job["crawl_id"] for job in envelope["jobs"]}) == 1

    run.scrape_crawls(*pages, lake, keywords=["data"])
    assert get_file_mtimes(lake.raw(run.CRAWLS_ZONE)) == original_mtimes
