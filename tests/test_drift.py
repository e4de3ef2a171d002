"""Tests for selector fallback chains and selector drift, using synthetic pages and sample data."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import format_string
from pyspark.util import PythonEvalType

from hirelake.plans.scraping.drift import (
    FIELDS,
    extract_by_chains,
    page_selector_extract,
    compute_selector_drift,
    selector_drift_report,
)
from tests import plain_scraper
from tests.helpers import at, get_query_plan, collect_rows, read_stored_rows, table


def test_drift_counts_are_grouped_by_month_and_selector(spark):
    chains = [
        ("location", "div.old"),
        ("location", "div..broken"),
        ("location", "//main/div[1]"),
        ("description", "p"),
        ("colour", "p"),
    ]
    pages = [
        (
            "2025-04-30T23:59",
            "<main><div class='old'>Lyon</div></main><p>Too short.</p>",
        ),
        ("2025-04-01T00:00", "<main><div>CDI</div><div class='old'>Nice</div></main>"),
        (
            "2025-05-01T00:00",
            f"<main><div class='new'>Caen</div></main><p>{'a' * 25}</p><p>{'b' * 25}</p>",
        ),
        ("2025-06-01T00:00", None),
    ]
    fetches = [{"fetched_at": at(timestamp), "html": html} for timestamp, html in pages]
    selectors = [
        {"selector_id": n, "field": field, "selector": text}
        for n, (field, text) in enumerate(chains)
    ]
    drift_df = compute_selector_drift(
        table(spark, "layout_pages", fetches), table(spark, "page_selectors", selectors)
    )
    april, may = date(2025, 4, 1), date(2025, 5, 1)
    assert sorted(drift_df.collect()) == [
        (april, 0, "location", 2, 2, 2, 0),
        (april, 1, "location", 2, 0, 0, 0),
        (april, 2, "location", 2, 2, 0, 1),
        (april, 3, "description", 2, 0, 0, 0),
        (may, 0, "location", 1, 0, 0, 0),
        (may, 1, "location", 1, 0, 0, 0),
        (may, 2, "location", 1, 1, 1, 0),
        (may, 3, "description", 1, 1, 1, 0),
    ]


def test_chain_extraction_matches_named_selectors_and_drift_report_totals(
    spark, data_dir
):
    extracted = collect_rows(page_selector_extract(spark, data_dir))
    extracted_by_page_id = {
        row["page_id"]: row for row in extracted if row["page_table"] == "job_pages"
    }
    pages = [
        page
        for page in read_stored_rows(data_dir, "job_pages")
        if page["html"] is not None
    ]
    assert len(extracted_by_page_id) == len(pages) < len(extracted)
    for page in pages:
        expected_fields = {
            name: text
            for name, text in plain_scraper.parse_posting(page)["fields"].items()
            if text
        }
        assert expected_fields.items() <= extracted_by_page_id[page["page_id"]].items()
    usage_counts = dict(
        selector_drift_report(spark, data_dir)
        .groupBy("field")
        .agg(F.sum("used"))
        .collect()
    )
    assert usage_counts == {
        field: sum(row[field] is not None for row in extracted) for field in FIELDS
    }


def test_extraction_uses_arrow_iterator_udf_and_preserves_row_alignment(spark):
    pages_df = spark.range(0, 330, 1, 1).withColumn(
        "html", format_string("<h1>%d</h1>", "id")
    )
    extracted_df = extract_by_chains(
        pages_df, dict.fromkeys(FIELDS, {}) | {"title": {1: "h1"}}
    ).select("id", "title")
    assert f"], {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}\n" in get_query_plan(
        extracted_df
    )
    assert extracted_df.collect() == [(number, str(number)) for number in range(330)]


def test_empty_inputs_return_no_rows(spark, empty_dir):
    assert (
        page_selector_extract(spark, empty_dir).isEmpty()
        and selector_drift_report(spark, empty_dir).isEmpty()
    )
