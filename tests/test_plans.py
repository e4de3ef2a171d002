"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import length

from hirelake.catalog import get_named_queries
from hirelake.operators import balance
from hirelake.plans.market.report import compute_warehouse_counts
from hirelake.sources.api_files import read_api_files
from hirelake.sources.files import LOCAL, read_store
from hirelake.sources.tables import read_warehouse_tables
from tests.helpers import get_query_plan, write_file

QUERIES = get_named_queries()


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "api_keyword_flags",
        "api_transform_quality_report",
        "collection_calendar",
        "cross_source_matches",
        "market_kpi_cube",
        "offer_keyword_search",
        "offer_radius_search",
        "sector_demand",
        "skill_location_heatmap",
        "web_skill_extract",
    ],
)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    spark, data_dir, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_query_plan(QUERIES[name](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["page_title_company", "search_link_harvest", "crawl_backlog"]
)
def test_each_page_is_parsed_once(spark, data_dir, name):
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                get_query_plan(QUERIES[name](spark, data_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("api_salary_parse", "sighting_id salaire"),
        ("api_file_selection", "file_id store path"),
        ("daily_offer_stock", "sighting_id fetched_at id type_contrat"),
        ("web_skill_extract", "record_id description"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, name, columns):
    assert get_scanned_columns(get_query_plan(QUERIES[name](spark, data_dir))) == set(
        columns.split()
    )


def test_salary_by_keyword_uses_predicate_pushdown_and_partial_aggregation(
    spark, data_dir
):
    plan = get_query_plan(QUERIES["salary_by_keyword"](spark, data_dir))
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(id,\)\)", plan)
    assert "partial_max_by" in plan


def test_warehouse_counts_scan_jobs_twice_and_other_tables_once(spark, data_dir):
    plan = get_query_plan(
        compute_warehouse_counts(*read_warehouse_tables(spark, data_dir))
    )
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == [
        "job_skills",
        "jobs",
        "jobs",
        "skills",
    ]


def test_preview_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(QUERIES["search_result_preview"](spark, data_dir)),
    )


def test_lookup_is_broadcast_only_within_row_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(balance, "BROADCAST_ROWS", 10)
    joins = [
        session.range(100).join(balance.broadcast_if_small(session.range(size)), "id")
        for size in (10, 11)
    ]
    assert ["Broadcast" in get_query_plan(join) for join in joins] == [True, False]


def test_files_outside_the_date_range_are_never_opened(spark, tmp_path):
    expected_path = "raw/api/offers_c++ é%20_20250102_p1.json"
    write_file(tmp_path / expected_path, "{}")
    write_file(tmp_path / "raw/api/offers_all_20250101_p1.json", "x" * 100)
    write_file(tmp_path / "raw/web/web_all_20250102_p1.json", "x" * 100)
    session = spark.newSession()
    # Lower the size limit so that reading either of the larger files raises an error.
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    files_df = read_api_files(
        read_store(session, str(tmp_path), LOCAL), date(2025, 1, 2), date(2025, 1, 2)
    )
    assert files_df.select("path", length("content")).collect() == [(expected_path, 2)]
