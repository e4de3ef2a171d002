"""Tests for loading collected records through the stores into the warehouse, and for fallback on source failure."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from hirelake.cli import main
from hirelake.plans.api.etl import api_jobs_table
from hirelake.plans.collection import daily
from hirelake.plans.collection.daily import DailyCounts, run_daily_pipeline
from hirelake.plans.scraping.run import scrape_crawls
from hirelake.sinks.quarantine import read_quarantine
from hirelake.sources.files import LOCAL, REMOTE
from hirelake.sources.snapshots import read_latest_snapshot
from tests.helpers import (
    at,
    read_json_output,
    get_file_mtimes,
    collect_rows,
    table,
    write_file,
)

# Deliberately invalid as a file name.
PATH_UNSAFE_NAME = "_a/../b:*[é]" * 30


def make_sighting(number, run_id, day_hour, offer_id, title, name="page.json"):
    metadata = {
        "sighting_id": number,
        "run_id": run_id,
        "request_id": 1,
        "file_name": name,
        "pos": number,
    }
    return metadata | {
        "fetched_at": at(f"2025-05-{day_hour}"),
        "id": offer_id,
        "intitule": title,
    }


SIGHTINGS = [
    make_sighting(1, 1, "01T08", "a", "later name"),
    make_sighting(2, 1, "02T01", "a", "first", PATH_UNSAFE_NAME),
    make_sighting(3, 1, "01T08", "b", "old"),
    make_sighting(4, 2, "01T09", "c", "second run of the day"),
    make_sighting(5, 3, "02T08", "a", "x" * 256),
    make_sighting(6, 3, "02T08", "b", None),
]
RECORDS = [
    {
        "record_id": 1,
        "search_query": "z",
        "collected_at": at("2025-05-01T08:00:00.5"),
        "url": "u",
        "title": "last",
    },
    {
        "record_id": 2,
        "search_query": PATH_UNSAFE_NAME,
        "collected_at": at("2025-05-02"),
        "url": "u",
        "title": "first",
    },
    {"record_id": 3, "collected_at": at("2025-05-03"), "url": None, "title": "no url"},
]
JOBS = [
    {"title": "last", "scraped_at": at("2025-05-01T08:00:00")},
    {"title": "no url", "scraped_at": at("2025-05-03")},
]


@pytest.fixture
def stores(tmp_path):
    return {store: str(tmp_path / f"{store} é%20") for store in (LOCAL, REMOTE)}


def build_store_args(stores):
    return [arg for store, root in stores.items() for arg in (f"--{store}-store", root)]


def read_titles_by_id(lake):
    return dict(api_jobs_table(lake).read().select("id", "intitule").collect())


def test_backfill_lands_uploads_and_loads_idempotently(spark, lake, stores, tmp_path):
    sightings_df = table(spark, "api_offers", SIGHTINGS * 2)
    assert run_daily_pipeline(sightings_df, stores, lake) == DailyCounts(3, 3, 3)
    assert read_titles_by_id(lake) == {"a": "first", "b": None}
    assert read_quarantine(lake, "api_offers").select("id", "reasons").collect() == [
        ("a", ["intitule_too_long"])
    ]
    other_host_stores = stores | {LOCAL: str(tmp_path / "other")}
    assert run_daily_pipeline(sightings_df, other_host_stores, lake) == DailyCounts(
        0, 0, 3
    )
    assert read_titles_by_id(lake) == {"a": "first", "b": None}


def test_incremental_runs_after_failure_match_backfill(
    spark, lake, stores, monkeypatch
):
    def fail_before_receipts(files, root):
        if files.first().path.startswith("receipts/"):
            raise RuntimeError("stopped")
        return original_put_files(files, root)

    sightings_df = table(spark, "api_offers", SIGHTINGS)
    original_put_files = daily.put_files
    day1, day2 = date(2025, 5, 1), date(2025, 5, 2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(daily, "put_files", fail_before_receipts)
        run_daily_pipeline(
            sightings_df.filter("sighting_id = 2"), stores, lake, upload=False
        )
    assert not Path(stores[REMOTE]).exists()
    assert [
        run_daily_pipeline(sightings_df, stores, lake, day, day).files_landed
        for day in (day1, day2)
    ] == [2, 1]
    assert read_titles_by_id(lake) == {"a": "first", "b": None}


def corrupt_files(folder):
    """Overwrite the files in the folder with invalid content so that reading them fails."""
    for path in get_file_mtimes(folder):
        Path(path).write_text("made up to be unreadable")


def test_report_skips_failed_sources_and_keeps_previous_output_if_all_fail(
    spark, lake, stores, caplog
):
    write_file(
        Path(stores[LOCAL], "processed/jobs.json"),
        json.dumps([{"contract_type": "CDI"}]),
    )
    report_args = ["report", "--lake", lake.root, "--jdbc-url", "jdbc:unknown:made-up"]
    assert main([*report_args, *build_store_args(stores)]) == 0
    skipped_sources = [
        message.split()[4]
        for message in caplog.messages
        if message.startswith("Passing over")
    ]
    assert skipped_sources == ["database:", "warehouse:", "snapshot:", "remote:"]
    assert main([*report_args, "--remote-store", stores[REMOTE]]) == 1
    contracts_df = read_json_output(spark, lake.reports("market")).filter(
        "section = 'contract'"
    )
    assert contracts_df.select("served_by", "item", "n", "pct").collect() == [
        (LOCAL, "CDI", 1, 100.0)
    ]


def test_snapshot_parses_only_iso_timestamps(spark):
    expected = {
        "31/12/2024": None,
        "2024-02-30": None,
        "2024-01-05": at("2024-01-05"),
        "2024-01-05T10:00Z": at("2024-01-05T10:00"),
        "20240105T100007+0100": at("2024-01-05T09:00:07"),
        "2024-01-05 00:00:00.123456789-00:30": at("2024-01-05T00:30:00.123456"),
    }
    content = json.dumps([{"source": text, "scraped_at": text} for text in expected])
    files_df = table(
        spark,
        "lake_files",
        [
            {
                "file_id": 1,
                "store": LOCAL,
                "path": "processed/a.json",
                "content": content,
            }
        ],
    )
    assert {
        job["source"]: job["scraped_at"]
        for job in collect_rows(read_latest_snapshot(files_df, LOCAL))
    } == expected
