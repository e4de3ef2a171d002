"""Tests for job side effects: reruns, failure recovery, options, quarantine and output files."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit
from hirelake.plans.api.etl import api_jobs_table, export_folder, run_api_etl
from hirelake.plans.api.quality import missing_columns
from hirelake.plans.collection.landing import LandingZone
from hirelake.plans.collection.paging import collect_searches, load_collected_pages
from hirelake.plans.market.curated import publish_postings
from hirelake.plans.staging import LoadCounts
from hirelake.plans.warehouse.facts import load_skill_facts
from hirelake.plans.web.enriched import load_web_jobs
from hirelake.sinks.quarantine import read_quarantine
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table
from hirelake.statements import statement
from tests.helpers import (
    assert_matches_reference_sql,
    at,
    get_file_mtimes,
    collect_rows,
    table,
)


def stop(*_, **__):
    raise RuntimeError("stopped")


def remote_files(spark, contents):
    defaults = {"store": "remote", "modified_at": at("2025-05-01")}
    rows = [
        {"file_id": n, "path": path, "content": text, **defaults}
        for n, (path, text) in enumerate(contents.items())
    ]
    return table(spark, "lake_files", rows)


@pytest.fixture
def api_files(spark):
    def build_payload(**titles):
        return json.dumps(
            {
                "resultats": [
                    {"id": offer_id, "intitule": title}
                    for offer_id, title in titles.items()
                ]
            }
        )

    # The third file is deliberately truncated.
    contents = {
        "raw/api/offers_all_20250101_p1.json": build_payload(
            a="old", b="kept", c="x" * 256
        ),
        "raw/api/offers_all_20250102_p1.json": build_payload(a="new", d="added"),
        "raw/api/offers_all_20250102_p2.json": '{"resultats": [',
    }
    return remote_files(spark, contents)


@pytest.fixture
def web_inputs(spark, odd_dir):
    return read_table(spark, odd_dir, "lake_files"), read_table(
        spark, odd_dir, "skill_terms"
    )


def test_api_etl_upserts_by_id_and_quarantines_invalid_input(api_files, lake):
    counts = [
        run_api_etl(api_files, lake, date(2025, 1, day), date(2025, 1, day))
        for day in (1, 2, 2, 3)
    ]
    assert counts == [
        LoadCounts(3, 1),
        LoadCounts(2, 0),
        LoadCounts(2, 0),
        LoadCounts(0, 0),
    ]
    titles = api_jobs_table(lake).read().select("id", "intitule").collect()
    assert sorted(titles) == [("a", "new"), ("b", "kept"), ("d", "added")]
    rejected_df = read_quarantine(lake, "api_offers")
    assert rejected_df.select("id", "reasons").collect() == [
        ("c", ["intitule_too_long"])
    ]
    assert [row.content for row in read_quarantine(lake, "api_files").collect()] == [
        '{"resultats": ['
    ]


def test_csv_export_overwrites_previous_export_and_skips_warehouse(
    spark, api_files, lake
):
    for last_day in (2, 1):
        run_api_etl(
            api_files,
            lake,
            date(2025, 1, 1),
            date(2025, 1, last_day),
            warehouse=False,
            csv=True,
        )
    export_dir = Path(export_folder(lake, date(2025, 1, 1)))
    exported_df = spark.read.csv(
        str(export_dir / (export_dir / "_CURRENT").read_text()), header=True
    )
    assert sorted(row.id for row in exported_df.collect()) == ["a", "b", "c"]
    assert not Path(lake.root, "warehouse").exists()


def test_missing_warehouse_columns_are_reported(lake):
    assert missing_columns(api_jobs_table(lake).read().drop("currency", "has_sql")) == [
        "currency",
        "has_sql",
    ]


def test_landing_skips_existing_partitions_and_force_overwrites_only_selected_dates(
    spark, lake, monkeypatch
):
    def make_row(run_id, day_hour):
        return {
            "sighting_id": run_id,
            "run_id": run_id,
            "request_id": 1,
            "fetched_at": at(f"2025-05-{day_hour}"),
        }

    def get_landed_runs():
        return sorted(zone.read().select("run_id", "replaced").collect())

    def collect_with_merge_failure(**options):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(Table, "merge", stop)
            zone.collect(sightings_df, **options)

    zone = LandingZone(lake)
    sightings_df = table(
        spark,
        "api_offers",
        [
            make_row(1, "01T08"),
            make_row(2, "01T09"),
            make_row(3, "02T08"),
            make_row(4, "02T09"),
        ],
    )
    zone.collect(sightings_df.filter("run_id = 2"))
    collect_with_merge_failure()
    assert get_landed_runs() == [(2, False)]
    zone.collect(sightings_df)
    assert get_landed_runs() == [(2, False), (3, False)]

    first_day_partition = f"{zone.path}/source=PUBLIC_API/ingest_date=2025-05-01"
    original_mtimes = get_file_mtimes(first_day_partition)
    second_day_options = {
        "start": date(2025, 5, 2),
        "end": date(2025, 5, 2),
        "force": True,
    }
    collect_with_merge_failure(**second_day_options)
    assert get_landed_runs() == [(2, False), (3, False)]
    for _ in range(2):
        zone.collect(sightings_df, **second_day_options)
        assert get_landed_runs() == [(2, False), (4, True)]
    assert get_file_mtimes(first_day_partition) == original_mtimes != {}


def test_pagination_respects_limits_and_writes_loadable_files(spark, lake):
    defaults = {"intitule": "data", "fetched_at": at("2025-05-01")}
    offers = [{"sighting_id": n, "id": f"{n:04d}", **defaults} for n in range(3200)]
    requests = [
        {"request_id": 1},
        {"request_id": 2, "keywords": "DATA"},
        {"request_id": 3, "keywords": "none"},
    ]
    inputs = table(spark, "api_offers", offers), table(
        spark, "search_requests", requests
    )
    pages = collect_rows(collect_searches(*inputs, lake, "one"))
    page_keys = sorted((page["request_id"], page["page_no"]) for page in pages)
    assert page_keys == [
        *((1, n) for n in range(1, 22)),
        *((2, n) for n in range(1, 11)),
    ]
    last_page = next(page for page in pages if page["page_no"] == 21)
    assert (last_page["Content-Range"], last_page["truncated"]) == (
        "offres 3000-3149/3200",
        True,
    )
    assert last_page["file_name"].startswith("offers_all_") and last_page[
        "file_name"
    ].endswith("_p21.json")
    assert [offer["id"] for offer in last_page["resultats"]] == [
        str(n) for n in range(3000, 3150)
    ]
    assert load_collected_pages(lake, "one") == LoadCounts(read=3150, rejected=0)

    assert (
        collect_searches(*inputs, lake, "two", to_the_end=True)
        .filter("truncated")
        .isEmpty()
    )
    assert load_collected_pages(lake, "two") == LoadCounts(read=3200, rejected=0)


def test_table_loads_are_idempotent_and_preserve_ids(spark, odd_dir, lake):
    table_names = "api_offers", "web_postings", "skill_terms"
    sightings_df, postings_df, terms_df = (
        read_table(spark, odd_dir, name) for name in table_names
    )
    initial_facts = set(
        load_skill_facts(sightings_df.filter("id < 'A5'"), postings_df, terms_df, lake)
        .read()
        .collect()
    )
    facts_df = load_skill_facts(sightings_df, postings_df, terms_df, lake).read()
    assert initial_facts < set(facts_df.collect())
    assert facts_df.select("id").distinct().count() == facts_df.count()
    assert_matches_reference_sql(facts_df, odd_dir, "job_skill_facts_load")

    load_web_jobs(postings_df, lake, "one")
    assert_matches_reference_sql(
        load_web_jobs(postings_df, lake, "two").read(), odd_dir, "web_jobs_table_load"
    )

    publish_postings(
        sightings_df.withColumn("id", concat("id", lit("-earlier"))),
        postings_df,
        terms_df,
        lake,
    )
    curated_table = publish_postings(sightings_df, postings_df, terms_df, lake)
    assert_matches_reference_sql(
        curated_table.read(), odd_dir, "curated_postings_publish"
    )
