"""End-to-end CLI tests using raw file directories and input tables."""

import json
from pathlib import Path

import pytest

from hirelake.catalog import get_named_queries
from hirelake.cli import main
from hirelake.plans.api.etl import api_jobs_table
from hirelake.plans.scraping.run import scrape_load_report, read_scraped_records
from hirelake.sinks.database import Database
from hirelake.sinks.quarantine import read_quarantine
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table
from hirelake.statements import statement
from hirelake.streaming.offers import FILE_OFFERS_SCHEMA
from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_json_output,
    get_file_mtimes,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
    write_file,
)


def test_every_named_query_has_docstring_and_docs_entry(capsys):
    assert main(["describe", "jobs_upsert"]) == 0
    assert "Its last record wins" in " ".join(capsys.readouterr().out.split())
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in get_named_queries().items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ] == []


def test_api_load_from_directories_matches_load_from_table(odd_dir, lake, tmp_path):
    for file in read_stored_rows(odd_dir, "lake_files"):
        write_file(
            tmp_path / f"{file['store']} é%20" / file["path"], file["content"] or ""
        )
    store_args = [
        "--local-store",
        str(tmp_path / "local é%20"),
        "--remote-store",
        str(tmp_path / "remote é%20"),
    ]
    assert (
        main(
            [
                "api-etl",
                "--lake",
                lake.root,
                *store_args,
                "--start",
                "2025-01-01",
                "--end",
                "2025-06-30",
            ]
        )
        == 0
    )
    assert_matches_reference_sql(api_jobs_table(lake).read(), odd_dir, "api_etl_load")


def test_report_falls_back_to_latest_snapshot_without_warehouse(spark, lake, tmp_path):
    for source, contract, file_format in (
        ("web", "CDI", "json"),
        ("agency", "CDD", "csv"),
    ):
        write_file(
            tmp_path / f"store/raw/{source}/one.json",
            json.dumps({"contract_type": contract}),
        )
        options = ["--source", source, "--format", file_format, "--skip-warehouse"]
        main(
            [
                "web-etl",
                "--lake",
                lake.root,
                "--local-store",
                str(tmp_path / "store"),
                *options,
            ]
        )
        main(["report", "--lake", lake.root])
        contracts_df = read_json_output(spark, lake.reports("market")).filter(
            "section = 'contract'"
        )
        assert contracts_df.select("item", "n").collect() == [(contract, 1)]


def test_loaded_records_can_be_queried_with_sql(spark, odd_dir, lake):
    main(["records-etl", "--lake", lake.root, "--data", odd_dir, "--skip-snapshot"])
    main(["sql", "SELECT title, url FROM jobs", "--lake", lake.root, "--batch", "one"])
    expected = run_duckdb_query(odd_dir, statement("jobs_upsert")).select(
        ["title", "url"]
    )
    assert_same_rows(
        collect_rows(read_json_output(spark, lake.exports("sql/one"))),
        expected.to_pylist(),
    )


def test_database_report_matches_warehouse_report(spark, lake, tmp_path):
    postings = [
        {"url": "a", "location": "Lyon", "description": "SQL et Python"},
        {"url": "b", "description": "sql"},
    ]
    write_file(tmp_path / "store/raw/web/one.json", json.dumps(postings))
    main(
        [
            "web-etl",
            "--lake",
            lake.root,
            "--local-store",
            str(tmp_path / "store"),
            "--skip-snapshot",
        ]
    )
    database_args = ["--jdbc-url", Database.of_session(spark).url, "--connections", "2"]
    main(["database", "--lake", lake.root, *database_args])
    reports = []
    for options, source in ((database_args, "database"), ([], "warehouse")):
        main(["report", "--lake", lake.root, *options])
        report_df = read_json_output(spark, lake.reports("market"))
        assert report_df.first().served_by == source
        reports.append(collect_rows(report_df.drop("generated_at", "served_by")))
    assert_same_rows(*reports)


def test_staged_crawl_and_full_rerun_match_single_run(spark, odd_dir, lake):
    expected = collect_rows(scrape_load_report(spark, odd_dir).drop("moment"))
    for actions in (["scrape", "etl", "analyze"], ["all"]):
        for action in actions:
            main(
                [
                    "crawl",
                    "--lake",
                    lake.root,
                    "--data",
                    odd_dir,
                    "--page-limit",
                    "3",
                    "--action",
                    action,
                ]
            )
        report_df = read_json_output(spark, lake.reports("market"))
        assert "generated_at" in report_df.columns
        assert_same_rows(
            collect_rows(report_df.drop("moment", "generated_at")), expected
        )


def test_search_reads_requests_from_json_file(spark, data_dir, lake, tmp_path):
    requests = [{"keywords": "souffleur de verre"}, {"keywords": None}]
    write_file(tmp_path / "requests.json", json.dumps(requests, indent=2))
    options = [
        "--requests",
        str(tmp_path / "requests.json"),
        "--page-limit",
        "2",
        "--batch",
        "one",
        "--load",
    ]
    main(["search", "--lake", lake.root, "--data", data_dir, *options])
    pages_df = read_json_output(spark, lake.raw("api_pages/one"))
    assert sorted(pages_df.select("request_id", "page_no").collect()) == [
        (2, 1),
        (2, 2),
    ]
    assert (
        api_jobs_table(lake).read().count()
        + read_quarantine(lake, "api_offers").count()
        == 300
    )


def test_crawl_reads_selector_overrides_from_file(odd_dir, lake, tmp_path):
    write_file(tmp_path / "selectors.json", json.dumps({"category": ["section > h2"]}))
    options = ["--action", "scrape", "--selectors", str(tmp_path / "selectors.json")]
    main(["crawl", "--lake", lake.root, "--data", odd_dir, *options])
    assert {row.category for row in read_scraped_records(lake).collect()} == {
        "Offres similaires"
    }


def test_stream_ingests_new_files_and_quarantines_corrupt_files(
    spark, lake, tmp_path, capsys
):
    def write_and_ingest(name, content):
        write_file(tmp_path / "store/raw/api" / name, content)
        main(
            [
                "stream",
                "api-files",
                "--lake",
                lake.root,
                "--remote-store",
                str(tmp_path / "store"),
            ]
        )
        offers_df = Table(
            spark, lake.streams("api_files/offers"), FILE_OFFERS_SCHEMA, key=["id"]
        ).read()
        return sorted(offers_df.select("id", "file_name").collect())

    assert write_and_ingest("é 1.json", '{"resultats": [{"id": "a"}]}') == [
        ("a", "é 1.json")
    ]
    assert write_and_ingest("2.json", '{"resultats": [{"id": "b"}]}') == [
        ("a", "é 1.json"),
        ("b", "2.json"),
    ]
    # Simulate a truncated file.
    assert len(write_and_ingest("3.json", '{"resultats": [')) == 2
    main(["rejects", "streamed_api_files", "--lake", lake.root])
    assert [
        row.path for row in spark.read.json(capsys.readouterr().out.strip()).collect()
    ] == ["raw/api/3.json"]


def test_saved_model_reproduces_predictions_without_retraining(spark, odd_dir, lake):
    path_args = ["--lake", lake.root, "--data", odd_dir]
    main(["train", "pay", *path_args, "--batch", "one"])
    main(["score", "pay", *path_args, "--trained", "one", "--batch", "two"])
    export_dfs = (
        read_json_output(spark, lake.exports(f"pay/{batch}"))
        for batch in ("one", "two")
    )
    assert_same_rows(
        *(
            collect_rows(export_df.select("id", "predicted_pay"))
            for export_df in export_dfs
        )
    )


def test_missing_tables_and_columns_fail_the_input_check(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["check-inputs", "--data", odd_dir]) == 0
    read_table(spark, odd_dir, "skills").drop("category").write.parquet(
        str(tmp_path / "skills.parquet")
    )
    assert main(["check-inputs", "--data", str(tmp_path)]) == 1
    assert {"missing: jobs", "missing: skills.category"} < set(
        capsys.readouterr().out.splitlines()
    )


def test_failed_health_checks_fail_the_run_and_are_reported(spark, odd_dir, lake):
    assert (
        main(["health", "--lake", lake.root, "--data", odd_dir, "--batch", "one"]) == 1
    )
    (run,) = read_json_output(spark, lake.reports("health/one")).collect()
    assert run.summary.total == len(run.details) == 9
    assert (
        run.summary.failed == sum(check.status == "failed" for check in run.details) > 0
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("all-sources --sources api --day 2025-06-30", "warehouse/api_jobs"),
        (
            "collect --day 2025-04-01 --force",
            "raw/api_offers/source=PUBLIC_API/ingest_date=2025-04-01",
        ),
        (
            "land",
            "raw/web_records/00000001-part/source=JOB_BOARD/ingest_date=2025-04-01",
        ),
        ("merge --locations Lyon --name lyon", "processed/merged/lyon"),
        ("publish", "curated/postings"),
        ("audit", "quarantine/corrupt_files"),
        ("upload", "raw/remote_store"),
        ("stream spells", "streams/listing_spells/spells"),
        ("train pay", "exports/pay"),
        ("query jobs_with_skills --format csv", "exports/jobs_with_skills"),
    ],
)
def test_each_job_writes_its_output(odd_dir, lake, command, output):
    assert main([*command.split(), "--lake", lake.root, "--data", odd_dir]) == 0
    assert get_file_mtimes(f"{lake.root}/{output}")
