"""Check queries against hand-computed results on a small synthetic job market dataset."""

from datetime import date, timedelta

import pytest
from hirelake.lake import Lake
from hirelake.models.profiles import find_profiles
from hirelake.plans.health import check_run_rollup
from hirelake.plans.market.curated import publish_postings
from hirelake.plans.staging import LoadCounts
from hirelake.plans.warehouse.steps import split_records
from hirelake.sinks.files import current_folder
from hirelake.sinks.quarantine import read_quarantine
from hirelake.sources.tables import read_table, read_warehouse_tables
from hirelake.storage import list_child_names
from tests.helpers import at, read_json_output, collect_rows, write_tables


def make_sighting(number, run_id, page_no, day_hour, **offer):
    metadata = {
        "sighting_id": number,
        "run_id": run_id,
        "request_id": 1,
        "page_no": page_no,
        "pos": number,
    }
    return metadata | {
        "file_name": f"run{run_id}",
        "fetched_at": at(f"2025-05-{day_hour}"),
        **offer,
    }


def make_posting_record(number, query, day_hour, **posting):
    return {
        "record_id": number,
        "search_query": query,
        "collected_at": at(f"2025-05-{day_hour}"),
        **posting,
    }


def may_date(day):
    return date(2025, 5, 1) + timedelta(days=day - 1)


LYON = {"latitude": 45.75, "longitude": 4.85}
SHARED_ORIGIN = {"origine_offre": {"url_origine": "x"}}
DEVELOPER_OFFER = SHARED_ORIGIN | {
    "id": "a",
    "intitule": "Dev Python",
    "description": "<p>Python et SQL,  junior",
}
DEVELOPER_OFFER |= {
    "entreprise": {"nom": "Acme"},
    "lieu_travail": {"libelle": "69 - Lyon", **LYON},
}
JOB = {"title": "Ancien", "company": "Acme", "source": "S"}
CHECKS = [
    {"name": "disk", "status": status, "details": "made up"}
    for status in ("success", "failed", "Success")
]

MARKET_TABLES = {
    "api_offers": [
        *[
            make_sighting(
                1,
                1,
                1,
                "01T08",
                **DEVELOPER_OFFER,
                type_contrat="CDD",
                salaire="2000 € par mois",
            )
        ]
        * 2,
        make_sighting(
            2,
            1,
            3,
            "01T09",
            **SHARED_ORIGIN,
            id="b",
            intitule="Cariste",
            entreprise={"nom": " ACME "},
        ),
        make_sighting(
            3,
            2,
            1,
            "03T08",
            **DEVELOPER_OFFER,
            type_contrat="CDI",
            salaire="30 000 € à 40 000 € par an",
        ),
        make_sighting(4, 2, 1, "03T08"),
    ],
    "web_postings": [
        make_posting_record(
            1,
            "data",
            "02T08",
            url="u",
            search_location="Lyon",
            description="Java",
            salary="Fixe 1,5K",
        ),
        make_posting_record(
            2,
            "dev",
            "03T09",
            url="u",
            title="DEV  Python!",
            company="Acme",
            location="Lyon",
            description="SQL",
        ),
        make_posting_record(3, "dev", "03T09", title="x" * 256),
        make_posting_record(
            4,
            "dev",
            "03T09",
            url="v",
            company="Entreprise non disponible",
            contract_type="cdi",
            scraped_at="hier",
        ),
    ],
    "jobs": [
        JOB
        | {
            "id": 1,
            "url": "u",
            "location": "Lyon 3e",
            "contract_type": "CDI",
            "scraped_at": at("2024-01-10"),
        },
        JOB | {"id": 2, "location": "Lyon", "scraped_at": at("2024-02-10")},
    ],
    "skills": [{"id": 1, "name": "python"}, {"id": 2, "name": "sql"}],
    "job_skills": [
        {"job_id": job, "skill_id": skill}
        for job, skill in ((1, 1), (1, 2), (2, 2), (9, 1))
    ],
    "skill_terms": [
        {"term_id": n, "term": term, "kind": "tech"}
        for n, term in enumerate(("python", "sql", "java"))
    ],
    "search_requests": [
        {
            "request_id": 1,
            "sector": "it",
            "keywords": "PYTHON",
            "location": "lyon",
            "distance": 10,
            **LYON,
        },
        {"request_id": 2, "sector": "sites", "keywords": "grutier"},
    ],
    "lake_files": [
        {
            "file_id": 1,
            "store": "remote",
            "path": "raw/api/offers_Python_20250501_p1.json",
            "content": "[",
        }
    ],
    "check_runs": [
        {"check_run_id": 1, "checked_at": at("2025-05-01"), "checks": CHECKS}
    ],
    "job_pages": [
        {
            "page_id": 1,
            "html": "<div class='salary'>Salaire non disponible</div><p>Rémunération : 45k€</p>",
        },
        {
            "page_id": 2,
            "html": "<template><h1 class=job-title>{{t}}</h1></template><h1 class=job-title>Salaire 45k€",
        },
    ],
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("market"), MARKET_TABLES)


def test_accepted_and_rejected_records_are_written_separately_and_counted(
    spark, market, lake
):
    _, counts = split_records(read_table(spark, market, "web_postings"), lake, "one")
    accepted_df = spark.read.parquet(
        current_folder(spark, lake.processed("accepted_records/one"))
    )
    assert counts == LoadCounts(read=4, rejected=1)
    assert sorted(accepted_df.select("record_id", "title").collect()) == [
        (1, ""),
        (2, "DEV Python"),
        (4, ""),
    ]
    assert read_quarantine(lake, "records").select(
        "record_id", "search_query"
    ).collect() == [(3, "dev")]


def test_publish_writes_skills_for_all_cleaned_jobs(spark, market, lake):
    publish_postings(
        *(
            read_table(spark, market, name)
            for name in ("api_offers", "web_postings", "skill_terms")
        ),
        lake,
    )
    skills_df = spark.read.parquet(
        current_folder(spark, lake.processed("skills"))
    ).select("job_key", "skill")
    assert sorted(skills_df.collect()) == [("a", "python"), ("a", "sql"), ("u", "sql")]


def test_profile_report_includes_job_counts_and_top_skills(spark, market, lake):
    find_profiles(*read_warehouse_tables(spark, market), lake)
    report_df = read_json_output(spark, lake.reports("job_profiles")).select(
        "jobs", "top_skills"
    )
    assert sorted(report_df.collect()) == [(1, ["python", "sql"]), (1, ["sql"])]


def test_rollup_report_includes_check_details(spark, market, lake, monkeypatch):
    monkeypatch.setattr(Lake, "fresh", lambda _: lake)
    check_run_rollup(spark, market)
    (name,) = list_child_names(spark, f"{lake.root}/reports")
    assert collect_rows(
        read_json_output(spark, lake.reports(name)).select("details")
    ) == [{"details": CHECKS}]
