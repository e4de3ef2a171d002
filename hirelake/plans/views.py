"""Temporary views over the lake tables, for analysts who work in SQL."""

from hirelake.lake import Lake
from hirelake.plans.api.etl import api_jobs_table
from hirelake.plans.market.curated import curated_table
from hirelake.plans.warehouse.facts import skill_facts_table
from hirelake.plans.warehouse.tables import Warehouse
from hirelake.plans.web.enriched import web_jobs_table


def register_views(lake: Lake) -> list[str]:
    """Register each table's current state as a temp view and return the view names. Unwritten tables are empty."""
    warehouse = Warehouse(lake)
    tables = {
        "jobs": warehouse.jobs,
        "skills": warehouse.skills,
        "job_skills": warehouse.job_skills,
        "api_jobs": api_jobs_table(lake),
        "web_jobs": web_jobs_table(lake),
        "job_skill_facts": skill_facts_table(lake),
        "postings": curated_table(lake),
    }
    for name, table in tables.items():
        table.read().createOrReplaceTempView(name)
    return list(tables)
