"""Named queries that run individual warehouse load steps and report their changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from hirelake.catalog import named_query
from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.frames import unnest
from hirelake.parallel import run_concurrently
from hirelake.plans.staging import LoadCounts, is_rejected, stage_records
from hirelake.plans.warehouse.links import (
    LINK_KEY,
    validate_links,
    join_links_to_skills,
    with_skill_names,
)
from hirelake.plans.warehouse.tables import Warehouse, former_id
from hirelake.plans.web.clean import (
    accepted_records,
    prepare_records,
    read_records_with_skills,
    get_rejected_records,
)
from hirelake.schemas import JOB_FIELDS
from hirelake.sinks.quarantine import quarantine
from hirelake.sinks.table import Table
from hirelake.sources.tables import (
    read_table,
    read_repartitioned_table,
    read_warehouse_tables,
)
from hirelake.storage import pin

log = logging.getLogger(__name__)


def split_records(
    records: DataFrame, lake: Lake, batch_id: str
) -> tuple[DataFrame, LoadCounts]:
    """Clean records, write the valid ones and quarantine the rest. Return the rejected records and load counts."""
    prepared, counts = stage_records(prepare_records(records))
    accepted = accepted_records(prepared)
    rejected = get_rejected_records(prepared)
    accepted_table = Table(
        lake.spark,
        lake.processed(f"accepted_records/{batch_id}"),
        accepted.schema.toDDL(),
    )
    run_concurrently(
        lake.spark,
        lambda: quarantine(rejected, lake, "records", batch_id),
        lambda: accepted_table.replace(accepted),
    )
    log.info(
        "Batch %s: %d records accepted, %d rejected",
        batch_id,
        counts.loaded,
        counts.rejected,
    )
    return rejected, counts


@named_query
def jobs_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scraped records that exceed the warehouse column length limits, with rejection reasons.

    One oversized value must not fail the whole batch. Rejected records are quarantined with their original values,
    and accepted records are written separately.
    """
    records = read_repartitioned_table(spark, data_dir, "web_postings").dropDuplicates(
        ["record_id"]
    )
    rejected, _ = split_records(records, Lake.fresh(spark), generate_batch_id())
    return rejected.select("record_id", "url", "reasons")


@named_query
def jobs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped records into the jobs table by URL and report the action taken for each job.

    Repeated scrapes of a posting must map to one job with a stable id and creation time. The latest record wins.
    `action` is `inserted`, `updated` or `kept`, and `record_id` identifies the record that was applied.
    """
    existing_jobs = read_table(spark, data_dir, "jobs")
    records = accepted_records(
        prepare_records(read_repartitioned_table(spark, data_dir, "web_postings"))
    )
    warehouse = Warehouse(Lake.fresh(spark), jobs=existing_jobs)
    warehouse.merge_jobs(records, ["record_id"])

    action = (
        when(isnull("old_id"), "inserted")
        .when(isnull("record_id"), "kept")
        .otherwise("updated")
    )
    jobs = warehouse.jobs.read().withColumn("old_id", former_id(existing_jobs))
    return jobs.select(
        "id", "old_id", "record_id", action.alias("action"), *JOB_FIELDS, "created_at"
    )


@named_query
def skills_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert skills from the scraped records that are not yet in the skills table.

    Links reference skill ids, so existing skills are never modified. `old_id` is null for a new skill, and `in_batch`
    indicates whether any record mentions the skill.
    """
    existing_skills = read_table(spark, data_dir, "skills")
    skill_names = pin(
        unnest(read_records_with_skills(spark, data_dir), "skills", "name")
        .select("name")
        .distinct()
    )
    warehouse = Warehouse(Lake.fresh(spark), skills=existing_skills)
    warehouse.add_skills(skill_names)

    skills = warehouse.skills.read().join(
        skill_names.withColumn("in_batch", lit(True)), "name", "left"
    )
    return skills.select(
        "name", "id", former_id(existing_skills).alias("old_id"), "category", "in_batch"
    ).fillna(False)


@named_query
def job_skills_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped records and return all job-skill links, both existing and new.

    Every record links its skills to the jobs with the same URL, even if it was superseded in the upsert. Links are
    append-only, and `is_new` flags those added by this load.
    """
    prepared = pin(
        prepare_records(read_records_with_skills(spark, data_dir)).drop("original")
    )
    warehouse = Warehouse.fresh(spark, data_dir)
    warehouse.load(accepted_records(prepared), ["record_id"], mentions=prepared)

    jobs, skills, links = warehouse.read()
    if not validate_links(jobs, skills, links).filter(is_rejected()).isEmpty():
        raise RuntimeError("The load left a link without its job or its skill.")
    existing_links = warehouse.job_skills.initial.withColumn("is_new", lit(False))
    job_urls = jobs.select(
        col("id").alias("job_id"),
        former_id(warehouse.jobs.initial).alias("old_job_id"),
        "url",
    )
    joined = (
        join_links_to_skills(skills, links)
        .join(existing_links, LINK_KEY, "left")
        .join(job_urls, "job_id")
    )
    return joined.select(*LINK_KEY, "old_job_id", "url", "skill", "is_new").fillna(
        {"is_new": True}
    )


@named_query
def jobs_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse job with a sorted array of its skill names.

    This denormalised view is the starting point for analysis. Jobs without skills get an empty array, and links to
    missing skills are ignored.
    """
    jobs = with_skill_names(*read_warehouse_tables(spark, data_dir))
    return jobs.select(
        "id",
        "title",
        "company",
        "location",
        "contract_type",
        "source",
        "scraped_at",
        "skills",
    )
