"""Referential integrity and uniqueness checks for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnotnull, lit, when

from hirelake.catalog import named_query
from hirelake.lake import Lake
from hirelake.operators.frames import union_all
from hirelake.plans.warehouse.links import LINK_KEY, validate_links
from hirelake.sinks.files import publish_report
from hirelake.sources.tables import read_warehouse_tables
from hirelake.storage import pin

RULES = ("missing_job", "missing_skill", "repeated_url")


def find_integrity_violations(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Find orphaned job-skill links and jobs that duplicate the URL of a job with a lower ID."""
    orphans = validate_links(jobs, skills, job_skills).select(
        explode("reasons").alias("problem"), *LINK_KEY
    )
    job_urls = jobs.filter(isnotnull("url")).select(col("id").alias("job_id"), "url")
    canonical_jobs = job_urls.groupBy("url").agg(F.min("job_id").alias("job_id"))
    # Join on the job ID to avoid skew from a heavily duplicated URL.
    duplicates = job_urls.select("job_id").join(canonical_jobs, "job_id", "left_anti")
    return union_all([orphans, duplicates.withColumn("problem", lit("repeated_url"))])


def summarise_violations(violations: DataFrame) -> DataFrame:
    """Return each rule's violation count (`breaches`) and its status, `success` or `failed`."""
    counts = violations.agg(
        *(count_if(col("problem") == rule).alias(rule) for rule in RULES)
    )
    results = counts.unpivot([], list(RULES), "rule", "breaches")
    return results.withColumn(
        "status", when(col("breaches") > 0, "failed").otherwise("success")
    )


def check_warehouse(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame, lake: Lake
) -> DataFrame:
    """Publish the per-rule summary report and return the individual violations."""
    violations = pin(find_integrity_violations(jobs, skills, job_skills))
    publish_report(summarise_violations(violations), lake, "warehouse_integrity")
    return violations


@named_query
def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all foreign key and URL uniqueness violations in the warehouse.

    Parquet does not enforce key constraints, so they must be checked explicitly. A valid warehouse returns no rows.
    The result of each rule is also written to a report.
    """
    return check_warehouse(*read_warehouse_tables(spark, data_dir), Lake.fresh(spark))
