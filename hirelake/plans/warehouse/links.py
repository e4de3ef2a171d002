"""Joins and referential integrity checks for the job-skill link table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, lit, sort_array

from hirelake.functions.common import matching_labels, empty_array_if_null
from hirelake.operators.balance import broadcast_if_small

LINK_KEY = ["job_id", "skill_id"]


def join_links_to_skills(skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Inner join links to skills, adding the skill name as `skill`."""
    skill_names = broadcast_if_small(
        skills.select(col("id").alias("skill_id"), col("name").alias("skill"))
    )
    return job_skills.join(skill_names, "skill_id")


def sound_links(jobs: DataFrame, skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Return links whose job and skill both exist, adding the skill name as `skill`."""
    return join_links_to_skills(skills, job_skills).join(
        jobs.select(col("id").alias("job_id")), "job_id", "left_semi"
    )


def validate_links(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Return every link with its rejection `reasons`: `missing_job`, `missing_skill`, both or neither."""
    job_ids = jobs.select(col("id").alias("job_id"), lit(True).alias("has_job"))
    skill_ids = skills.select(col("id").alias("skill_id"), lit(True).alias("has_skill"))
    joined = job_skills.join(broadcast_if_small(skill_ids), "skill_id", "left").join(
        job_ids, "job_id", "left"
    )
    reasons = matching_labels(
        {"missing_job": isnull("has_job"), "missing_skill": isnull("has_skill")}
    )
    return joined.select(*LINK_KEY, reasons.alias("reasons"))


def with_skill_names(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Add a sorted `skills` array to each job. Its length is bounded by the size of the skills table."""
    links_by_job = join_links_to_skills(skills, job_skills).groupBy(
        col("job_id").alias("id")
    )
    skills_by_job = links_by_job.agg(sort_array(collect_list("skill")).alias("skills"))
    return jobs.join(skills_by_job, "id", "left").withColumn(
        "skills", empty_array_if_null("skills")
    )
