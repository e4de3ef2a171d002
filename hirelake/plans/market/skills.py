"""Skill demand analysis: monthly trends, co-occurrence and breakdown by location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    posexplode,
    row_number,
    sort_array,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.dates import utc_month_start
from hirelake.functions.places import place
from hirelake.operators.ranking import top_by_count, count_values
from hirelake.plans.market.report import TOP_PLACES, TOP_SKILLS
from hirelake.plans.warehouse.links import join_links_to_skills
from hirelake.sources.tables import read_warehouse_tables
from hirelake.storage import pin


def monthly_trend(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Compute each skill's monthly job count, share and rank, plus its share in the previous calendar month."""
    dated_jobs = jobs.filter(isnotnull("scraped_at")).select(
        "id", utc_month_start("scraped_at").alias("month")
    )
    counts = (
        _get_job_skill_pairs(dated_jobs, skills, job_skills)
        .groupBy("month", "skill")
        .agg(count("*").alias("jobs"))
    )
    totals = dated_jobs.groupBy("month").agg(count("*").alias("month_jobs"))
    prev_totals = totals.select(
        add_months("month", 1).alias("month"), col("month_jobs").alias("earlier_jobs")
    )

    skill_window = Window.partitionBy("skill").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(skill_window), 1) == col(
        "month"
    )
    prev_job_count = when(
        is_consecutive_month, lag("jobs").over(skill_window)
    ).otherwise(0)
    return (
        counts.join(totals, "month")
        .join(prev_totals, "month", "left")
        .select(
            "month",
            "skill",
            "jobs",
            (col("jobs") / col("month_jobs")).alias("share"),
            (prev_job_count / col("earlier_jobs")).alias("previous_share"),
            row_number()
            .over(Window.partitionBy("month").orderBy(desc("jobs"), "skill"))
            .alias("month_rank"),
        )
    )


def pair_affinity(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of co-occurring skills.

    Jobs are first aggregated into distinct skill sets weighted by job count. Set size is bounded by the skills
    table, and pairs are summed map-side, so per-job pairs are never shuffled.
    """
    job_skill_pairs = _get_job_skill_pairs(
        jobs.select("id"), skills, job_skills, distinct=False
    )
    skills_per_job = job_skill_pairs.groupBy("id").agg(
        sort_array(collect_set("skill")).alias("names")
    )
    skill_sets = (
        skills_per_job.groupBy("names")
        .count()
        .select("*", posexplode("names").alias("place", "skill_a"))
    )
    # Include self-pairs, which give each skill's total job count.
    paired_skills = F.slice("names", col("place") + 1, array_size("names"))
    grouped_pairs = skill_sets.withColumn("skill_b", explode(paired_skills)).groupBy(
        "skill_a", "skill_b"
    )
    counts = pin(grouped_pairs.agg(F.sum("count").alias("jobs_both")))

    pairs = counts.filter("skill_a < skill_b")
    for side in "ab":
        totals = counts.filter("skill_a = skill_b").select(
            f"skill_{side}", col("jobs_both").alias(f"jobs_{side}")
        )
        pairs = pairs.join(totals, f"skill_{side}")
    jobs_both = col("jobs_both").cast("double")
    jobs_a = col("jobs_a")
    jobs_b = col("jobs_b")
    lift = jobs_both * jobs.agg(count("*")).scalar() / (jobs_a.cast("double") * jobs_b)
    jaccard = jobs_both / (jobs_a + jobs_b - jobs_both)
    return pairs.select(
        "skill_a",
        "skill_b",
        "jobs_both",
        jobs_a,
        jobs_b,
        jaccard.alias("jaccard"),
        lift.alias("lift"),
    )


def location_heatmap(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Compute the job count and share of each top skill in each top location, including zero counts."""
    locations = jobs.select("id", place("location").alias("place"))
    counts = pin(
        _get_job_skill_pairs(locations, skills, job_skills)
        .groupBy("place", "skill")
        .agg(count("*").alias("jobs"))
    )
    skill_totals = counts.groupBy(col("skill").alias("item")).agg(
        F.sum("jobs").alias("n")
    )
    top_skills = (
        top_by_count(skill_totals, TOP_SKILLS).agg(collect_list("item")).scalar()
    )
    top_locations = top_by_count(count_values(locations, "place"), TOP_PLACES).toDF(
        "place", "place_jobs"
    )
    grid = top_locations.withColumn("skills", top_skills).withColumn(
        "skill", explode("skills")
    )
    heatmap = grid.join(counts, ["place", "skill"], "left").fillna({"jobs": 0})
    return heatmap.select(
        "place", "skill", "jobs", (col("jobs") / col("place_jobs")).alias("share")
    )


@named_query
def skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each skill's share of warehouse jobs month over month.

    Shares stay comparable when the number of collected jobs varies. The previous month's share is zero if no job
    required the skill that month, and null if that month has no jobs at all.
    """
    return monthly_trend(*read_warehouse_tables(spark, data_dir))


@named_query
def skill_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often skills co-occur in jobs, and how that compares with chance.

    Useful for identifying technology stacks. `jaccard` is the overlap between two skills' job sets, and a `lift`
    above 1 means they co-occur more often than expected if they were independent.
    """
    return pair_affinity(*read_warehouse_tables(spark, data_dir))


@named_query
def skill_location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of the top 20 skills across the top 15 locations.

    Each cell holds the skill's share of the location's jobs, so locations of different sizes are comparable. Empty
    cells are zero-filled so the grid can be plotted directly.
    """
    return location_heatmap(*read_warehouse_tables(spark, data_dir))


def _get_job_skill_pairs(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame, distinct: bool = True
) -> DataFrame:
    """Join jobs to their `skill` names, deduplicating by default because two skill IDs can share a name."""
    pairs = jobs.join(
        join_links_to_skills(skills, job_skills).select(
            col("job_id").alias("id"), "skill"
        ),
        "id",
    )
    return pairs.distinct() if distinct else pairs
