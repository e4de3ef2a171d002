"""Cluster jobs into profiles by their required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from hirelake.catalog import named_query
from hirelake.lake import Lake
from hirelake.operators.ranking import collect_by_rank, top_per_group
from hirelake.plans.warehouse.links import sound_links
from hirelake.sinks.files import publish_report
from hirelake.sources.tables import read_warehouse_tables
from hirelake.storage import pin

NUM_PROFILES = 8
POINTS_PER_TASK = 200_000


def cluster_jobs(
    job_skills: DataFrame, num_profiles: int = NUM_PROFILES, seed: int = 42
) -> DataFrame:
    """Return each job in `job_skills` with its `skills` and its k-means cluster as `profile`.

    Jobs with identical skills are aggregated into one weighted point. Partitioning and row order depend
    only on the data, so the seeded fit is reproducible across runs and Spark cluster sizes.
    """
    jobs = pin(
        job_skills.groupBy(col("job_id").alias("id")).agg(
            sort_array(collect_list("skill")).alias("skills")
        )
    )
    if jobs.isEmpty():
        return jobs.withColumn("profile", lit(0))
    weighted = pin(jobs.groupBy("skills").count())
    points = weighted.repartition(
        weighted.count() // POINTS_PER_TASK + 1, "skills"
    ).sortWithinPartitions("skills")
    # Safe to collect: the vocabulary is bounded by the skills table, and each centroid has that many dimensions anyway.
    vocabulary = (
        weighted.select(explode("skills").alias("name"))
        .agg(sort_array(collect_set("name")))
        .first()[0]
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "skills", "features", binary=True
    )
    kmeans = KMeans(
        k=num_profiles,
        seed=seed,
        weightCol="count",
        predictionCol="profile",
        maxIter=10,
        tol=0.01,
    )
    return (
        kmeans.fit(vectorizer.transform(points))
        .transform(vectorizer.transform(jobs))
        .drop("features")
    )


def describe_profiles(clustered: DataFrame, top_n: int = 5) -> DataFrame:
    """Summarize each profile with its number of `jobs` and its `top_skills`."""
    counts = (
        clustered.select("profile", explode("skills").alias("skill"))
        .groupBy("profile", "skill")
        .count()
    )
    top_skills = (
        top_per_group(counts, ["profile"], [desc("count"), "skill"], top_n)
        .groupBy("profile")
        .agg(collect_by_rank("rank", "skill").alias("top_skills"))
    )
    return (
        clustered.groupBy("profile")
        .agg(count("*").alias("jobs"))
        .join(top_skills, "profile")
    )


def find_profiles(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame, lake: Lake
) -> DataFrame:
    """Cluster the warehouse jobs, publish a profile summary report, and return each job's profile."""
    clustered = cluster_jobs(sound_links(jobs, skills, job_skills))
    publish_report(describe_profiles(clustered), lake, "job_profiles")
    return clustered.select("id", array_size("skills").alias("skill_count"), "profile")


@named_query
def job_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each warehouse job that has skills to one of eight clusters.

    Titles vary too much to group by, so jobs are clustered on skills. A report lists each cluster's size and most
    frequent skills to help label it.
    """
    return find_profiles(*read_warehouse_tables(spark, data_dir), Lake.fresh(spark))
