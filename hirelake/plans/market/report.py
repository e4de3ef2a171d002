"""Job market report and dashboard KPIs."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hirelake.catalog import named_query
from hirelake.functions.common import null_if_empty, percent
from hirelake.functions.dates import utc_month_start
from hirelake.functions.places import place
from hirelake.lake import Lake
from hirelake.operators.frames import empty_dataframe, union_all
from hirelake.operators.ranking import top_by_count, count_values
from hirelake.parallel import run_concurrently
from hirelake.plans.warehouse.links import join_links_to_skills, sound_links
from hirelake.plans.warehouse.tables import Warehouse
from hirelake.sinks.files import publish_report
from hirelake.sources.fallback import first_usable
from hirelake.sources.files import LOCAL, REMOTE, read_store
from hirelake.sources.snapshots import read_latest_snapshot
from hirelake.sources.tables import read_table, read_warehouse_tables
from hirelake.storage import pin

TOP_PLACES = 15
TOP_SKILLS = 20
REPORT_NAME = "market"
REPORT_SCHEMA = "section string, item string, n bigint, pct double, moment timestamp"
WAREHOUSE = "warehouse"

# Report sources by name, in failover order. Each callable returns the output of `compute_report_counts`.
ReportSources = Mapping[str, Callable[[], DataFrame]]


def compute_report_counts(jobs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Aggregate `jobs` (in a single pass) and `mentions` (one row per `skill` mention) for the report.

    Returns the count `n` per `section` and `item`. Job counts include the `first` and `last` scrape timestamps.
    """
    section_items = create_map(
        *(lit("contract"), "contract_type", lit("source"), "source"),
        *(lit("location"), place("location"), lit("summary"), lit("total_jobs")),
    )
    exploded = jobs.select(
        "scraped_at", explode(section_items).alias("section", "item")
    ).filter(isnotnull("item"))
    agg_exprs = (
        count("*").alias("n"),
        F.min("scraped_at").alias("first"),
        F.max("scraped_at").alias("last"),
    )
    skill_counts = count_values(mentions, "skill").withColumn("section", lit("skill"))
    return union_all(
        [exploded.groupBy("section", "item").agg(*agg_exprs), skill_counts]
    )


def compute_warehouse_counts(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    return compute_report_counts(jobs, sound_links(jobs, skills, job_skills))


def compute_snapshot_counts(jobs: DataFrame) -> DataFrame:
    return compute_report_counts(jobs, jobs.select(explode("skills").alias("skill")))


def get_snapshot_sources(open_store: Callable[[str], DataFrame]) -> ReportSources:
    """Return a report source for the latest snapshot in each store, remote first and then local."""

    def load_counts(store: str) -> DataFrame:
        return compute_snapshot_counts(
            pin(read_latest_snapshot(open_store(store), store))
        )

    return {store: partial(load_counts, store) for store in (REMOTE, LOCAL)}


def report_lines(counts: DataFrame) -> DataFrame:
    """Build the report rows from the materialized output of `compute_report_counts`.

    The `contract`, `source` and `location` sections hold job counts and their percentage of all jobs; `skill`
    holds mention counts; `summary` holds the totals and the date range. The result is empty if there are no jobs.
    """
    section, n = col("section"), col("n")
    totals = counts.agg(
        count_if(section == "location").alias("places"),
        count_if(section == "skill").alias("skills"),
        F.sum(when(section == "skill", n).otherwise(0)).alias("mentions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    summary = totals.filter(isnotnull("mentions")).selectExpr(
        "'summary' AS section",
        """stack(5, 'unique_locations', places, NULL, 'unique_skills', skills, NULL, 'total_mentions', mentions, NULL,
            'first_scraped', NULL, first, 'last_scraped', NULL, last) AS (item, n, moment)""",
    )
    section_limits = {"location": TOP_PLACES, "skill": TOP_SKILLS}
    top_n_dfs = (
        top_by_count(counts.filter(section == name), limit)
        for name, limit in section_limits.items()
    )
    report = union_all(
        [counts.filter(~section.isin(*section_limits)), *top_n_dfs, summary]
    )
    total_jobs = counts.filter(section == "summary").select("n").scalar()
    pct = when(
        section.isin("contract", "source", "location"), percent(n, col("total"), 2)
    )
    return report.withColumn("total", total_jobs).select(
        "section", "item", "n", pct.alias("pct"), "moment"
    )


def publish_market_report(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame, lake: Lake
) -> DataFrame:
    """Publish and return the report for the warehouse tables, overwriting the previous report."""
    return publish_report(
        report_lines(pin(compute_warehouse_counts(jobs, skills, job_skills))),
        lake,
        REPORT_NAME,
    )


def publish_best_available_report(sources: ReportSources, lake: Lake) -> DataFrame:
    """Publish the report from the first readable, non-empty source, recording its name in `served_by`.

    If no source is usable, return an empty DataFrame and leave the previous report in place.
    """

    def load_non_empty_counts(source_name: str) -> DataFrame | None:
        counts = pin(sources[source_name]())
        return None if counts.isEmpty() else counts

    source_name, counts = first_usable(sources, load_non_empty_counts)
    if source_name is None:
        return empty_dataframe(
            lake.spark, StructType.fromDDL(f"served_by string, {REPORT_SCHEMA}")
        )
    return publish_report(
        report_lines(counts).select(lit(source_name).alias("served_by"), "*"),
        lake,
        REPORT_NAME,
    )


def build_metrics_cube(
    jobs: DataFrame, skills: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Build a cube of job, company and skill counts over month, source and contract type.

    Jobs and links are pre-aggregated by company and by skill, so only the aggregates are replicated per grouping set.
    """
    dimensions = ["month", "source", "contract_type"]
    prepared_jobs = jobs.withColumns(
        {"month": utc_month_start("scraped_at"), "company": null_if_empty("company")}
    )
    by_company = prepared_jobs.groupBy(*dimensions, "company").agg(
        count("*").alias("jobs")
    )
    links = join_links_to_skills(skills, job_skills).join(
        prepared_jobs.withColumnRenamed("id", "job_id"), "job_id"
    )
    by_skill = links.groupBy(*dimensions, "skill_id").agg(count("*").alias("links"))

    # `rolled_up` is a grouping ID: each set bit nulls one dimension, and the highest bit is the first dimension.
    bits = {name: 1 << index for index, name in enumerate(reversed(dimensions))}
    grouping_set_counts = (
        union_all([by_company, by_skill])
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(dimensions))))))
        .withColumns(
            {
                name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
                for name, bit in bits.items()
            }
        )
        .groupBy("rolled_up", *dimensions, "company", "skill_id")
        .agg(F.sum("jobs").alias("jobs"), F.sum("links").alias("links"))
    )
    return grouping_set_counts.groupBy("rolled_up", *dimensions).agg(
        F.sum("jobs").alias("jobs"),
        count("company").alias("companies"),
        count("skill_id").alias("skills"),
        (zeroifnull(F.sum("links")) / F.sum("jobs")).alias("skills_per_job"),
    )


@named_query
def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report from the warehouse: contracts, sources, top locations, top skills and totals.

    Each row holds the count for a `section` and `item` and, where applicable, its percentage of all jobs. Only the
    top 15 locations and top 20 skills are listed, but the totals cover all data. The report is also written as JSON.
    """
    return publish_market_report(
        *read_warehouse_tables(spark, data_dir), Lake.fresh(spark)
    )


@named_query
def snapshot_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market report for an empty warehouse by falling back to the latest processed snapshot.

    This makes the report available before the warehouse is loaded. Only the latest file in each store is considered,
    remote first, because an older snapshot would present stale data as current.
    """
    lake = Lake.fresh(spark)
    files = read_table(spark, data_dir, "lake_files")
    sources = {
        WAREHOUSE: lambda: compute_warehouse_counts(*Warehouse(lake).read()),
        **get_snapshot_sources(lambda _: files),
    }
    return publish_best_available_report(sources, lake).drop("served_by")


@named_query
def report_source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate report failover for each `outage`: none, the warehouse, and both the warehouse and the remote store.

    Shows what consumers would receive during an outage, and from which source. An outage is simulated by pointing
    the source at a nonexistent path, so the job only detects it when the read fails.
    """
    files = read_table(spark, data_dir, "lake_files")
    missing_path = Lake.fresh(spark).root

    def simulate_outage(outage: str, *offline: str) -> DataFrame:
        def load_warehouse_counts() -> DataFrame:
            jobs, skills, links = read_warehouse_tables(
                spark, missing_path if WAREHOUSE in offline else data_dir
            )
            return compute_warehouse_counts(jobs, skills, links.distinct())

        stores = get_snapshot_sources(
            lambda store: (
                read_store(spark, missing_path, store) if store in offline else files
            )
        )
        report = publish_best_available_report(
            {WAREHOUSE: load_warehouse_counts, **stores}, Lake.fresh(spark)
        )
        return report.select(lit(outage).alias("outage"), "*")

    scenarios = (
        ("none",),
        ("warehouse", WAREHOUSE),
        ("warehouse_and_remote", WAREHOUSE, REMOTE),
    )
    return union_all(
        run_concurrently(
            spark, *(partial(simulate_outage, *scenario) for scenario in scenarios)
        )
    )


@named_query
def market_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for every combination of the month, source and contract filters.

    Distinct company and skill counts are not additive, so every combination is precomputed. The `rolled_up` bitmask
    distinguishes a rolled-up dimension from a null value: 4 is the month, 2 the source and 1 the contract type.
    """
    return build_metrics_cube(*read_warehouse_tables(spark, data_dir))
