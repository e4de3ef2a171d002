"""Streaming jobs for scraped postings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    date_add,
    date_sub,
    flatten,
    lit,
    transform,
    trunc,
)

from hirelake.catalog import named_query
from hirelake.functions.common import is_non_empty
from hirelake.functions.dates import to_utc_date
from hirelake.lake import Lake
from hirelake.operators.balance import repartition_if_small
from hirelake.operators.frames import union_all, unnest
from hirelake.parallel import run_concurrently
from hirelake.plans.warehouse.tables import Warehouse, loaded_jobs
from hirelake.plans.web.clean import (
    accepted_records,
    prepare_records,
    get_rejected_records,
    with_description_skills,
)
from hirelake.sinks.quarantine import quarantine
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table, stream_table
from hirelake.storage import cached
from hirelake.streaming.batches import run_available_now

WINDOW_DAYS = 7

SKILL_DEMAND_SCHEMA = "window_start date, skill string, postings bigint"
SKILL_DAYS_SCHEMA = "url string, skill string, day date, month date"


def upsert_stream_to_warehouse(
    records: DataFrame, skill_terms: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert micro-batches into the warehouse, keeping the highest `record_id` per URL regardless of arrival order."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            prepare_records(
                with_description_skills(
                    repartition_if_small(batch_df, "record_id"), skill_terms
                )
            )
        ) as prepared:
            accepted = accepted_records(prepared)
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine(
                    get_rejected_records(prepared),
                    warehouse.lake,
                    "streamed_records",
                    str(batch_id),
                ),
                lambda: warehouse.load(accepted, ["record_id"], mentions=accepted),
            )

    run_available_now(records, warehouse.lake, "warehouse", write_batch)


def track_skill_demand(records: DataFrame, skill_terms: DataFrame, lake: Lake) -> Table:
    """Maintain distinct posting counts per skill over seven-day windows that slide by one day.

    A history table stores the days on which each posting mentioned a skill. A micro-batch increments
    only the windows that the history does not already cover for that posting and skill.
    """
    keys = ["window_start", "skill"]

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("postings").alias("postings"))

    demand_table = Table(
        lake.spark,
        lake.streams("skill_demand/counts"),
        SKILL_DEMAND_SCHEMA,
        key=keys,
        combine=aggregate_counts,
    )
    history_table = Table(
        lake.spark,
        lake.streams("skill_demand/days"),
        SKILL_DAYS_SCHEMA,
        partition_by=["month"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_skills = with_description_skills(
            repartition_if_small(batch_df, "record_id"), skill_terms
        )
        mentions = unnest(with_skills, "skills", "skill").select(
            "url", "skill", to_utc_date("collected_at").alias("day")
        )
        with cached(mentions.distinct()) as incoming:
            history = _get_overlapping_history(incoming, history_table.read())
            # Merge the counts first: once the mentions are in the history, they are no longer detected as new.
            demand_table.merge(
                aggregate_counts(_compute_window_increments(incoming, history)),
                batch_id,
            )
            new_mentions = incoming.join(
                history, incoming.columns, "left_anti"
            ).withColumn("month", trunc("day", "month"))
            history_table.append(new_mentions.hint("rebalance", "month"), batch_id)

    postings = records.filter(is_non_empty("url")).select(
        "record_id", "url", "collected_at", "description"
    )
    run_available_now(postings, lake, "skill_demand", write_batch)
    return demand_table


@named_query
def stream_jobs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert jobs, skills and job-skill links from the stream of scraped records, and return the jobs.

    This keeps the warehouse in sync with the scraper without full loads. The highest `record_id` per URL is kept
    regardless of arrival order. Rejected records are quarantined and add no skills.
    """
    warehouse = Warehouse.fresh(spark, data_dir)
    records = stream_table(spark, data_dir, "web_postings")
    skill_terms = read_table(spark, data_dir, "skill_terms")
    upsert_stream_to_warehouse(records, skill_terms, warehouse)
    return loaded_jobs(warehouse)


@named_query
def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that mention each skill over a sliding seven-day window.

    A weekly window smooths out the scraping schedule. Windows start daily at midnight UTC and count each URL once;
    late records update earlier windows.
    """
    records = stream_table(spark, data_dir, "web_postings")
    skill_terms = read_table(spark, data_dir, "skill_terms")
    return track_skill_demand(records, skill_terms, Lake.fresh(spark)).read()


def _get_overlapping_history(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return history for the batch's postings that may share a window with it. Other month partitions are pruned."""
    date_bounds = incoming.agg(
        date_sub(F.min("day"), WINDOW_DAYS), date_add(F.max("day"), WINDOW_DAYS)
    ).first()
    start, end = (lit(day).cast("date") for day in date_bounds)
    in_range = history.filter(
        col("month").between(trunc(start, "month"), end)
        & col("day").between(start, end)
    )
    return in_range.drop("month").join(incoming, "url", "left_semi")


def _compute_window_increments(incoming: DataFrame, history: DataFrame) -> DataFrame:
    mentions = union_all([incoming, history.withColumnRenamed("day", "earlier_day")])
    new_windows = array_except(
        _window_starts(collect_set("day")), _window_starts(collect_set("earlier_day"))
    )
    per_posting_skill = mentions.groupBy("url", "skill").agg(
        new_windows.alias("gained")
    )
    return unnest(per_posting_skill, "gained", "window_start").withColumn(
        "postings", lit(1)
    )


def _window_starts(days: Column) -> Column:
    return flatten(
        transform(
            days,
            lambda day: array(
                *(date_sub(day, offset) for offset in range(WINDOW_DAYS))
            ),
        )
    )
