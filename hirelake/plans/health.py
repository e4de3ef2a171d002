"""Health checks for every stage of the lake, and summaries of check runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.common import empty_if_null, percent
from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.frames import union_all
from hirelake.operators.ranking import count_values
from hirelake.plans.files.audit import audit_files
from hirelake.plans.staging import is_rejected
from hirelake.plans.warehouse.links import validate_links
from hirelake.plans.web.clean import prepare_records
from hirelake.sinks.files import deliver, publish_report
from hirelake.sources.files import AGENCY_FOLDER, API_FOLDER, WEB_FOLDER, is_json_under
from hirelake.sources.tables import read_table, read_warehouse_tables

STATUSES = ("success", "warning", "failed", "not_tested")

RAW_FOLDERS = {"api": API_FOLDER, "web": WEB_FOLDER, "agency": AGENCY_FOLDER}

# Raw data always has some errors, so violation rates up to this only warn. Key constraints have zero tolerance.
RAW_TOLERANCE = 0.05


def evaluate_health_checks(
    files: DataFrame,
    sightings: DataFrame,
    records: DataFrame,
    warehouse: tuple[DataFrame, DataFrame, DataFrame],
) -> DataFrame:
    """Return each check's `name`, `status`, number of items `checked` and number of `problems`."""
    return union_all(
        [
            _with_status(
                union_all(
                    [
                        _check_files(files),
                        _check_offers(sightings),
                        _check_records(records),
                    ]
                ),
                RAW_TOLERANCE,
            ),
            _with_status(_check_keys(*warehouse), tolerance=0),
        ]
    )


def summarise_checks(check_runs: DataFrame) -> DataFrame:
    """Add a `summary` of check counts by status to each run, and move `checks` to `details`."""
    statuses = coalesce("checks.status", array())
    total = array_size(statuses)
    counts = {
        status: total - array_size(array_remove(statuses, status))
        for status in STATUSES
    }
    success_rate = concat(percent(counts["success"], total, 1).cast("string"), lit("%"))
    metrics = {
        "total": total,
        **counts,
        "other": total - sum(counts.values()),
        "success_rate": success_rate,
    }
    summary = struct(*(column.alias(name) for name, column in metrics.items()))
    return check_runs.withColumns({"summary": summary, "details": col("checks")}).drop(
        "checks"
    )


def run_health_checks(
    files: DataFrame,
    sightings: DataFrame,
    records: DataFrame,
    warehouse: tuple[DataFrame, DataFrame, DataFrame],
    lake: Lake,
    batch_id: str,
) -> DataFrame:
    """Run the health checks, write a report with timestamp, summary and details, and return the check results."""
    checks = evaluate_health_checks(files, sightings, records, warehouse)
    check_run = checks.agg(
        sort_array(collect_list(struct(*checks.columns))).alias("checks")
    )
    return publish_report(
        summarise_checks(check_run), lake, f"health/{batch_id}"
    ).select(inline("details"))


@named_query
def lake_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that raw files are readable, collected records are valid and warehouse key constraints hold.

    One run covers data quality across the lake. A low error rate in collected data is a warning, while any key
    violation is a failure. A check with no applicable rows is `not_tested`.
    """
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("lake_files", "api_offers", "web_postings")
    )
    return run_health_checks(
        *inputs,
        read_warehouse_tables(spark, data_dir),
        Lake.fresh(spark),
        generate_batch_id(),
    )


@named_query
def check_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored run's checks by status and compute its success rate.

    The summary shows at a glance whether a run needs attention. Unknown statuses count as `other`, so the counts
    always add up to the total. Each run is also written as JSON with its details.
    """
    summaries = summarise_checks(read_table(spark, data_dir, "check_runs"))
    runs = deliver(summaries, Lake.fresh(spark).reports("check_runs"))
    return runs.select("check_run_id", "checked_at", "summary.*")


def _check_files(files: DataFrame) -> DataFrame:
    is_unreadable = col("status").isin("corrupt", "no_results")
    conditions = {
        f"{source}_files_readable": when(is_json_under(folder), is_unreadable)
        for source, folder in RAW_FOLDERS.items()
    }
    return _count_violations(audit_files(files), conditions)


def _check_offers(sightings: DataFrame) -> DataFrame:
    deduped = sightings.select(
        "sighting_id", (empty_if_null("id") == "").alias("lacks_id")
    ).distinct()
    return _count_violations(deduped, {"offers_have_ids": col("lacks_id")})


def _check_records(records: DataFrame) -> DataFrame:
    deduped = (
        prepare_records(records)
        .select("record_id", "date_invalid", is_rejected().alias("rejected"))
        .distinct()
    )
    return _count_violations(
        deduped,
        {
            "records_fit_warehouse": col("rejected"),
            "record_dates_readable": col("date_invalid"),
        },
    )


def _check_keys(jobs: DataFrame, skills: DataFrame, job_skills: DataFrame) -> DataFrame:
    conditions = {
        f"links_have_{parent}s": array_contains("reasons", f"missing_{parent}")
        for parent in ("job", "skill")
    }
    link_checks = _count_violations(
        validate_links(jobs, skills, job_skills), conditions
    )
    return link_checks.unionByName(
        _count_violations(count_values(jobs, "url"), {"urls_are_unique": col("n") > 1})
    )


def _count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Evaluate several checks in one pass. Each condition is true for a violation and null where not applicable."""
    counts = (
        struct(
            lit(name).alias("name"),
            count(condition).alias("checked"),
            count_if(condition).alias("problems"),
        )
        for name, condition in conditions.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _with_status(counts: DataFrame, tolerance: float) -> DataFrame:
    checked = col("checked")
    problems = col("problems")
    status = (
        when(checked == 0, "not_tested")
        .when(problems == 0, "success")
        .when(problems / checked <= tolerance, "warning")
        .otherwise("failed")
    )
    return counts.select("name", status.alias("status"), checked, problems)
