"""ETL from raw API files to the enriched offers table in the warehouse, or to CSV."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from hirelake.catalog import named_query
from hirelake.functions.common import length_violations
from hirelake.functions.dates import utc_midnight
from hirelake.lake import Lake
from hirelake.operators.picks import last_per_key
from hirelake.parallel import run_concurrently
from hirelake.plans.api.enrich import DATE_COLUMNS, enrich_offers
from hirelake.plans.staging import LoadCounts, is_rejected, stage_records
from hirelake.schemas import API_SOURCE
from hirelake.sinks.files import read_records, write_records
from hirelake.sinks.quarantine import quarantine
from hirelake.sinks.table import Table
from hirelake.sources.api_files import (
    select_api_files,
    read_api_files,
    read_offers,
    find_unreadable_api_files,
)
from hirelake.sources.tables import read_table

log = logging.getLogger(__name__)

# Default collection period for the named queries.
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 6, 30)

API_JOBS_SCHEMA = """
    id string, intitule string, description_clean string, entreprise_clean string, lieu_travail string,
    type_contrat string, contract_type_std string, experience_level string, min_salary double,
    max_salary double, salary_periodicity string, currency string, date_creation timestamp,
    date_actualisation timestamp, keyword_count int, has_python int, has_java int, has_javascript int,
    has_sql int, has_aws int, has_machine_learning int, etl_timestamp timestamp, source string
"""

# Maximum lengths of the table's string columns.
API_JOB_MAX_LENGTHS = {
    "id": 100,
    "intitule": 255,
    "entreprise_clean": 255,
    "lieu_travail": 255,
    "type_contrat": 50,
}

EXPORT_SCHEMA = """
    id string, description string, intitule_clean string, description_clean string, lieu_clean string,
    entreprise_clean string, min_salary double, max_salary double, salary_periodicity string, currency string,
    contract_type_std string, experience_level string, date_creation date, date_actualisation date,
    extracted_keywords array<string>
"""


def api_jobs_table(lake: Lake) -> Table:
    """Return the warehouse table of enriched offers."""
    return Table(lake.spark, lake.warehouse("api_jobs"), API_JOBS_SCHEMA, key=["id"])


def export_folder(lake: Lake, start: date) -> str:
    """Return the CSV export directory for the date range beginning on `start`."""
    return lake.exports(f"api_offers_{start:%Y%m%d}")


def as_api_jobs(enriched: DataFrame) -> DataFrame:
    """Map enriched offers to the column names and types of the warehouse table."""
    return enriched.withColumns(
        {
            "lieu_travail": col("lieu"),
            **{name: utc_midnight(name) for name in DATE_COLUMNS},
            "etl_timestamp": current_timestamp(),
            "source": lit(API_SOURCE),
        }
    )


def run_api_etl(
    files: DataFrame,
    lake: Lake,
    start: date,
    end: date,
    *,
    warehouse: bool = True,
    csv: bool = False,
) -> LoadCounts:
    """Enrich the offers in files dated `start` to `end` and write them to the selected outputs."""
    csv_folder = export_folder(lake, start) if csv else None
    api_files = read_api_files(files, start, end)
    return load_api_files(
        api_files,
        lake,
        _format_date_range(start, end),
        warehouse=warehouse,
        csv_folder=csv_folder,
    )


def load_api_files(
    files: DataFrame,
    lake: Lake,
    batch: str,
    *,
    warehouse: bool = True,
    csv_folder: str | None = None,
    day_by_day: bool = False,
) -> LoadCounts:
    """Enrich the offers in the given files once and write them to the selected outputs.

    Offers are upserted into the warehouse by id, so overlapping batches and reruns are safe.
    Offers that exceed a column length limit are quarantined but still included in the CSV.
    With `day_by_day`, the result is equivalent to loading each file name date separately, in chronological order.
    """
    enriched = enrich_offers(read_offers(files, per_day=day_by_day)).withColumn(
        "lieu_travail", col("lieu")
    )
    validated = enriched.withColumn(
        "reasons", length_violations(API_JOB_MAX_LENGTHS if warehouse else {})
    )
    (offers, counts), _ = run_concurrently(
        lake.spark,
        lambda: stage_records(validated),
        lambda: quarantine(find_unreadable_api_files(files), lake, "api_files", batch),
    )
    valid_offers = offers.filter(~is_rejected())
    if day_by_day:
        valid_offers = last_per_key(
            valid_offers,
            ["id"],
            ["file_date"],
            valid_offers.drop("description").columns,
        )
    write_actions = []
    if warehouse:
        write_actions.append(
            lambda: api_jobs_table(lake).merge(as_api_jobs(valid_offers))
        )
        write_actions.append(
            lambda: quarantine(offers.filter(is_rejected()), lake, "api_offers", batch)
        )
    if csv_folder:
        write_actions.append(
            lambda: write_records(
                offers.to(StructType.fromDDL(EXPORT_SCHEMA)), csv_folder, "csv"
            )
        )
    run_concurrently(lake.spark, *write_actions)
    log.info("API batch %s: %s", batch, counts)
    return counts


@named_query
def api_file_selection(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """List the raw API files that a load of the period would read, deduplicated by file name.

    The same page often exists in both stores and must be read only once. The local copy takes precedence, then the
    path that sorts first. Selection uses only the date in the file name, so no files need to be opened.
    """
    return select_api_files(read_table(spark, data_dir, "lake_files"), start, end)


@named_query
def api_files_read(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Read the period's raw API files as flattened offers, keeping the first occurrence of each id.

    This runs only the extract step, for inspecting offers before any transformation. Files are ordered by
    name. Offers without an id are dropped, and unreadable files are quarantined.
    """
    api_files = read_api_files(read_table(spark, data_dir, "lake_files"), start, end)
    quarantine(
        find_unreadable_api_files(api_files),
        Lake.fresh(spark),
        "api_files",
        _format_date_range(start, end),
    )
    return read_offers(api_files)


@named_query
def api_etl_load(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Load the period's raw API files into the enriched offers table and return that table.

    This is the main API job. It produces one typed row per offer id, with cleaned text, salary, categories and
    technology flags. An offer that exceeds a column length limit is quarantined instead of failing the load.
    """
    lake = Lake.fresh(spark)
    run_api_etl(read_table(spark, data_dir, "lake_files"), lake, start, end)
    return api_jobs_table(lake).read()


@named_query
def api_etl_csv_export(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Export the period's enriched offers to CSV without writing to the warehouse, and read them back.

    The export is for users and tools without warehouse access. It has no length limits and preserves line
    breaks, arrays and the distinction between nulls and empty strings.
    """
    lake = Lake.fresh(spark)
    run_api_etl(
        read_table(spark, data_dir, "lake_files"),
        lake,
        start,
        end,
        warehouse=False,
        csv=True,
    )
    return read_records(
        spark, export_folder(lake, start), StructType.fromDDL(EXPORT_SCHEMA), "csv"
    )


def _format_date_range(start: date, end: date) -> str:
    return f"{start:%Y%m%d}-{end:%Y%m%d}"
