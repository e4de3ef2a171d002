"""Validate raw files and report why any are unusable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    octet_length,
    to_json,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.documents import parse_json_array, parse_object
from hirelake.lake import Lake
from hirelake.sinks.quarantine import quarantine
from hirelake.sources.files import AGENCY_FOLDER, API_FOLDER, WEB_FOLDER
from hirelake.sources.tables import read_table
from hirelake.storage import pin

# Records are only counted, so parsing a single field is enough.
_RECORD_SCHEMA = "id: string"
_ENVELOPE_SCHEMA = f"resultats: array<struct<{_RECORD_SCHEMA}>>, jobs: array<struct<{_RECORD_SCHEMA}>>, metadata: struct<total_jobs: variant>"


def audit_files(files: DataFrame) -> DataFrame:
    """Return each raw file with its `size_bytes`, its number of `records` and the first `status` that applies."""
    path = col("path")
    is_api = path.startswith(API_FOLDER)
    is_json = path.endswith(".json")
    raw_files = files.filter(
        is_api | path.startswith(WEB_FOLDER) | path.startswith(AGENCY_FOLDER)
    )
    parsed = raw_files.withColumns(
        {
            "root": when(is_json, parse_object("content", _ENVELOPE_SCHEMA)),
            "listed": when(
                is_json, array_size(parse_json_array("content", _RECORD_SCHEMA))
            ),
        }
    )
    posting_count = coalesce(
        "listed", array_size("root.jobs"), when(isnotnull("root"), 1)
    )
    status = (
        when(~is_json, "not_json")
        .when(isnull("root") & isnull("listed"), "corrupt")
        .when(isnull("records"), "no_results")
        .when(col("records") == 0, "empty")
        .when(
            _variant_to_double(col("root.metadata.total_jobs")) != col("records"),
            "count_mismatch",
        )
        .otherwise("ok")
    )
    with_counts = parsed.withColumn(
        "records", when(is_api, array_size("root.resultats")).otherwise(posting_count)
    )
    size_bytes = octet_length("content").cast("bigint")
    return with_counts.withColumns({"size_bytes": size_bytes, "status": status}).drop(
        "root", "listed"
    )


def run_file_audit(files: DataFrame, lake: Lake) -> DataFrame:
    """Audit the raw files and copy the corrupt ones to quarantine."""
    is_corrupt = col("status") == "corrupt"
    audited = pin(
        audit_files(files).withColumn("content", when(is_corrupt, col("content")))
    )
    quarantine(
        audited.filter(is_corrupt).select("store", "path", "content"),
        lake,
        "corrupt_files",
    )
    return audited.select("file_id", "store", "path", "size_bytes", "status", "records")


@named_query
def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, record count and validation status of every raw file.

    Loaders skip bad files silently, so use this report to find them. The status is `not_json`, `corrupt`,
    `no_results`, `empty`, `count_mismatch` or `ok`. Corrupt files are copied to quarantine.
    """
    return run_file_audit(read_table(spark, data_dir, "lake_files"), Lake.fresh(spark))


def _variant_to_double(value: Column) -> Column:
    # Serializing to JSON keeps strings quoted, so numeric strings are not cast to numbers.
    return to_json(value).try_cast("double")
