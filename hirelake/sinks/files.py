"""Versioned JSON and CSV output. Each write creates a new version that replaces the previous one."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, from_json, to_json
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from hirelake.lake import Lake
from hirelake.operators.frames import empty_dataframe
from hirelake.sinks.versions import list_live_versions, write_version
from hirelake.storage import write_text_file

# Pointer file that gives external consumers the folder name of the output's current version.
POINTER_FILE = "_CURRENT"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Reader and writer options for a lossless round trip.
FORMAT_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable across tasks, so limit their size.
        "maxRecordsPerFile": "100000",
    },
}


def check_format(file_format: str) -> None:
    """Fail fast with a ValueError if the file format is unsupported."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Cannot write {file_format!r}; choose one of {', '.join(FORMAT_OPTIONS)}."
        )


def write_records(df: DataFrame, path: str, file_format: str = "json") -> str:
    """Write UTF-8 files with ISO dates and return their folder. For CSV, nested columns are serialised as JSON."""
    check_format(file_format)
    if file_format == "csv":
        df = df.withColumns(
            {
                field.name: to_json(field.name, FORMAT_OPTIONS["json"])
                for field in _get_nested_fields(df.schema)
            }
        )
    folder = write_version(
        df.sparkSession,
        df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]),
        path,
    )
    write_text_file(
        df.sparkSession, f"{path}/{POINTER_FILE}", folder.rpartition("/")[2]
    )
    return folder


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version, or None if there is none."""
    return next((version.path for version in list_live_versions(spark, path)), None)


def read_records(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "json"
) -> DataFrame:
    """Read the latest version committed by `write_records`, or return an empty DataFrame if there is none."""
    check_format(file_format)
    folder = current_folder(spark, path)
    if folder is None:
        return empty_dataframe(spark, schema)
    reader = spark.read.format(file_format).options(
        **FORMAT_OPTIONS[file_format], mode="FAILFAST"
    )
    if file_format == "json":
        return reader.schema(schema).load(folder)
    nested = _get_nested_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested else field
            for field in schema
        ]
    )
    # An empty field is null and "" is an empty string. Spark distinguishes them only if `nullValue` matches neither.
    df = reader.schema(csv_schema).option("nullValue", uuid.uuid4().hex).load(folder)
    return df.withColumns(
        {
            field.name: from_json(field.name, field.dataType, _TIMESTAMP_OPTIONS)
            for field in nested
        }
    )


def deliver(df: DataFrame, path: str, file_format: str = "json") -> DataFrame:
    """Write `df` to `path` and read it back."""
    write_records(df, path, file_format)
    return read_records(df.sparkSession, path, df.schema, file_format)


def publish_report(report: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Write a report as JSON with a generation timestamp, replacing the previous version, and read it back."""
    timestamped = report.hint("rebalance").withColumn(
        "generated_at", current_timestamp()
    )
    return deliver(timestamped, lake.reports(name)).drop("generated_at")


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]
