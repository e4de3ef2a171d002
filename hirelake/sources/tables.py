"""Read the input tables and deduplicate them to one row per offer or posting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.functions.common import is_non_empty
from hirelake.operators.balance import repartition_if_small
from hirelake.operators.picks import first_per_key, last_per_key
from hirelake.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from hirelake.storage import exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def find_missing_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables and columns missing from `data_dir`. Missing columns would be read as null."""
    missing = []
    for name, schema in TABLE_SCHEMAS.items():
        if exists(spark, table_path(data_dir, name)):
            actual_columns = spark.read.parquet(table_path(data_dir, name)).columns
            missing += [
                f"{name}.{column}"
                for column in StructType.fromDDL(schema).names
                if column not in actual_columns
            ]
        else:
            missing.append(name)
    return missing


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the `jobs`, `skills` and `job_skills` tables from `data_dir`."""
    return tuple(read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES)


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work. If small, repartition it across all cores by its first column."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal streaming source path must be a directory; a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def first_offers(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return each offer id with `columns` from its first sighting in extraction order (file name, then position)."""
    return first_per_key(
        sightings.filter(is_non_empty("id")),
        ["id"],
        ["file_name", "pos", "sighting_id"],
        columns,
    )


def current_offers(
    sightings: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return each offer id with `columns` from its latest sighting and `aggregates` over all its sightings."""
    return last_per_key(
        sightings.filter(is_non_empty("id")),
        ["id"],
        ["fetched_at", "sighting_id"],
        columns,
        **aggregates,
    )


def get_latest_postings(records: DataFrame, *columns: str) -> DataFrame:
    """Return each posting URL with `columns` from its most recently loaded record."""
    return last_per_key(
        records.filter(is_non_empty("url")), ["url"], ["record_id"], columns
    )
