"""Read stored files as rows of `file_id`, `store`, `path`, `modified_at` and `content`."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    lit,
    locate,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from hirelake.functions.urls import file_date, last_path_segment
from hirelake.operators.frames import empty_dataframe, union_all
from hirelake.schemas import TABLE_SCHEMAS
from hirelake.session import with_settings
from hirelake.sources.fallback import SOURCE_ERRORS, report_failure
from hirelake.storage import absolute_path

LOCAL = "local"
REMOTE = "remote"

# Maps each configured store (`LOCAL`, `REMOTE` or both) to its root directory.
Stores = Mapping[str, str]

API_FOLDER = "raw/api/"
RECEIPT_FOLDER = "receipts/api/"
WEB_FOLDER = "raw/web/"
AGENCY_FOLDER = "raw/agency/"
PROCESSED_FOLDER = "processed/"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Raw files are expensive per byte: opening one takes about as long as parsing and cleaning this many bytes.
_OPEN_COST_BYTES = 4 << 10


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lowers the file open cost so files are packed into partitions by size.

    Spark's default open cost is 4 MB per file. With envelopes of a few kilobytes, each task then reads
    only a few files and writes a tiny output file that every downstream step has to open.
    """
    return with_settings(
        spark, {"spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES)}
    )


def read_store(
    spark: SparkSession, root: str, store: str, folder: str = ""
) -> DataFrame:
    """Read all non-empty files in a store, or in one `folder` of it, with paths relative to `root`.

    Works on any Hadoop file system. Path filters are pushed down to the listing, so excluded files are never opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _to_lake_files(reader.load(f"{root}/{folder}"), root, store)


def read_stores(spark: SparkSession, stores: Stores, folder: str = "") -> DataFrame:
    """Union the files of multiple stores. Stores that are missing or cannot be listed are reported and skipped."""
    store_dfs = []
    for store, root in stores.items():
        try:
            store_dfs.append(read_store(spark, root, store, folder))
        except SOURCE_ERRORS as error:
            report_failure(store, error)
    return union_all(store_dfs) if store_dfs else empty_files_frame(spark)


def empty_files_frame(spark: SparkSession) -> DataFrame:
    return empty_dataframe(spark, StructType.fromDDL(TABLE_SCHEMAS["lake_files"]))


def stream_store(
    spark: SparkSession, root: str, store: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream files as they arrive under `root`. This is the streaming equivalent of `read_store`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    binary_files = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(root)
    return _to_lake_files(binary_files, root, store)


def read_landed(spark: SparkSession, landing_zone: str, folder: str) -> DataFrame:
    """Read line-delimited envelopes from the landing zone, exposing them to loads as remote files in `folder`."""
    lines = spark.read.option("recursiveFileLookup", True).text(landing_zone)
    return lines.select(
        xxhash64("value").alias("file_id"),
        lit(REMOTE).alias("store"),
        concat(lit(folder), get_json_object("value", "$.file_name")).alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("content"),
    )


def is_json_under(folder: str) -> Column:
    """Check whether a file is a `.json` file at any depth under `folder`."""
    return col("path").startswith(folder) & col("path").endswith(".json")


def is_listed_in(folder: str) -> Column:
    """Check whether a JSON file is visible to a load: remote listing is by prefix, local listing is non-recursive."""
    is_direct_child = locate("/", "path", len(folder) + 1) == 0
    return is_json_under(folder) & (
        (col("store") == REMOTE) | ((col("store") == LOCAL) & is_direct_child)
    )


def is_in_date_range(start: date | None, end: date | None) -> Column:
    """Check whether a file name contains a date in the inclusive range. A bound of None is open-ended."""
    lower_bound, upper_bound = (
        f"{day:%Y%m%d}" if day else digit * 8
        for day, digit in ((start, "0"), (end, "9"))
    )
    return file_date(last_path_segment("path")).between(lower_bound, upper_bound)


def _to_lake_files(binary_files: DataFrame, root: str, store: str) -> DataFrame:
    # Only this column supports file pruning. It holds a URI, so a plus sign must not be decoded as a space.
    uri = col("_metadata.file_path")
    encoded_path = regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    prefix = absolute_path(binary_files.sparkSession, root).rstrip("/") + "/"
    return binary_files.select(
        xxhash64(lit(store), uri).alias("file_id"),
        lit(store).alias("store"),
        substr(decoded_path, lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )
