"""Read search requests from a configuration file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode, raise_error

from hirelake.functions.documents import parse_json_array
from hirelake.schemas import TABLE_SCHEMAS


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of search requests. A missing `request_id` defaults to the 1-based position."""
    parse_error = raise_error(lit(f"{path} is not a JSON list of search requests."))
    entries = coalesce(
        parse_json_array("value", TABLE_SCHEMAS["search_requests"]), parse_error
    )
    exploded = spark.read.text(path, wholetext=True).select(
        posexplode(entries).alias("pos", "request")
    )
    requests = exploded.filter(isnotnull("request")).select("pos", "request.*")
    return requests.withColumn(
        "request_id", coalesce("request_id", col("pos") + 1)
    ).drop("pos")
