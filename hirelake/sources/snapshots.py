"""Processed snapshots: JSON arrays of cleaned jobs with their skills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, explode, isnotnull, max_by, struct

from hirelake.functions.common import empty_array_if_null
from hirelake.functions.dates import parse_iso_timestamp
from hirelake.functions.documents import parse_json_array
from hirelake.sources.files import PROCESSED_FOLDER, is_json_under

JOB = "location: string, contract_type: string, source: string, scraped_at: string, skills: array<string>"


def read_latest_snapshot(files: DataFrame, store: str) -> DataFrame:
    """Return the jobs in a store's latest snapshot, or no rows if it is malformed. Older files are not parsed."""
    snapshots = files.filter(is_json_under(PROCESSED_FOLDER) & (col("store") == store))
    latest_file_id = snapshots.agg(
        max_by("file_id", struct("modified_at", "path", "file_id"))
    ).scalar()
    exploded = snapshots.filter(col("file_id") == latest_file_id).select(
        explode(parse_json_array("content", JOB)).alias("job")
    )
    jobs = exploded.filter(isnotnull("job")).select("job.*")
    normalized_columns = {
        "scraped_at": parse_iso_timestamp("scraped_at"),
        "skills": empty_array_if_null(array_compact("skills")),
    }
    return jobs.withColumns(normalized_columns)
