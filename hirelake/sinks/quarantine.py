"""Quarantine storage that keeps invalid files and records intact so they can be fixed and reprocessed."""

from pyspark.sql import DataFrame

from hirelake.lake import Lake
from hirelake.sinks.versions import list_live_versions, write_version
from hirelake.storage import list_child_names


def quarantine(
    rejected: DataFrame, lake: Lake, name: str, batch_id: str = "all"
) -> None:
    """Write a batch's rejected rows to quarantine. Rerunning a batch overwrites only that batch's output."""
    write_version(
        lake.spark,
        rejected.write.format("parquet"),
        lake.quarantine(f"{name}/{batch_id}"),
    )


def read_quarantine(lake: Lake, name: str) -> DataFrame:
    """Read the rows quarantined under `name` by the latest run of each batch."""
    folder = lake.quarantine(name)
    batch_paths = (
        f"{folder}/{batch_id}" for batch_id in list_child_names(lake.spark, folder)
    )
    paths = [
        version.path
        for batch_path in batch_paths
        for version in list_live_versions(lake.spark, batch_path)
    ]
    if not paths:
        raise FileNotFoundError(f"No run has written to {folder}.")
    return lake.spark.read.parquet(*paths)
