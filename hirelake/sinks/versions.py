"""Versioned output directories, which allow an output to be updated without overwriting it.

Each write uses the next version number and is committed once Spark writes its `_SUCCESS` marker, so an
interrupted run leaves the previous state intact. A `full` version replaces all earlier versions, a `part` is
incremental, and a `fold` compacts all parts since the last full version. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from hirelake.storage import list_child_names, exists

FULL = "full"
INCREMENTAL = "part"
FOLD = "fold"
SUCCESS_MARKER = "_SUCCESS"

_VERSION_PATTERN = re.compile(
    rf"(\d{{8}})-({FULL}|{INCREMENTAL}|{FOLD})(?:-batch(\d+))?"
)


@dataclass(frozen=True)
class Version:
    """A single version of an output. `batch_id` identifies the micro-batch for streaming writes."""

    path: str
    number: int
    kind: str
    batch_id: int | None


def write_version(
    spark: SparkSession,
    writer: DataFrameWriter,
    output_path: str,
    kind: str = FULL,
    batch_id: int | None = None,
) -> str:
    """Write the next version of an output and return its path."""
    next_number = (
        max(
            (version.number for version in _list_all_versions(spark, output_path)),
            default=0,
        )
        + 1
    )
    path = f"{output_path}/{next_number:08d}-{kind}" + (
        "" if batch_id is None else f"-batch{batch_id}"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return path


def read_versions(reader: DataFrameReader, versions: Sequence[Version]) -> DataFrame:
    """Read multiple versions as one DataFrame. The option allows each to have its own partition directories."""
    return reader.option("ignoreInvalidPartitionPaths", True).load(
        [version.path for version in versions]
    )


def list_live_versions(spark: SparkSession, output_path: str) -> list[Version]:
    """Return the latest committed full version, if any, and later committed versions not replaced by compaction."""
    live_versions = []
    for version in reversed(list(_list_all_versions(spark, output_path))):
        is_compacted = (
            bool(live_versions)
            and live_versions[0].kind == FOLD
            and version.kind != FULL
        )
        if not is_compacted and exists(spark, f"{version.path}/{SUCCESS_MARKER}"):
            live_versions.insert(0, version)
            if version.kind == FULL:
                break
    return live_versions


def list_obsolete_versions(spark: SparkSession, output_path: str) -> list[Version]:
    """Return superseded and aborted versions, which a retention job may delete once no reader uses them."""
    live_versions = list_live_versions(spark, output_path)
    latest_number = live_versions[-1].number if live_versions else 0
    return [
        v
        for v in _list_all_versions(spark, output_path)
        if v.number < latest_number and v not in live_versions
    ]


def _list_all_versions(spark: SparkSession, output_path: str) -> Iterable[Version]:
    for name in list_child_names(spark, output_path):
        if match := _VERSION_PATTERN.fullmatch(name):
            number, kind, batch_id = match.groups()
            yield Version(
                f"{output_path}/{name}",
                int(number),
                kind,
                None if batch_id is None else int(batch_id),
            )
