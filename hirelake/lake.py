"""Paths for the data lake zones that jobs write to."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from hirelake.storage import new_temp_path


@dataclass(frozen=True)
class Lake:
    """A root directory on any Hadoop-compatible file system, divided into zones."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the session's shared temporary directory."""
        return cls(spark, new_temp_path(spark, "lake"))

    def raw(self, name: str) -> str:
        """Return the path for raw ingested records."""
        return self._path("raw", name)

    def processed(self, name: str) -> str:
        """Return the path for cleaned records."""
        return self._path("processed", name)

    def curated(self, name: str) -> str:
        """Return the path for a table published for analysts."""
        return self._path("curated", name)

    def warehouse(self, name: str) -> str:
        """Return the path for a typed table maintained by load jobs."""
        return self._path("warehouse", name)

    def quarantine(self, name: str) -> str:
        """Return the path for rejected files and records, along with their rejection reasons."""
        return self._path("quarantine", name)

    def reports(self, name: str) -> str:
        """Return the path for a JSON report."""
        return self._path("reports", name)

    def exports(self, name: str) -> str:
        """Return the path for an export to downstream tools."""
        return self._path("exports", name)

    def models(self, name: str) -> str:
        """Return the path for a trained model."""
        return self._path("models", name)

    def streams(self, name: str) -> str:
        """Return the path for a streaming job's checkpoints and tables."""
        return self._path("streams", name)

    def stores(self, *names: str) -> dict[str, str]:
        """Return the default directory for each named raw file store."""
        return {name: self._path("stores", name) for name in names}

    def _path(self, zone: str, name: str) -> str:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a folder inside the {zone} zone.")
        return f"{self.root.rstrip('/')}/{zone}/{name}"


def generate_batch_id() -> str:
    """Generate a batch ID from the current UTC timestamp. IDs sort chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")
