"""Staging of validated records and collection of load metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_size, count, count_if

from hirelake.storage import pin


@dataclass(frozen=True)
class LoadCounts:
    """Record counts reported by a load."""

    read: int = 0
    rejected: int = 0

    @property
    def loaded(self) -> int:
        return self.read - self.rejected

    def __str__(self) -> str:
        return f"{self.read} read, {self.rejected} rejected, {self.loaded} loaded"


def is_rejected() -> Column:
    """Return a predicate that is true for records with any rejection `reasons`."""
    return array_size("reasons") > 0


def stage_records(records: DataFrame) -> tuple[DataFrame, LoadCounts]:
    """Materialize records and their `reasons` once for all outputs, collecting load counts in the same pass."""
    observation = Observation()
    staged = pin(
        records.observe(
            observation,
            count("*").alias("read"),
            count_if(is_rejected()).alias("rejected"),
        )
    )
    return staged, LoadCounts(**observation.get)
