"""A Parquet table with schema enforcement and atomic writes.

A merge writes only the new and changed rows, so a small batch does not rewrite a large table. To adopt a
transactional table format, only this class needs to change.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hirelake.operators.frames import empty_dataframe, union_all
from hirelake.operators.picks import last_per_key
from hirelake.sinks.versions import (
    FOLD,
    FULL,
    INCREMENTAL,
    Version,
    list_live_versions,
    read_versions,
    write_version,
)
from hirelake.storage import size_in_bytes

# Once this many deltas (incremental versions) accumulate, the next write compacts them first to keep reads fast.
MOST_PARTS = 30

# Compaction rewrites the whole table only when the deltas exceed this fraction of the last full version's size.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class Table:
    """A table at `path`, created on first write.

    `key` lists the non-null columns that `merge` matches on. The latest row for each key wins,
    unless `combine` is provided to aggregate existing and new rows by key. `initial` supplies
    the table's contents before the first write.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    initial: DataFrame | None = None
    partition_by: Sequence[str] = ()

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest committed write. Later writes do not affect it."""
        versions = list_live_versions(self.spark, self.path)
        if not versions:
            return (
                empty_dataframe(self.spark, self.struct)
                if self.initial is None
                else self._typed(self.initial)
            )
        if len(versions) == 1 or not self.key:
            return self._scan(versions).select(*self.columns)

        # Merge only the keys present in the deltas; all other base rows pass through unchanged.
        base = self._scan(versions[:1])
        deltas = self._scan(versions[1:])
        join_keys = list(self.key)
        if self.combine:
            changed = self.combine(
                deltas.unionByName(base.join(deltas, join_keys, "left_semi"))
            )
        else:
            changed = self._folded(versions[1:])
        return (
            base.join(deltas, join_keys, "left_anti")
            .unionByName(changed)
            .select(*self.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, FULL)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table without a key. Replaying a micro-batch with the same `batch_id` adds no rows."""
        self._add(rows, batch_id)

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must be unique per key or already aggregated by `combine`."""
        self._add(rows, batch_id)

    def _add(self, rows: DataFrame, batch_id: int | None) -> None:
        versions = list_live_versions(self.spark, self.path)
        if not versions:
            self._write(self._on_top_of_initial(self._typed(rows)), FULL, batch_id)
        elif batch_id is not None and versions[-1].batch_id == batch_id:
            # The batch is already written, but it must still be evaluated for the stream to commit its state.
            rows.write.format("noop").mode("append").save()
        else:
            if len(versions) > MOST_PARTS:
                self._compact(versions)
            self._write(rows, INCREMENTAL, batch_id)

    def _compact(self, versions: Sequence[Version]) -> None:
        base_size, *delta_sizes = (
            size_in_bytes(self.spark, version.path) for version in versions
        )
        rows, kind = (
            (self.read(), FULL)
            if sum(delta_sizes) > COMPACTION_RATIO * base_size
            else (self._folded(versions[1:]), FOLD)
        )
        self._write(rows.hint("rebalance", *self.partition_by), kind)

    def _folded(self, parts: Sequence[Version]) -> DataFrame:
        """Merge the given deltas into one DataFrame, resolving duplicate keys if the table has a key."""
        rows = self._scan(parts)
        if len(parts) == 1 or not self.key:
            return rows
        if self.combine:
            return self.combine(rows)
        return last_per_key(rows, self.key, [col("_metadata.file_path")], self.columns)

    def _on_top_of_initial(self, rows: DataFrame) -> DataFrame:
        if self.initial is None:
            return rows
        inputs = self._typed(self.initial), rows
        unioned = union_all(
            df.withColumn("_layer", lit(precedence))
            for precedence, df in enumerate(inputs)
        )
        if self.combine:
            return self.combine(unioned)
        return (
            last_per_key(unioned, self.key, ["_layer"], self.columns)
            if self.key
            else unioned
        )

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None = None) -> None:
        writer = (
            self._typed(rows).write.format("parquet").partitionBy(*self.partition_by)
        )
        write_version(self.spark, writer, self.path, kind, batch_id)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return read_versions(
            self.spark.read.format("parquet").schema(self.struct), versions
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the table schema, filling missing columns with nulls."""
        return rows.to(self.struct)
