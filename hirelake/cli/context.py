"""Resolve CLI arguments to job inputs and outputs."""

import argparse
import os
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.frames import union_all
from hirelake.plans.files.landed import with_landed_files
from hirelake.plans.warehouse.tables import Warehouse
from hirelake.plans.web.etl import Outputs
from hirelake.schemas import WAREHOUSE_TABLES
from hirelake.session import build_session
from hirelake.sinks.database import Database
from hirelake.sources.files import (
    LOCAL,
    REMOTE,
    Stores,
    empty_files_frame,
    read_stores,
    stream_store,
)
from hirelake.sources.tables import read_table, stream_table, table_path
from hirelake.sources.vocabulary import builtin_skill_terms
from hirelake.storage import exists

# These JDBC properties are read from environment variables to keep them out of the process list.
JDBC_ENV_VARS = {
    "user": "HIRELAKE_JDBC_USER",
    "password": "HIRELAKE_JDBC_PASSWORD",
    "driver": "HIRELAKE_JDBC_CLASS",
}


@dataclass(frozen=True)
class Run:
    """Context for one CLI invocation. The Spark session is created lazily on first use."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def lake(self) -> Lake:
        if not self.args.lake:
            raise SystemExit("This job needs a lake; name its root folder with --lake.")
        return Lake(self.spark, self.args.lake)

    @property
    def data_dir(self) -> str:
        if not self.args.data:
            raise SystemExit(
                "This job reads input tables; name their folder with --data."
            )
        return self.args.data

    @cached_property
    def batch(self) -> str:
        return self.args.batch or generate_batch_id()

    @cached_property
    def day(self) -> date:
        return self.args.day or datetime.now(UTC).date()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def stores(self, *required: str) -> Stores:
        """Return the root folders of the configured stores, exiting if a required store is not configured."""
        roots = {LOCAL: self.args.local_store, REMOTE: self.args.remote_store}
        for store in required:
            if not roots[store]:
                raise SystemExit(
                    f"This job needs the {store} store; name its folder with --{store}-store."
                )
        return {store: root for store, root in roots.items() if root}

    def files(self) -> DataFrame:
        """Read files from the configured stores that can be listed, or from `lake_files` if none are configured."""
        return (
            read_stores(self.spark, self.stores())
            if self.stores()
            else self.table("lake_files")
        )

    def files_to_load(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Like `files`, but include the lake's landed files when no stores are configured.

        The date range applies only to the landed API files.
        """
        if self.stores():
            return self.files()
        listed_files = (
            self.table("lake_files")
            if self._has_table("lake_files")
            else empty_files_frame(self.spark)
        )
        return with_landed_files(listed_files, self.lake, start, end)

    def file_stream(self) -> DataFrame:
        streams = [
            stream_store(self.spark, root, store)
            for store, root in self.stores().items()
        ]
        return union_all(streams) if streams else self.stream("lake_files")

    def skill_terms(self) -> DataFrame:
        """Return the `skill_terms` table, falling back to the built-in dictionary."""
        return (
            self.table("skill_terms")
            if self._has_table("skill_terms")
            else builtin_skill_terms(self.spark)
        )

    def warehouse(self) -> Warehouse:
        """Return the lake's warehouse, seeded from the input warehouse tables if they all exist."""
        seed_tables = (
            WAREHOUSE_TABLES if all(map(self._has_table, WAREHOUSE_TABLES)) else ()
        )
        return Warehouse(self.lake, *map(self.table, seed_tables))

    def outputs(self) -> Outputs:
        return Outputs(
            warehouse=None if self.args.skip_warehouse else self.warehouse(),
            lake_snapshot=not self.args.skip_snapshot,
            local_copy=(
                Lake(self.spark, self.args.local_copy) if self.args.local_copy else None
            ),
            snapshot_format=self.args.format,
        )

    def database(self) -> Database:
        properties = {
            name: os.environ[env_var]
            for name, env_var in JDBC_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(
            self.spark, self.args.jdbc_url, properties, self.args.connections
        )

    def _has_table(self, name: str) -> bool:
        return bool(self.args.data) and exists(
            self.spark, table_path(self.args.data, name)
        )
