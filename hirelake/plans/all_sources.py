"""Load all sources in a single run, isolating failures per source."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hirelake.catalog import named_query
from hirelake.parallel import run_concurrently
from hirelake.plans.api.etl import PERIOD_END, run_api_etl
from hirelake.plans.warehouse.tables import Warehouse
from hirelake.plans.web.etl import SOURCE_FOLDERS, Outputs, run_web_etl
from hirelake.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCES = ("api", *SOURCE_FOLDERS)
DEFAULT_RANGE = timedelta(days=7)


class SourceLoadResult(NamedTuple):
    """Load status and record counts for one source."""

    source: str
    status: str
    records_read: int = 0
    records_rejected: int = 0
    records_loaded: int = 0


def run_all_sources(
    files: DataFrame,
    skill_terms: DataFrame,
    warehouse: Warehouse,
    run_day: date,
    sources: Sequence[str] = SOURCES,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load each source and return one row per source with its record counts and status (`ok`, `empty` or `failed`).

    `start` and `end` apply only to API files and default to the week ending on `run_day`.
    """
    if not sources or set(sources) - set(SOURCES):
        raise ValueError(f"Choose the sources from {', '.join(SOURCES)}.")
    lake = warehouse.lake

    def load_source(source: str) -> SourceLoadResult:
        try:
            if source == "api":
                counts = run_api_etl(
                    files, lake, start or run_day - DEFAULT_RANGE, end or run_day
                )
            else:
                counts = run_web_etl(
                    files,
                    skill_terms,
                    lake,
                    source,
                    f"{run_day:%Y%m%d}",
                    Outputs(warehouse),
                )
        except Exception:
            log.exception("The load of %s failed", source)
            return SourceLoadResult(source, "failed")
        return SourceLoadResult(
            source,
            "ok" if counts.read else "empty",
            counts.read,
            counts.rejected,
            counts.loaded,
        )

    def load_sequentially(group: Sequence[str]) -> list[SourceLoadResult]:
        return [load_source(source) for source in group if source in sources]

    # Scraped sources share target tables and must load sequentially; the API has its own table and runs in parallel.
    group_results = run_concurrently(
        lake.spark,
        *(
            partial(load_sequentially, group)
            for group in (["api"], list(SOURCE_FOLDERS))
        ),
    )
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(
            [result._asdict() for group in group_results for result in group]
        )
    )


@named_query
def all_sources_etl_run(
    spark: SparkSession, data_dir: str, run_day: date = PERIOD_END
) -> DataFrame:
    """Load the last week of API files and all scraped files, and report record counts per source.

    This is the daily job. A source that raises an error is reported as `failed` without stopping the others.
    Invalid files and records are quarantined and never fail a source.
    """
    warehouse = Warehouse.fresh(spark, data_dir)
    files = read_table(spark, data_dir, "lake_files")
    skill_terms = read_table(spark, data_dir, "skill_terms")
    return run_all_sources(files, skill_terms, warehouse, run_day)
