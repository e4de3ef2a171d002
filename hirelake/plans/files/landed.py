"""Expose data collected, landed or uploaded into the lake as raw files for the loaders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from hirelake.lake import Lake
from hirelake.operators.frames import union_all
from hirelake.plans.collection.daily import build_offer_files
from hirelake.plans.collection.landing import LandingZone
from hirelake.plans.files.sync import uploaded_files
from hirelake.plans.web.relay import posting_files
from hirelake.plans.web.searches import RECORDS_ZONE
from hirelake.sinks.envelopes import read_envelopes
from hirelake.sources.files import LOCAL, REMOTE
from hirelake.storage import exists, pin


def with_landed_files(
    files: DataFrame, lake: Lake, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Combine stored files with the lake's uploads (remote store) and its two landing zones (local store).

    From the API landing zone, only ingest dates from `start` to `end` are converted to files.
    """
    dfs = [files]
    if (uploaded := uploaded_files(files, lake)) is not None:
        remote_files = _with_store(uploaded, REMOTE)
        dfs = [files.join(remote_files, ["store", "path"], "left_anti"), remote_files]
    if exists(lake.spark, lake.raw(RECORDS_ZONE)):
        dfs.append(
            _with_store(posting_files(read_envelopes(lake, RECORDS_ZONE)), LOCAL)
        )
    zone = LandingZone(lake)
    if start and end and exists(lake.spark, zone.path):
        dfs.append(
            _with_store(
                pin(
                    build_offer_files(
                        zone.read().filter(col("ingest_date").between(start, end))
                    )
                ),
                LOCAL,
            )
        )
    return union_all(dfs)


def _with_store(files: DataFrame, store: str) -> DataFrame:
    return files.withColumns(
        {"file_id": xxhash64(lit(store), "path"), "store": lit(store)}
    )
