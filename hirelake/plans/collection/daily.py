"""Daily API pipeline: land collection runs as raw files, upload them, and load the uploaded files.

A *receipt* marks a request and date as complete in a store. Receipts are landed and uploaded after the
envelope files, so an interrupted run leaves no receipt for unfinished work, and the next run completes it.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
)

from hirelake.catalog import named_query
from hirelake.lake import Lake
from hirelake.operators.picks import first_per_key
from hirelake.operators.ranking import collect_by_rank
from hirelake.plans.api.etl import api_jobs_table, load_api_files
from hirelake.plans.collection.landing import (
    REQUEST_DAY_KEY,
    RUN_TIME_COLUMNS,
    get_offers_for_runs,
    get_runs_started_between,
)
from hirelake.plans.collection.paging import to_api_offer
from hirelake.plans.files.sync import upload_store
from hirelake.sinks.envelopes import as_files, in_parts
from hirelake.sinks.store import ADDED, put_files
from hirelake.sources.files import (
    API_FOLDER,
    LOCAL,
    RECEIPT_FOLDER,
    REMOTE,
    Stores,
    is_in_date_range,
    is_json_under,
    is_listed_in,
    small_file_packing,
    read_stores,
)
from hirelake.sources.tables import read_table
from hirelake.storage import pin

log = logging.getLogger(__name__)

_ENVELOPE_KEY = ["ingest_date", "file_name"]


class DailyCounts(NamedTuple):
    """File and offer counts for one run of the daily pipeline."""

    files_landed: int
    files_uploaded: int
    offers_loaded: int


def build_offer_files(offers: DataFrame) -> DataFrame:
    """Serialize sightings as raw API files, with one envelope per `ingest_date` and `file_name`."""
    parts = in_parts(offers, _ENVELOPE_KEY, ["pos", "sighting_id"]).groupBy(
        *_ENVELOPE_KEY, "part"
    )
    return as_files(
        parts.agg(collect_by_rank("place", to_api_offer()).alias("resultats")),
        API_FOLDER,
    )


def land_collection(
    sightings: DataFrame,
    stores: Stores,
    start: date | None = None,
    end: date | None = None,
) -> int:
    """Land the first run per request and date in the local store, unless either store has a receipt for that pair.

    Returns the number of new offer files.
    """
    stored_files = read_stores(sightings.sparkSession, stores, RECEIPT_FOLDER)
    receipts = stored_files.filter(
        is_json_under(RECEIPT_FOLDER) & is_in_date_range(start, end)
    )
    parsed = receipts.select(
        inline(array(from_json("content", "ingest_date date, requests array<bigint>")))
    )
    completed_keys = parsed.select(
        "ingest_date", explode("requests").alias("request_id")
    )

    first_runs = first_per_key(
        get_runs_started_between(sightings, start, end),
        REQUEST_DAY_KEY,
        ["started_at", "run_id"],
        RUN_TIME_COLUMNS,
    )
    pending_runs = pin(first_runs.join(completed_keys, REQUEST_DAY_KEY, "left_anti"))
    write_counts = put_files(
        build_offer_files(pin(get_offers_for_runs(sightings, pending_runs))),
        stores[LOCAL],
    )
    new_receipts = pending_runs.groupBy("ingest_date").agg(
        sort_array(collect_list("request_id")).alias("requests")
    )
    put_files(
        as_files(new_receipts.withColumn("file_name", lit("receipt")), RECEIPT_FOLDER),
        stores[LOCAL],
    )
    return write_counts[ADDED]


def run_daily_pipeline(
    sightings: DataFrame,
    stores: Stores,
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    *,
    upload: bool = True,
) -> DailyCounts:
    """Land, upload and load the data from `start` to `end` (all dates by default).

    If `upload` is false, the load reads from the local store. A multi-day run produces the same table as daily runs.
    """
    files_landed = land_collection(sightings, stores, start, end)
    files_uploaded = (
        upload_store(lake.spark, stores, _is_collection_file(start, end))
        if upload
        else 0
    )
    store = REMOTE if upload else LOCAL
    stored_files = read_stores(lake.spark, {store: stores[store]}, API_FOLDER)
    files = stored_files.filter(is_listed_in(API_FOLDER) & is_in_date_range(start, end))
    with small_file_packing(lake.spark):
        offers_loaded = load_api_files(
            files, lake, f"daily_{start or 'first'}_{end or 'last'}", day_by_day=True
        ).loaded
    counts = DailyCounts(files_landed, files_uploaded, offers_loaded)
    log.info("Daily path: %d files landed, %d uploaded, %d offers loaded", *counts)
    return counts


@named_query
def daily_collect_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's collection as raw files, upload and load them, and return the enriched offers table.

    This is the nightly job, run here as a backfill over all dates. Each offer keeps its first sighting from the latest
    date on which it passed validation; a later sighting that exceeds a column length limit does not overwrite it.
    """
    lake = Lake.fresh(spark)
    run_daily_pipeline(
        read_table(spark, data_dir, "api_offers"), lake.stores(LOCAL, REMOTE), lake
    )
    return api_jobs_table(lake).read()


def _is_collection_file(start: date | None, end: date | None) -> Column:
    return (
        is_json_under(API_FOLDER) | is_json_under(RECEIPT_FOLDER)
    ) & is_in_date_range(start, end)
