"""Landing zone for the daily API collection, storing one run per request and date."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.dates import to_utc_date, utc_midnight
from hirelake.lake import Lake
from hirelake.operators.balance import salted_join
from hirelake.operators.picks import first_per_key, last_per_key
from hirelake.schemas import API_SOURCE, TABLE_SCHEMAS
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table
from hirelake.storage import pin

RUN_KEY = ["request_id", "run_id"]
RUN_TIME_COLUMNS = ["run_id", "started_at", "ended_at"]
REQUEST_DAY_KEY = ["request_id", "ingest_date"]
LEDGER_SCHEMA = (
    "request_id bigint, ingest_date date, run_id bigint, load string, replaced boolean"
)

# Each day's offers are split into ranges of 2**SLICE_BITS sighting ids to spread large writes across many tasks.
SLICE_BITS = 17


class LandingZone:
    """Raw offers partitioned by source, ingest date and load, with a ledger of the committed load per request and date.

    A load writes its offers first and commits to the ledger last. Readers see only committed loads, so a
    partially written day is never treated as collected and a forced reload never leaves a gap.
    """

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.path = lake.raw("api_offers")
        self.ledger = Table(
            lake.spark,
            lake.raw("api_offers_ledger"),
            LEDGER_SCHEMA,
            key=REQUEST_DAY_KEY,
        )

    def collect(
        self,
        sightings: DataFrame,
        start: date | None = None,
        end: date | None = None,
        *,
        force: bool = False,
    ) -> None:
        """Land the runs from `start` to `end` (all dates by default).

        The first run per request and date is landed, unless that pair is already in the ledger. With
        `force`, the last run of the day is landed instead and replaces any existing load.
        """
        runs = get_runs_started_between(sightings, start, end)
        deduplicate = last_per_key if force else first_per_key
        committed = self.ledger.read().select(
            *REQUEST_DAY_KEY, struct("run_id", "replaced").alias("held")
        )
        candidates = deduplicate(
            runs, REQUEST_DAY_KEY, ["started_at", "run_id"], RUN_TIME_COLUMNS
        ).join(committed, REQUEST_DAY_KEY, "left")
        replaced = coalesce(
            col("held.replaced") | (col("held.run_id") != col("run_id")), lit(False)
        )
        pending_runs = candidates if force else candidates.filter(isnull("held"))
        entries = pin(
            pending_runs.withColumns(
                {"load": lit(uuid.uuid4().hex), "replaced": replaced}
            ).drop("held")
        )

        writer = (
            get_offers_for_runs(sightings, entries.drop("replaced"))
            .withColumn("source", lit(API_SOURCE))
            .write
        )
        writer.mode("append").partitionBy("source", "ingest_date", "load").parquet(
            self.path
        )
        self.ledger.merge(entries)

    def read(self) -> DataFrame:
        """Read the committed offers, with `ingest_date` and a `replaced` flag set if their run replaced another."""
        schema = f"{TABLE_SCHEMAS['api_offers']}, source string, ingest_date date, load string"
        landed = self.spark.read.schema(schema).parquet(self.path)
        committed = salted_join(
            landed,
            self.ledger.read(),
            [*RUN_KEY, "ingest_date", "load"],
            salt_by="sighting_id",
        )
        return committed.drop("load")


def get_collection_runs(sightings: DataFrame) -> DataFrame:
    """Return one row per request and run, with its start time, end time and UTC start date."""
    runs = sightings.groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at")
    )
    return runs.withColumn("ingest_date", to_utc_date("started_at"))


def get_runs_started_between(
    sightings: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the runs started between `start` and `end`, inclusive. Both scans use range filters for file skipping."""
    if start or end:
        in_range = sightings
        if start:
            in_range = in_range.filter(col("fetched_at") >= utc_midnight(lit(start)))
        if end:
            in_range = in_range.filter(
                col("fetched_at") < utc_midnight(lit(end + timedelta(days=1)))
            )
        # Filter by run id, since a run seen in the date range may start before it or end after it.
        min_run_id, max_run_id = in_range.agg(F.min("run_id"), F.max("run_id")).first()
        sightings = sightings.filter(
            col("run_id").between(lit(min_run_id), lit(max_run_id))
        )
    ingest_date = col("ingest_date")
    return get_collection_runs(sightings).filter(
        ingest_date.between(start or ingest_date, end or ingest_date)
    )


def get_offers_for_runs(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated sightings of `runs` with their extra run columns, scanning only the runs' time range.

    A single shuffle both deduplicates the offers and partitions them by date and slice for writing.
    """
    bounds = runs.agg(
        unix_micros(F.min("started_at")), unix_micros(F.max("ended_at"))
    ).first()
    in_range = sightings.filter(
        col("fetched_at").between(
            *(timestamp_micros(lit(bound or 0)) for bound in bounds)
        )
    )
    offers = salted_join(
        in_range, runs.drop("started_at", "ended_at"), RUN_KEY, salt_by="sighting_id"
    )
    partitioned = offers.withColumn(
        "slice", shiftright("sighting_id", SLICE_BITS)
    ).repartition("ingest_date", "slice")
    return partitioned.dropDuplicates(["ingest_date", "slice", "sighting_id"]).drop(
        "slice"
    )


@named_query
def api_daily_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first run per request and date, and report whether each run was landed or skipped.

    A collection that is triggered twice must land only once. Each run is assigned to its UTC start date. Page and
    offer counts come from the landing zone and are zero for skipped runs.
    """
    sightings = read_table(spark, data_dir, "api_offers")
    zone = LandingZone(Lake.fresh(spark))
    zone.collect(sightings)
    counts = (
        zone.read()
        .groupBy(*RUN_KEY)
        .agg(count_distinct("page_no").alias("pages"), count("*").alias("offers"))
    )
    runs = get_collection_runs(sightings).join(counts, RUN_KEY, "left").fillna(0)
    status = when(col("offers") > 0, "landed").otherwise("skipped").alias("status")
    return runs.select(*RUN_KEY, "ingest_date", status, "pages", "offers")


@named_query
def forced_day_reload(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 4, 1),
    end: date = date(2025, 6, 30),
) -> DataFrame:
    """Land all dates, force a reload from `start` to `end`, and return the contents of the landing zone.

    Use this to repair a bad collection. On reloaded dates, each request's last run replaces its first,
    and its rows are flagged as `replaced`. Files for other dates are not modified.
    """
    sightings = read_table(spark, data_dir, "api_offers")
    zone = LandingZone(Lake.fresh(spark))
    zone.collect(sightings)
    zone.collect(sightings, start, end, force=True)
    return zone.read().select("sighting_id", *RUN_KEY, "ingest_date", "id", "replaced")
