"""Streaming jobs for API files and offer sightings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.common import empty_if_null, is_non_empty
from hirelake.functions.dates import DAY_MICROS, to_utc_date
from hirelake.lake import Lake
from hirelake.operators.intervals import merge_intervals
from hirelake.operators.picks import first_per_key
from hirelake.parallel import run_concurrently
from hirelake.plans.collection.search import (
    SEARCHED_COLUMNS,
    is_in_town,
    match_keywords,
)
from hirelake.sinks.quarantine import quarantine
from hirelake.sinks.table import Table
from hirelake.sources.api_files import explode_offers, find_unreadable_api_files
from hirelake.sources.files import API_FOLDER, is_json_under
from hirelake.sources.tables import read_table, stream_table
from hirelake.streaming.batches import run_available_now, deduplicate_stream

# Inactivity gap that ends a listing session.
SESSION_GAP_MICROS = 14 * DAY_MICROS

FILE_OFFERS_SCHEMA = """
    id string, file_name string, store string, path string, pos int, intitule string, entreprise string,
    type_contrat string
"""
NEW_OFFERS_SCHEMA = (
    "id string, sighting_id bigint, fetched_at timestamp, intitule string"
)
DAILY_COUNTS_SCHEMA = """
    day date, request_id bigint, sightings bigint, offers bigint, missing_ids bigint, last_fetched timestamp
"""
MATCHES_SCHEMA = (
    "request_id bigint, id string, first_matched timestamp, last_matched timestamp"
)
SESSIONS_SCHEMA = (
    "id string, first_seen timestamp, last_seen timestamp, sightings bigint"
)


def ingest_api_files(files: DataFrame, lake: Lake) -> Table:
    """Upsert the first occurrence of each offer id by file name. A late-arriving file can replace the stored row."""

    def deduplicate_offers(offers: DataFrame) -> DataFrame:
        return first_per_key(
            offers, ["id"], ["file_name", "store", "path", "pos"], table.columns
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine(
                find_unreadable_api_files(batch_df),
                lake,
                "streamed_api_files",
                str(batch_id),
            ),
            lambda: table.merge(deduplicate_offers(explode_offers(batch_df)), batch_id),
        )

    table = Table(
        lake.spark,
        lake.streams("api_files/offers"),
        FILE_OFFERS_SCHEMA,
        key=["id"],
        combine=deduplicate_offers,
    )
    run_available_now(
        files.filter(is_json_under(API_FOLDER)), lake, "api_files", write_batch
    )
    return table


def append_new_offers(sightings: DataFrame, lake: Lake) -> Table:
    """Append each offer id once, using its earliest sighting in the first micro-batch that contains it."""
    earliest = F.min(struct("fetched_at", "sighting_id", "intitule")).alias("earliest")
    offers = deduplicate_stream(
        sightings.filter(is_non_empty("id")), ["id"], earliest
    ).select("id", "earliest.*")
    table = Table(lake.spark, lake.streams("new_offers/offers"), NEW_OFFERS_SCHEMA)
    run_available_now(offers, lake, "new_offers", table.append)
    return table


def count_collection(sightings: DataFrame, lake: Lake) -> Table:
    """Maintain counts of sightings, distinct offers and missing ids per day and request.

    Each row produces up to two events: one for the sighting and one for its (day, request, offer)
    combination. Events are deduplicated, so each increments the counts only on first arrival.
    """
    keys = ["day", "request_id"]
    is_missing_id = empty_if_null("id") == ""
    exploded = sightings.withColumn(
        "is_offer", explode(array_distinct(array(lit(False), ~is_missing_id)))
    )
    is_offer = col("is_offer")
    events = exploded.select(
        to_utc_date("fetched_at").alias("day"),
        "request_id",
        when(is_offer, col("id")).alias("id"),
        when(~is_offer, col("sighting_id")).alias("sighting_id"),
        when(~is_offer, col("fetched_at")).alias("last_fetched"),
        is_missing_id.alias("is_missing"),
    )
    increments = deduplicate_stream(events, events.columns).withColumns(
        {
            "sightings": isnotnull("sighting_id").cast("bigint"),
            "offers": isnotnull("id").cast("bigint"),
            "missing_ids": col("is_missing").cast("bigint"),
        }
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("sightings", "offers", "missing_ids")
        )
        return counts.groupBy(*keys).agg(
            *sums, F.max("last_fetched").alias("last_fetched")
        )

    table = Table(
        lake.spark,
        lake.streams("collection/counts"),
        DAILY_COUNTS_SCHEMA,
        key=keys,
        combine=aggregate_counts,
    )
    run_available_now(
        increments,
        lake,
        "collection",
        lambda batch_df, batch_id: table.merge(aggregate_counts(batch_df), batch_id),
    )
    return table


def record_search_matches(
    sightings: DataFrame, requests: DataFrame, lake: Lake
) -> Table:
    """Track the first and last time each offer matched each keyword search."""
    keys = ["request_id", "id"]

    def aggregate_matches(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*keys).agg(
            F.min("first_matched").alias("first_matched"),
            F.max("last_matched").alias("last_matched"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most sightings repeat the same text, so deduplicate first to search each text only once.
        time_bounds = F.min("fetched_at").alias("first_matched"), F.max(
            "fetched_at"
        ).alias("last_matched")
        distinct_texts = batch_df.groupBy("id", *SEARCHED_COLUMNS).agg(*time_bounds)
        matches = match_keywords(
            distinct_texts, requests.filter(is_non_empty("keywords"))
        ).filter(is_in_town())
        table.merge(aggregate_matches(matches), batch_id)

    table = Table(
        lake.spark,
        lake.streams("search_matches/matches"),
        MATCHES_SCHEMA,
        key=keys,
        combine=aggregate_matches,
    )
    candidates = sightings.filter(is_non_empty("id")).select(
        "id", "fetched_at", *SEARCHED_COLUMNS
    )
    run_available_now(candidates, lake, "search_matches", write_batch)
    return table


def follow_listing_spells(sightings: DataFrame, lake: Lake) -> Table:
    """Sessionize each offer's sightings. A late sighting can extend a listing session or merge two."""

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return merge_intervals(sessions, "id", SESSION_GAP_MICROS)

    new_sightings = deduplicate_stream(
        sightings.filter(is_non_empty("id")), ["sighting_id", "id", "fetched_at"]
    )
    fetched_at = col("fetched_at")
    intervals = new_sightings.select(
        "id",
        fetched_at.alias("first_seen"),
        fetched_at.alias("last_seen"),
        lit(1).alias("sightings"),
    )
    table = Table(
        lake.spark,
        lake.streams("listing_spells/spells"),
        SESSIONS_SCHEMA,
        key=["id"],
        combine=merge_sessions,
    )
    run_available_now(
        intervals,
        lake,
        "listing_spells",
        lambda batch_df, batch_id: table.merge(merge_sessions(batch_df), batch_id),
    )
    return table


@named_query
def stream_api_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw API files as a stream, keeping one row per offer id.

    Each run reads only new files. The first occurrence by file name is kept, so the result does not
    depend on arrival order.
    """
    return (
        ingest_api_files(stream_table(spark, data_dir, "lake_files"), Lake.fresh(spark))
        .read()
        .drop("path")
    )


@named_query
def stream_offer_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sightings stream, emitting each offer id exactly once when it first appears.

    The output is append-only, which suits consumers such as alerts. Deduplication state persists across restarts
    and never expires.
    """
    return append_new_offers(
        stream_table(spark, data_dir, "api_offers"), Lake.fresh(spark)
    ).read()


@named_query
def stream_daily_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count sightings, offers and missing ids per day and request.

    This surfaces a failing collection while it is still running. Redelivered rows are counted once, and late rows
    update the day they were fetched.
    """
    return count_collection(
        stream_table(spark, data_dir, "api_offers"), Lake.fresh(spark)
    ).read()


@named_query
def stream_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming offers against the configured searches, recording each match once.

    Only searches with keywords are evaluated. Each match has the timestamps of its first and last matching sighting
    and is retained even if the offer is edited later.
    """
    requests = read_table(spark, data_dir, "search_requests")
    return record_search_matches(
        stream_table(spark, data_dir, "api_offers"), requests, Lake.fresh(spark)
    ).read()


@named_query
def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how long each offer stays listed and when it is relisted after a two-week gap.

    Returns one row per listing session, including open ones. A late sighting can extend a session or merge two.
    """
    return follow_listing_spells(
        stream_table(spark, data_dir, "api_offers"), Lake.fresh(spark)
    ).read()
