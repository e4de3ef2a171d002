"""Collection completeness metrics by day, page and field."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    date_format,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    sequence,
    split,
    substring,
    when,
    zeroifnull,
)

from hirelake.catalog import named_query
from hirelake.functions.common import is_non_empty, default_if_empty
from hirelake.functions.dates import utc_month_start
from hirelake.functions.text import fingerprint, is_blank, to_filename_part
from hirelake.functions.urls import last_path_segment
from hirelake.operators.frames import union_all
from hirelake.operators.ordered import (
    group_total,
    compute_window_measures,
    previous_non_null,
    running_total,
)
from hirelake.plans.api.etl import PERIOD_END, PERIOD_START
from hirelake.schemas import PLACEHOLDERS
from hirelake.sources.files import API_FOLDER, LOCAL, REMOTE
from hirelake.sources.tables import read_table, read_repartitioned_table
from hirelake.storage import pin

# Raw fields checked for completeness, mapped to their source columns.
OFFER_FIELDS = {
    "id": "id",
    "intitule": "intitule",
    "description": "description",
    "date_creation": "date_creation",
    "lieu_travail": "lieu_travail.libelle",
    "entreprise": "entreprise.nom",
    "type_contrat": "type_contrat",
    "salaire": "salaire",
}
RECORD_FIELDS = {name: name for name in ("url", *PLACEHOLDERS)}


def get_daily_collection_status(
    requests: DataFrame, files: DataFrame, start: date, end: date
) -> DataFrame:
    """Count the raw files in each store per search and day; `found_in` is null if the search is still pending."""
    keys = requests.select(
        to_filename_part(lower(default_if_empty("keywords", "all"))).alias("search_key")
    ).distinct()
    calendar = keys.withColumn("day", explode(sequence(lit(start), lit(end))))

    # Search keys can contain underscores and digits, so every date-like token in a file name ends a candidate key.
    name_tokens = files.filter(col("path").startswith(API_FOLDER)).select(
        "store", split(lower(last_path_segment("path")), "_").alias("pieces")
    )
    date_tokens = (
        name_tokens.filter(get("pieces", 0) == "offers")
        .select("store", "pieces", posexplode("pieces").alias("place", "piece"))
        .filter((col("place") > 1) & col("piece").rlike(r"\A\d{8}"))
    )
    file_counts = date_tokens.groupBy(
        array_join(F.slice("pieces", 2, col("place") - 1), "_").alias("search_key"),
        substring("piece", 1, 8).alias("stamp"),
    ).agg(
        *(
            count_if(col("store") == store).alias(f"{store}_files")
            for store in (LOCAL, REMOTE)
        )
    )

    keyed_calendar = calendar.withColumn("stamp", date_format("day", "yyyyMMdd"))
    daily_counts = (
        keyed_calendar.join(file_counts, ["search_key", "stamp"], "left")
        .drop("stamp")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "found_in",
        when(col("local_files") > 0, LOCAL).when(col("remote_files") > 0, REMOTE),
    )


def compute_page_progress(sightings: DataFrame) -> DataFrame:
    """Compute the offer count, running total, new id count and number of preceding missing pages per run and page."""
    page_key = ["run_id", "page_no"]
    unique_sightings = (
        sightings.select(*page_key, "sighting_id")
        .distinct()
        .withColumn("is_new_id", lit(False))
    )
    first_pages = (
        sightings.filter(is_non_empty("id"))
        .groupBy("run_id", "id")
        .agg(F.min("page_no").alias("page_no"))
    )
    page_counts = pin(
        union_all([unique_sightings, first_pages.withColumn("is_new_id", lit(True))])
        .groupBy(*page_key)
        .agg(
            count_if(~col("is_new_id")).alias("offers"),
            count_if("is_new_id").alias("new_ids"),
        )
    )
    page_metrics = compute_window_measures(
        page_counts,
        ["run_id"],
        ["page_no"],
        running_offers=running_total("offers"),
        run_offers=group_total("offers"),
        page_before=previous_non_null("page_no"),
    )
    missing_pages = (
        col("page_no").cast("bigint") - zeroifnull("page_before") - 1
    ).alias("missing_before")
    return page_metrics.select(
        *page_key, "offers", "running_offers", "new_ids", missing_pages, "run_offers"
    )


def compute_completeness(
    df: DataFrame,
    id_col: str,
    timestamp_col: str,
    fields: Mapping[str, str],
    placeholders: Mapping[str, str],
) -> DataFrame:
    """Count the null, blank, placeholder, filled and distinct filled values per month and field."""

    def compact_value(source_col: str) -> Column:
        # Hash long strings to reduce shuffle size, and normalize blank values to the empty string.
        return when(is_blank(source_col), "").otherwise(fingerprint(source_col))

    def count_rows(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("count")).otherwise(0))

    values = (
        compact_value(source_col).alias(name) for name, source_col in fields.items()
    )
    deduplicated = df.select(
        id_col, utc_month_start(timestamp_col).alias("month"), *values
    ).distinct()
    counts = (
        deduplicated.unpivot("month", list(fields), "field", "value")
        .groupBy("month", "field", "value")
        .count()
    )

    kind = when(isnull("value"), "null").when(col("value") == "", "blank")
    for name, placeholder in placeholders.items():
        kind = kind.when(
            (col("field") == name) & (col("value") == placeholder), "placeholder"
        )
    classified_counts = counts.withColumn("kind", kind.otherwise("filled"))
    return classified_counts.groupBy("month", "field").agg(
        *(
            count_rows(kind).alias(f"n_{kind}")
            for kind in ("null", "blank", "placeholder", "filled")
        ),
        count_if(col("kind") == "filled").alias("n_distinct"),
        (count_rows("filled") / F.sum("count")).alias("filled_share"),
    )


@named_query
def collection_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Report whether each configured search was collected on each day, and in which store.

    Rows without a store are still pending. Searches are identified by their keywords as they appear in
    file names, so file contents are never read.
    """
    requests = read_table(spark, data_dir, "search_requests")
    files = read_table(spark, data_dir, "lake_files")
    return get_daily_collection_status(requests, files, start, end)


@named_query
def collection_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offer count, running total, new ids and missing pages for each page of each collection run.

    This helps diagnose pagination problems: `missing_before` counts skipped page numbers, and a low `new_ids`
    count means that the API returned duplicates.
    """
    return compute_page_progress(read_table(spark, data_dir, "api_offers"))


@named_query
def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly completeness of each raw field in API offers and scraped records.

    A drop in completeness suggests a broken selector or a source change. Each value is classified as null, blank,
    placeholder or filled, and filled values also get a distinct count.
    """
    table_args = {
        "api_offers": ("sighting_id", "fetched_at", OFFER_FIELDS, {}),
        "web_postings": ("record_id", "collected_at", RECORD_FIELDS, PLACEHOLDERS),
    }
    return union_all(
        compute_completeness(
            read_repartitioned_table(spark, data_dir, name), *args
        ).select(lit(name).alias("table_name"), "*")
        for name, args in table_args.items()
    )
