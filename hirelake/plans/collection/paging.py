"""Paginate each search's results the way the API does, and write every page to the raw zone."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    format_string,
    least,
    lit,
    struct,
    translate,
    when,
    zeroifnull,
)

from hirelake.catalog import named_query
from hirelake.functions.common import empty_if_null, default_if_empty
from hirelake.functions.dates import format_file_timestamp
from hirelake.lake import Lake, generate_batch_id
from hirelake.operators.ordered import (
    group_total,
    compute_window_measures,
    running_total,
)
from hirelake.operators.ranking import salted_top_per_group, collect_by_rank
from hirelake.plans.api.etl import api_jobs_table, load_api_files
from hirelake.plans.collection.search import search_offers
from hirelake.plans.staging import LoadCounts
from hirelake.sinks.files import current_folder, deliver
from hirelake.sources.files import API_FOLDER, read_landed
from hirelake.sources.tables import current_offers, read_table
from hirelake.storage import pin

log = logging.getLogger(__name__)

# The API's page size and the maximum offset it accepts.
PAGE_SIZE = 150
MAX_OFFSET = 3000

# Default page limits for a search and for a full collection (no keywords or location).
SEARCH_PAGE_LIMIT = 10
FULL_COLLECTION_PAGE_LIMIT = 100

# Maps offer fields in the API's JSON to column names.
API_FIELD_MAPPING = {
    "id": "id",
    "intitule": "intitule",
    "description": "description",
    "dateCreation": "date_creation",
    "dateActualisation": "date_actualisation",
    "lieuTravail": "lieu_travail",
    "entreprise": "entreprise",
    "typeContrat": "type_contrat",
    "typeContratLibelle": "type_contrat_libelle",
    "experienceLibelle": "experience_libelle",
    "salaire": "salaire",
    "competences": "competences",
}


def to_api_offer() -> Column:
    """Convert a sighting to an offer struct matching the API's JSON schema."""
    fields = (
        col(column).alias(api_field) for api_field, column in API_FIELD_MAPPING.items()
    )
    return struct(
        *fields,
        col("origine_offre").cast("struct<urlOrigine: string>").alias("origineOffre"),
    )


def paginate_results(
    sightings: DataFrame,
    requests: DataFrame,
    page_limit: int | None = None,
    *,
    to_the_end: bool = False,
) -> DataFrame:
    """Return one response envelope per request and page, with results ordered by offer id.

    Pagination stops at the API's limits and at `page_limit`, unless `to_the_end` is set.
    `total_matches` counts all results of the request, and `truncated` indicates whether any were left out.
    """
    offers = current_offers(sightings, *API_FIELD_MAPPING.values(), "origine_offre")
    results = search_offers(offers, requests).select(
        "request_id", "keywords", "location", "id"
    )
    ranked = (
        _rank_all_results(results)
        if to_the_end
        else _rank_results_within_limits(results, page_limit)
    )
    envelopes = (
        ranked.join(offers.select("id", to_api_offer().alias("offer")), "id")
        .groupBy(
            "request_id",
            "keywords",
            ceil(col("rank") / PAGE_SIZE).cast("int").alias("page_no"),
            col("group_size").alias("total_matches"),
            (col("group_size") > col("reach")).alias("truncated"),
        )
        .agg(
            (F.min("rank") - 1).alias("range_start"),
            collect_by_rank("rank", "offer").alias("resultats"),
        )
    )
    range_end = col("range_start") + array_size("resultats") - 1
    keywords = translate(default_if_empty("keywords", "all"), " /", "__")
    file_name_parts = (
        keywords,
        format_file_timestamp(current_timestamp()),
        "request_id",
        "page_no",
    )
    return envelopes.withColumns(
        {
            "Content-Range": format_string(
                "offres %d-%d/%d", "range_start", range_end, "total_matches"
            ),
            "file_name": format_string("offers_%s_%s_r%d_p%d.json", *file_name_parts),
            "collected_at": current_timestamp(),
        }
    )


def collect_searches(
    sightings: DataFrame,
    requests: DataFrame,
    lake: Lake,
    batch_id: str,
    page_limit: int | None = None,
    *,
    to_the_end: bool = False,
) -> DataFrame:
    """Write each request's result pages as JSON Lines, one page per line, and read them back."""
    observation = Observation()
    offer_count = zeroifnull(F.sum(array_size("resultats"))).alias("offers")
    truncated_count = count_if(col("truncated") & (col("page_no") == 1)).alias("cut")
    pages = paginate_results(sightings, requests, page_limit, to_the_end=to_the_end)
    landed = deliver(
        pages.observe(
            observation, count("*").alias("pages"), offer_count, truncated_count
        ),
        _pages_folder(lake, batch_id),
    )
    log.info(
        "Collected %(offers)d offers on %(pages)d pages; %(cut)d searches have more",
        observation.get,
    )
    return landed


def load_collected_pages(lake: Lake, batch_id: str) -> LoadCounts:
    """Load the offers from one collection batch's pages into the warehouse."""
    folder = current_folder(lake.spark, _pages_folder(lake, batch_id))
    if folder is None:
        raise FileNotFoundError(f"No collection has landed pages as batch {batch_id}.")
    return load_api_files(read_landed(lake.spark, folder, API_FOLDER), lake, batch_id)


@named_query
def api_search_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured search, land its result pages, and list the offer ids on each page.

    Pages use the API's response format, so loaders read them like any fetched page. Results are ordered by id,
    150 per page. `truncated` flags a search whose results exceed the pagination limits.
    """
    sightings = read_table(spark, data_dir, "api_offers")
    requests = read_table(spark, data_dir, "search_requests")
    pages = collect_searches(
        sightings, requests, Lake.fresh(spark), generate_batch_id()
    )
    ids = col("resultats.id").alias("ids")
    return pages.select(
        "request_id", "page_no", "range_start", ids, "total_matches", "truncated"
    )


@named_query
def api_collect_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured search, land its pages, load them, and return the table of enriched offers.

    This runs the API pipeline end to end. Every search is fully paginated, and offers matched by several
    searches are deduplicated on load.
    """
    sightings = read_table(spark, data_dir, "api_offers")
    requests = read_table(spark, data_dir, "search_requests")
    lake = Lake.fresh(spark)
    batch_id = generate_batch_id()
    collect_searches(sightings, requests, lake, batch_id, to_the_end=True)
    load_collected_pages(lake, batch_id)
    return api_jobs_table(lake).read()


def _pages_folder(lake: Lake, batch_id: str) -> str:
    return lake.raw(f"api_pages/{batch_id}")


def _rank_all_results(results: DataFrame) -> DataFrame:
    measures = {"rank": running_total("one"), "group_size": group_total("one")}
    ranked = compute_window_measures(
        pin(results).withColumn("one", lit(1)), ["request_id"], ["id"], **measures
    )
    return ranked.withColumn("reach", col("group_size"))


def _rank_results_within_limits(
    results: DataFrame, page_limit: int | None
) -> DataFrame:
    is_full_collection = (
        concat(empty_if_null("keywords"), empty_if_null("location")) == ""
    )
    default_limit = when(is_full_collection, FULL_COLLECTION_PAGE_LIMIT).otherwise(
        SEARCH_PAGE_LIMIT
    )
    max_pages = MAX_OFFSET // PAGE_SIZE + 1
    effective_limit = least(
        default_limit if page_limit is None else lit(page_limit), lit(max_pages)
    )
    with_max_rank = results.withColumn("reach", effective_limit * PAGE_SIZE).drop(
        "location"
    )
    return salted_top_per_group(
        with_max_rank, ["request_id"], ["id"], max_pages * PAGE_SIZE
    ).filter("rank <= reach")
