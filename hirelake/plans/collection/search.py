"""Run the configured searches against the offers.

Each offer's text is scanned once for all distinct keywords. Only the matches are joined to the
requests, which avoids a cross join of offers and requests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.common import empty_if_null, is_non_empty
from hirelake.functions.places import distance_km, extract_town, valid_coordinates
from hirelake.functions.text import name_key
from hirelake.operators.balance import broadcast_if_small
from hirelake.operators.dictionary import with_phrases
from hirelake.operators.frames import unnest
from hirelake.operators.ranking import top_per_group
from hirelake.schemas import UNSPECIFIED
from hirelake.sources.tables import current_offers, read_table
from hirelake.storage import pin

SEARCHED_COLUMNS = ("intitule", "description", "lieu_travail")


def match_keywords(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each offer to the requests whose keywords, if any, appear in its title or description, ignoring case."""
    request_phrases = requests.withColumn("phrase", lower(empty_if_null("keywords")))
    offer_phrases = with_phrases(
        offers, ["intitule", "description"], request_phrases.select("phrase")
    )
    return (
        unnest(offer_phrases, "phrases", "phrase")
        .join(broadcast_if_small(request_phrases), "phrase")
        .drop("phrase")
    )


def is_in_town() -> Column:
    """Check whether a matched offer is in the request's town. Always true if the request has no town."""
    requested_town = lower(empty_if_null("location"))
    return (requested_town == "") | (
        requested_town == lower(extract_town("lieu_travail.libelle"))
    )


def has_radius() -> Column:
    """Check whether a request has a positive search radius and valid coordinates."""
    return (col("distance") > 0) & valid_coordinates(col("latitude"), col("longitude"))


def distance_from_request() -> Column:
    """Return a matched offer's distance in km from the request's point, or null for invalid offer coordinates."""
    offer_coords = col("lieu_travail.latitude"), col("lieu_travail.longitude")
    return when(
        valid_coordinates(*offer_coords),
        distance_km(col("latitude"), col("longitude"), *offer_coords),
    )


def search_offers(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's keyword matches, filtered by distance if it has a radius and by town otherwise."""
    matches_location = when(
        has_radius(), distance_from_request() <= col("distance")
    ).otherwise(is_in_town())
    return match_keywords(offers, requests).filter(matches_location)


def preview_results(
    sightings: DataFrame, requests: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the first `limit` results of each request by offer id, with its total match count."""
    offers = current_offers(sightings, *SEARCHED_COLUMNS, "sighting_id")
    results = pin(
        search_offers(offers, requests).select("request_id", "id", "sighting_id")
    )
    totals = results.groupBy("request_id").agg(count("*").alias("total_matches"))
    top_results = top_per_group(results, ["request_id"], ["id"], limit).join(
        totals, "request_id"
    )
    # Join the text columns back only for the few previewed results.
    detailed = sightings.drop("request_id", "id").join(
        broadcast_if_small(top_results), "sighting_id"
    )
    return detailed.select(
        "request_id",
        col("rank").alias("result_no"),
        "total_matches",
        "id",
        "intitule",
        coalesce("entreprise.nom", lit(UNSPECIFIED)).alias("entreprise"),
        coalesce("lieu_travail.libelle", lit(UNSPECIFIED)).alias("lieu"),
        "type_contrat",
        "date_creation",
        "origine_offre.url_origine",
    ).distinct()


def demand_by_sector(offers: DataFrame, requests: DataFrame) -> DataFrame:
    """Count, per sector, the offers matching any of its keywords, those exclusive to it, and distinct employers."""
    sector_requests = requests.filter(isnotnull("sector"))
    matches = match_keywords(offers, sector_requests.filter(is_non_empty("keywords")))
    demand = (
        matches.groupBy("id", name_key("entreprise.nom").alias("employer"))
        .agg(collect_set("sector").alias("sectors"))
        .withColumn("sector", explode("sectors"))
        .groupBy("sector")
        .agg(
            count("*").alias("offers"),
            count_if(array_size("sectors") == 1).alias("exclusive_offers"),
            count_distinct("employer").alias("employers"),
        )
    )
    return (
        sector_requests.select("sector")
        .distinct()
        .join(demand, "sector", "left")
        .fillna(0)
    )


@named_query
def offer_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offers matching each configured search by keywords and town.

    All searches run in one pass over the offers. Keywords match as a substring of the title or description, and
    the town must be equal; both comparisons ignore case. Missing keywords or a missing town disable that filter.
    """
    offers = current_offers(
        read_table(spark, data_dir, "api_offers"), *SEARCHED_COLUMNS
    )
    matches = match_keywords(offers, read_table(spark, data_dir, "search_requests"))
    return matches.filter(is_in_town()).select("request_id", "id", "intitule")


@named_query
def offer_radius_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offers matching each search's keywords within its radius.

    Matching on town name alone misses suburbs within commuting range. Only searches with coordinates and a radius
    are included. Uses great-circle distance, and offers with invalid coordinates never match.
    """
    offers = current_offers(
        read_table(spark, data_dir, "api_offers"), *SEARCHED_COLUMNS
    )
    matches = match_keywords(
        offers, read_table(spark, data_dir, "search_requests").filter(has_radius())
    )
    with_distance = matches.withColumn("distance_km", distance_from_request())
    return with_distance.filter(col("distance_km") <= col("distance")).select(
        "request_id", "id", "distance_km"
    )


@named_query
def search_result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five results of each configured search to check that it matches the intended offers.

    The results and their order are the same as in a collection run. Each row includes the search's total match count.
    """
    return preview_results(
        read_table(spark, data_dir, "api_offers"),
        read_table(spark, data_dir, "search_requests"),
    )


@named_query
def sector_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current offers and their employers by sector, where a sector is a set of search keywords.

    Sectors overlap, so `exclusive_offers` counts the offers that belong to only one. Location is ignored, and
    sectors without matches are returned with zero counts.
    """
    offers = current_offers(
        read_table(spark, data_dir, "api_offers"),
        "intitule",
        "description",
        "entreprise",
    )
    return demand_by_sector(offers, read_table(spark, data_dir, "search_requests"))
