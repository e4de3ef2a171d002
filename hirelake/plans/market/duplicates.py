"""Detect duplicate vacancies, both across the two sources and reposted under new offer ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    lit,
    to_json,
    when,
)

from hirelake.catalog import named_query
from hirelake.functions.common import ColumnOrName, null_if_empty
from hirelake.functions.places import extract_town
from hirelake.functions.text import fold, name_key, without_placeholder
from hirelake.operators.balance import salted_join
from hirelake.operators.components import connected_components
from hirelake.operators.nearest import join_nearest_in_time
from hirelake.plans.api.enrich import flat_sightings
from hirelake.sources.tables import current_offers, get_latest_postings, read_table
from hirelake.storage import pin

MAX_GAP_SECONDS = 60 * 86_400

MATCHED_OFFER_COLUMNS = ("entreprise", "intitule", "lieu", "fetched_at")
MATCHED_POSTING_COLUMNS = ("company", "title", "location", "collected_at")


def match_sources(offers: DataFrame, postings: DataFrame) -> DataFrame:
    """Match each posting to the offer nearest in time with the same employer, title and town."""
    targets = offers.select(
        col("id").alias("target"),
        _vacancy_key("entreprise", "intitule", extract_town("lieu")).alias("key"),
        col("fetched_at").alias("at"),
    )
    probes = postings.select(
        col("url").alias("probe"),
        _vacancy_key(*map(without_placeholder, ("company", "title", "location"))).alias(
            "key"
        ),
        col("collected_at").alias("at"),
    )
    nearest = join_nearest_in_time(probes, targets, MAX_GAP_SECONDS)
    return nearest.select(
        col("probe").alias("url"),
        col("target").alias("id"),
        "gap_seconds",
        "candidates",
    )


def group_vacancies(sightings: DataFrame) -> DataFrame:
    """Cluster offers into vacancies and return each offer with its cluster's minimum id and size.

    Offers are connected if they share a URL, or an employer, title and location. To avoid pairwise joins,
    offers sharing a match key point to the minimum id in that group. An offer that shares both keys forms
    an edge between two groups, and connected components are computed over those edges only.
    """
    edges = pin(_build_edges(_build_match_keys(sightings)))
    components = connected_components(
        edges.select(col("node").alias("a"), col("other_node").alias("b"))
    )
    with_components = salted_join(edges, components, ["node"], salt_by="id", how="left")
    members = with_components.select(
        "id", coalesce("component", "node").alias("vacancy_id")
    )
    sizes = members.groupBy("vacancy_id").agg(count("*").alias("vacancy_size"))
    return salted_join(members, sizes, ["vacancy_id"], salt_by="id").select(
        "id", "vacancy_id", "vacancy_size"
    )


@named_query
def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scraped posting to the API offer that advertises the same vacancy within 60 days.

    The sources share no join key, so they are matched on employer, title and town, ignoring case, accents and
    punctuation. The offer nearest in time is selected, and `candidates` indicates how ambiguous the match was.
    """
    offers = current_offers(
        flat_sightings(read_table(spark, data_dir, "api_offers")),
        *MATCHED_OFFER_COLUMNS,
    )
    postings = get_latest_postings(
        read_table(spark, data_dir, "web_postings"), *MATCHED_POSTING_COLUMNS
    )
    return match_sources(offers, postings)


@named_query
def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reposted offers by matching transitively on URL or on employer, title and location.

    Employers repost to stay at the top of listings, which inflates id counts. Every offer gets the minimum id
    and the size of its vacancy cluster.
    """
    return group_vacancies(read_table(spark, data_dir, "api_offers"))


def _build_match_keys(sightings: DataFrame) -> DataFrame:
    """Return a row per offer and match key (`tie`): URL and employer/title/location, or the id if it has neither."""
    offers = current_offers(
        flat_sightings(sightings), "origine_offre", "entreprise", "intitule", "lieu"
    )
    key_parts = array_compact(array(*map(name_key, ("entreprise", "intitule", "lieu"))))
    url_key = concat(lit("link:"), null_if_empty("origine_offre.url_origine"))
    text_key = when(
        array_size(key_parts) == 3, concat(lit("wording:"), to_json(key_parts))
    )
    match_keys = offers.select(
        "id", explode_outer(array_compact(array(url_key, text_key))).alias("tie")
    )
    return pin(match_keys.withColumn("tie", coalesce("tie", concat(lit("id:"), "id"))))


def _build_edges(match_keys: DataFrame) -> DataFrame:
    """Return each offer with the minimum id for each of its shared match keys, as `node` and `other_node`."""
    groups = match_keys.groupBy("tie").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    joined = salted_join(
        match_keys, groups.filter("size > 1"), ["tie"], salt_by="id", how="left"
    )
    return joined.groupBy("id").agg(
        coalesce(F.min("leader"), "id").alias("node"),
        F.max("leader").alias("other_node"),
    )


def _vacancy_key(
    employer: ColumnOrName, title: ColumnOrName, location: ColumnOrName
) -> Column:
    """Build a join key from the normalized employer, title and location; null unless each has a letter or digit."""
    employer, title, location = (
        null_if_empty(fold(text)) for text in (employer, title, location)
    )
    return concat(employer, lit("|"), title, lit("|"), location)
