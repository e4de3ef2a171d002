"""Readers for raw API files. Each file is a JSON envelope with a page of offers under `resultats`."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)

from hirelake.functions.common import is_non_empty, empty_array_if_null
from hirelake.functions.documents import parse_object
from hirelake.functions.urls import file_date, last_path_segment
from hirelake.operators.picks import first_per_key
from hirelake.sources.files import API_FOLDER, LOCAL, is_in_date_range, is_listed_in
from hirelake.storage import pin

# The offer fields to parse. `salaire` is either a string or an object with a label.
OFFER_SCHEMA = """
    id: string, intitule: string, description: string, dateCreation: string, dateActualisation: string,
    lieuTravail: struct<libelle: string>, entreprise: struct<nom: string>, typeContrat: string,
    salaire: variant, competences: array<struct<libelle: string>>, origineOffre: struct<urlOrigine: string>
"""


def select_api_files(files: DataFrame, start: date, end: date) -> DataFrame:
    """List API files whose file name date is in range, deduplicated by name and preferring the local copy."""
    order_by = [col("store") != LOCAL, "path", "file_id"]
    return first_per_key(
        _filter_by_file_date(files, start, end),
        ["file_name"],
        order_by,
        ["file_date", "file_id", "store", "path"],
    )


def read_api_files(files: DataFrame, start: date, end: date) -> DataFrame:
    """Return the selected API files with their content. The selection only reads and shuffles file metadata."""
    # Materialize the selection so Spark knows its size and, if it is small, can avoid shuffling the file contents.
    selected_ids = pin(select_api_files(files, start, end).select("file_id"))
    return _filter_by_file_date(files, start, end).join(
        selected_ids, "file_id", "left_semi"
    )


def find_unreadable_api_files(files: DataFrame) -> DataFrame:
    """Return files that are not valid envelopes: truncated files, invalid JSON or error responses."""
    is_unreadable = isnull(
        parse_object("content", "resultats: array<struct<id: string>>")["resultats"]
    )
    return files.filter(is_unreadable).select(
        "store", "path", "content", lit(["not_an_envelope"]).alias("reasons")
    )


def explode_offers(files: DataFrame) -> DataFrame:
    """Flatten files into one row per offer that has an id, including its `store`, `path`, `file_name` and `pos`.

    `landed_as` holds the file name and part number embedded in a landed file, and is null for other files.
    """
    root = parse_object(
        "content",
        f"file_name: string, part: int, resultats: array<struct<{OFFER_SCHEMA}>>",
    )
    envelopes = files.select("store", "path", inline(array(root)))
    landed_as = when(isnotnull("part"), struct("file_name", "part")).alias("landed_as")
    exploded = envelopes.select(
        "store", "path", landed_as, posexplode("resultats").alias("pos", "offer")
    )
    salary = col("offer.salaire")
    is_object = schema_of_variant(salary).startswith("OBJECT")
    return exploded.filter(is_non_empty("offer.id")).select(
        "store",
        "path",
        "landed_as",
        "offer.id",
        last_path_segment("path").alias("file_name"),
        "pos",
        "offer.intitule",
        "offer.description",
        col("offer.dateCreation").alias("date_creation"),
        col("offer.dateActualisation").alias("date_actualisation"),
        col("offer.lieuTravail.libelle").alias("lieu"),
        col("offer.entreprise.nom").alias("entreprise"),
        col("offer.typeContrat").alias("type_contrat"),
        when(is_object, try_variant_get(salary, "$.libelle", "string"))
        .otherwise(salary.cast("string"))
        .alias("salaire"),
        col("offer.origineOffre.urlOrigine").alias("url_origine"),
        empty_array_if_null(array_compact("offer.competences.libelle")).alias(
            "competences"
        ),
    )


def read_offers(files: DataFrame, *, per_day: bool = False) -> DataFrame:
    """Return the first occurrence of each offer id (per `file_date` if `per_day`), by file name and position.

    Landed files are ordered by date, then by their embedded file name.
    """
    occurrences = explode_offers(files).drop("store", "path")
    with_file_date = occurrences.withColumn("file_date", file_date("file_name"))
    sort_key = when(isnull("landed_as"), col("file_name")).otherwise(col("file_date"))
    keys = ["id", "file_date"] if per_day else ["id"]
    return first_per_key(
        with_file_date,
        keys,
        [sort_key, "landed_as", "pos", "file_name"],
        occurrences.drop("landed_as").columns,
    )


def _filter_by_file_date(files: DataFrame, start: date, end: date) -> DataFrame:
    filtered = files.filter(
        is_listed_in(API_FOLDER) & is_in_date_range(start, end)
    ).withColumn("file_name", last_path_segment("path"))
    return filtered.withColumn("file_date", file_date("file_name"))
