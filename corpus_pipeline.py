"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. All stages except the last return only the
`documents` columns. Empty input produces empty output; see the individual operators for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from hirelake.llm.corpus import (
    DOCUMENT_COLUMNS,
    KEY_COLUMNS,
    with_document_key,
    read_partitioned_documents,
    exclude_documents,
)
from hirelake.llm.language import identify_languages, extract_text_evidence
from hirelake.llm.language_model import train_text_model
from hirelake.llm.line_dedup import remove_similar_lines
from hirelake.llm.mixing import compute_damped_weights, document_sizes, mix_sources
from hirelake.llm.ngram_join import jaccard_components
from hirelake.llm.packing import pack_by_hilbert_order
from hirelake.llm.queries import END_OF_DOCUMENT, TOKENIZER
from hirelake.llm.tokens import read_tokenizer
from hirelake.operators.ranking import top_per_group
from hirelake.storage import pin


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is unknown or uncertain. Rows sharing a `doc_id` are kept or dropped together.

    The text model is trained on the labelled documents in `sf_dir`.
    """
    docs = _select_document_columns(docs)
    model = train_text_model(read_partitioned_documents(spark, sf_dir))
    predictions = identify_languages(
        docs.select("doc_id", *extract_text_evidence("text", "source")), model
    )
    return exclude_documents(docs, pin(predictions.filter("NOT kept").select("doc_id")))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result."""
    deduplicated = remove_similar_lines(_select_document_columns(docs))
    retained_docs = deduplicated.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained_docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate repeated rows."""
    docs = _select_document_columns(docs)
    duplicate_ids = pin(
        jaccard_components(docs)
        .filter("doc_id != component_id")
        .selectExpr("doc_id AS id")
    )
    canonical_docs = (
        with_document_key(docs)
        .select(*KEY_COLUMNS, "row")
        .join(duplicate_ids, "id", "left_anti")
    )
    return top_per_group(
        canonical_docs, KEY_COLUMNS, ["row.source", "row.lang", "row.n_chars"], 1
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources using damped weights, keeping documents whose start is selected for the mix.

    Rows sharing a `doc_id` are kept or dropped together.
    """
    docs = _select_document_columns(docs)
    sizes = document_sizes(docs)
    unselected = mix_sources(sizes, compute_damped_weights(sizes)).filter(
        "start = 0 AND NOT selected"
    )
    return exclude_documents(docs, pin(unselected.select("doc_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning the document segments with their token `ids`."""
    segments = pack_by_hilbert_order(
        _select_document_columns(docs), read_tokenizer(TOKENIZER), END_OF_DOCUMENT
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_similar_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_partitioned_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS)
