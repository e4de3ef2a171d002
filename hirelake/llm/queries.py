"""Queries that run each operator with its production settings over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    col,
    crc32,
    lit,
    sha2,
    size,
    when,
)

from hirelake.llm.chat import build_chat_windows
from hirelake.llm.corpus import read_corpus, read_partitioned_documents
from hirelake.llm.language import (
    identify_languages,
    extract_page_evidence,
    extract_text_evidence,
)
from hirelake.llm.language_model import train_text_model
from hirelake.llm.licences import scan_licences
from hirelake.llm.line_dedup import remove_similar_lines
from hirelake.llm.mixing import compute_damped_weights, document_sizes, mix_sources
from hirelake.llm.ngram_join import jaccard_components
from hirelake.llm.packing import pack_by_hilbert_order
from hirelake.llm.quality import apply_quality_rules
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.tokens import read_tokenizer
from hirelake.llm.top_k import quantize, top_k_inner_products

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th vector by inner product, with vectors quantized to steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the rest."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_partitioned_documents(spark, data_dir), window=200
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, tagged by `origin`. Page n gets `doc_id` -1 - n.

    The documents' `lang` column is used only to train the text model. Only pages provide markup and real URLs.
    """
    documents = read_partitioned_documents(spark, data_dir)
    pages = read_corpus(spark, data_dir, "pages")
    evidence = documents.select(
        "doc_id", *extract_text_evidence("text", "source")
    ).union(pages.select(bitwise_not("page_id"), *extract_page_evidence("html", "url")))
    predictions = identify_languages(evidence, train_text_model(documents))
    return predictions.withColumn(
        "origin", when(col("doc_id") < 0, "pages").otherwise("documents")
    )


def conversation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return build_chat_windows(read_corpus(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_by_hilbert_order(
        read_partitioned_documents(spark, data_dir),
        read_tokenizer(TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share at least 80% of their words with an earlier line."""
    return remove_similar_lines(
        read_partitioned_documents(spark, data_dir).select("doc_id", "text"), percent=80
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named in each document's notices and the most restrictive category among them."""
    return scan_licences(read_partitioned_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule for all documents that downweights sources larger than the mean."""
    sizes = document_sizes(read_corpus(spark, data_dir, "documents"))
    return mix_sources(sizes, compute_damped_weights(sizes))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, counts of boilerplate shared within its source, and `kept` flag."""
    return apply_quality_rules(read_partitioned_documents(spark, data_dir)).drop(
        "clean_text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    return jaccard_components(
        read_partitioned_documents(spark, data_dir), width=5, percent=80
    )
