"""Corpus table schemas and readers, and the document, word and line helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.common import ColumnOrName, empty_if_null, let
from hirelake.sources.tables import table_path
from hirelake.storage import size_in_bytes

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Composite key produced by `with_document_key`. Rows with a null `doc_id` sort last by this key.
KEY_COLUMNS = ["id", "version"]
_NULL_ID_SENTINEL = 2**63 - 1

# The minimum split size Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning a small table so that expensive per-document work uses all cores."""
    df = read_corpus(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism, "doc_id") if is_small else df


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Return each document's `KEY_COLUMNS`, its non-null `text`, and the full input `row` as a struct.

    The key includes a hash of the text, so results for one text are never joined to a different text
    when `doc_id` is duplicated or null.
    """
    return documents_df.select(
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(empty_if_null("text")).alias("version"),
        empty_if_null("text").alias("text"),
        struct("*").alias("row"),
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` appears in `excluded_df`, using a null-safe anti join."""
    ids_df = excluded_df.select(col("doc_id").alias("unwanted"))
    rows_df = documents_df.select(struct("*").alias("row"))
    return rows_df.join(
        ids_df, col("row.doc_id").eqNullSafe(col("unwanted")), "left_anti"
    ).select("row.*")


def words(text: ColumnOrName) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def lines(text: ColumnOrName) -> Column:
    return split(text, "\n")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices."""

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: all_lines[i]), "\n")

    return when(
        size(line_indices) > 0, let(lines(text), join_remaining_lines)
    ).otherwise(text)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike `/` is exact for every bigint."""
    return call_function("div", dividend, lit(divisor))


def min_jaccard_overlap(set_size: Column, threshold_pct: int) -> Column:
    """Return the minimum intersection size a set needs for a Jaccard similarity of at least `threshold_pct` percent."""
    return int_div(set_size.cast("bigint") * threshold_pct + 99, 100).cast("int")
