"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.corpus import TABLES
from hirelake.statements import statement

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "version",
    "row",
    "set",
    "size",
    "start",
    "end",
    "line",
    "host",
    "numbers",
    "words",
    "tokens",
    "block",
    "stream",
    "kept",
    "ids",
    "bytes",
    "rank",
    "score",
    "span",
    "removed_lines",
    "licences",
    "unwanted",
    "a.b",
)


def create_test_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, row, strict=False))
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "x")
        for row in rows
    ]
    for name in CONFLICTING_COLUMN_NAMES:
        struct_type.add(name, "string")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_test_df(spark, TABLES["documents"], rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"{'wÉx'[word_id % 3]}{word_id}"
        for word_id in rng.choices(range(vocab_size), k=count)
    ]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + 1] = generate_words(rng, rng.randrange(3))
    return words


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, blank and very long texts, duplicates, and null, shared or extreme IDs."""
    rng = random.Random(0)
    duplicate_text, shared_id_text, null_id_text = (
        " ".join(generate_words(rng, 60)) for _ in range(3)
    )
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "no break  😀 \0 é"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, shared_id_text),
        (9006, "another text under that id"),
        (None, null_id_text),
        (None, "another text without id"),
        (-(2**63), "the lowest id"),
        (9007, " ".join(generate_words(rng, 120_000, 10**7))),
        (9008, "a" * 30_000),
    ]


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement(name)).to_arrow_table().to_pylist()
