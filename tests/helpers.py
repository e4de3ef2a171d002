"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.schemas import TABLE_SCHEMAS
from hirelake.sinks.files import current_folder
from hirelake.statements import statement

# A heavy-group threshold low enough for test-sized groups to exercise the skew-handling code paths.
SMALL_GROUP_ROWS = 5


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_file(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_json_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Read an output's current JSON files with schema inference, as an external consumer would."""
    return spark.read.json(current_folder(spark, output_path))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(_normalize_value(row) for row in rows) for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_matches_reference_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a result matches the named reference SQL, comparing only the columns the SQL returns."""
    expected = run_duckdb_query(data_dir, statement(name))
    actual = result.toArrow()
    assert [
        column for column in actual.column_names if column in expected.column_names
    ] == expected.column_names
    actual = actual.select(expected.column_names)
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Map each data file under `folder` to its modification time."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value))
            for name, field_value in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.9g}" if isinstance(value, float) else value
