"""Tests for table sinks, file sinks and shared storage."""

import json
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import assert_true, col

from hirelake import storage
from hirelake.sinks import table as table_module
from hirelake.sinks.files import deliver, read_records, write_records
from hirelake.sinks.quarantine import quarantine, read_quarantine
from hirelake.sinks.table import Table
from hirelake.sinks.versions import list_live_versions, list_obsolete_versions
from tests.helpers import assert_same_rows, at, get_file_mtimes, collect_rows

KEY_VALUE_SCHEMA = "key int, value string"


def pairs(spark, **values):
    return spark.createDataFrame(
        [(key, value) for value, key in values.items()], KEY_VALUE_SCHEMA
    )


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MOST_PARTS", 2)
    table = Table(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        key=["key"],
        initial=pairs(spark, kept=0, old=1),
    )
    expected = {0: "kept", 1: "old"}
    for step in range(5):
        changes = {f"changed{step}": 1, f"new{step}": 10 + step}
        table.merge(pairs(spark, **changes))
        expected |= {key: value for value, key in changes.items()}
        assert sorted(table.read().collect()) == sorted(expected.items())
    obsolete = [
        Path(version.path).name for version in list_obsolete_versions(spark, table.path)
    ]
    assert obsolete == ["00000001-full", "00000002-part", "00000003-part"]


@pytest.mark.parametrize("key", [["key"], []])
def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(table_module, "MOST_PARTS", 2)
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=key)
    table.replace(
        spark.range(100, 5000).selectExpr("int(id) AS key", "sha1(string(id)) AS value")
    )
    for step in range(7):
        table.merge(pairs(spark, **{f"step{step}": step % 3}).coalesce(1), step)
        live_versions = list_live_versions(spark, table.path)
        assert live_versions[0].number == 1 and len(live_versions) <= 3
    steps = range(4, 7) if key else range(7)
    assert sorted(table.read().filter("key < 100").collect()) == sorted(
        (step % 3, f"step{step}") for step in steps
    )
    assert table.read().count() == 4900 + len(steps)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["key"])
    assert table.read().columns == ["key", "value"]
    table.replace(pairs(spark, first=1))
    failing_df = spark.range(4).select(
        col("id").cast("int").alias("key"), assert_true(col("id") < 3).cast("string")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df.toDF("key", "value"))
    assert table.read().collect() == [(1, "first")]
    table.replace(pairs(spark, second=2))
    assert table.read().collect() == [(2, "second")]


def test_append_is_idempotent_per_batch_and_missing_columns_are_null(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, any=batch_id).drop("value"), batch_id)
    assert sorted(table.read().collect()) == [(0, None), (1, None)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_round_trip_is_lossless(spark, tmp_path, file_format):
    rng = Random(3)
    # Random strings built from characters that need special handling in CSV and JSON.
    texts = [
        None,
        *(
            "".join(rng.choices('"",,\\\n\r\t #aé🚲\'\0﻿', k=rng.randrange(6)))
            for _ in range(3000)
        ),
    ]
    day = date(2025, 3, 9)
    timestamp = at("2025-03-09T02:30:00.000001")
    rows = [
        (
            text,
            rng.choice(texts[:50]),
            rng.choice([None, [], [text, ""]]),
            0.1 * n,
            day,
            timestamp,
        )
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows,
        "a string, b string, items array<string>, n double, day date, moment timestamp",
    )
    assert_same_rows(
        collect_rows(deliver(df, str(tmp_path / "out"), file_format)), collect_rows(df)
    )


def test_output_is_replaced_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    schema = spark.range(0).schema
    assert read_records(spark, output_dir, schema).isEmpty()
    initial_mtimes = get_file_mtimes(write_records(spark.range(3), output_dir))
    with pytest.raises(Exception, match="is not true"):
        write_records(
            spark.range(4).filter(assert_true(col("id") < 3).isNull()), output_dir
        )
    assert read_records(spark, output_dir, schema).count() == 3
    assert deliver(spark.range(1), output_dir).count() == 1
    assert initial_mtimes.items() < get_file_mtimes(output_dir).items()


def test_quarantine_keeps_latest_run_of_each_batch(spark, lake):
    for batch, value in (("one", 1), ("two", 2), ("one", 3)):
        quarantine(spark.range(value, value + 1), lake, "numbers", batch)
    assert sorted(read_quarantine(lake, "numbers").collect()) == [(2,), (3,)]


def test_json_has_iso_timestamps_and_unescaped_unicode(spark, tmp_path):
    df = spark.createDataFrame(
        [("été", at("2025-06-01T08:30:00"))], "text string, moment timestamp"
    )
    write_records(df, str(tmp_path / "out"))
    content = "".join(Path(path).read_text() for path in get_file_mtimes(tmp_path))
    assert "été" in content
    assert json.loads(content)["moment"] == "2025-06-01T08:30:00.000000Z"


def test_unsupported_format_is_rejected_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        write_records(spark.range(1), str(tmp_path / "out"), "xlsx")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["", "..", "merged/", "a/../../b"])
def test_output_name_rejects_path_traversal_and_empty_segments(lake, name):
    with pytest.raises(ValueError, match="inside"):
        lake.processed(name)


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df = storage.pin(spark.range(3))
    assert all(
        Path(storage.shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        result_df = storage.pin(scratch_df)
    assert result_df.count() == 3
    assert not any(storage.exists(spark, path) for path in scratch_df.inputFiles())


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.hirelake.test.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        storage.shared_folder(spark)
    spark.conf.set("spark.hirelake.test.folder", "hdfs:///shared/")
    assert storage.shared_folder(spark) == "hdfs:///shared"
