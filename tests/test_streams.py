"""Tests for streaming jobs with multiple micro-batches, out-of-order data, restarts and batch replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.lake import Lake
from hirelake.sinks import table as table_module
from hirelake.sinks.table import Table
from hirelake.sources.tables import read_table, stream_table
from hirelake.streaming import offers, postings
from tests.helpers import (
    arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    read_stored_rows,
)


class StreamFeeder:
    """Writes an input table to a streaming source directory, one batch at a time."""

    def __init__(self, spark, source_dir, name, folder: Path, num_batches=3):
        rows = read_stored_rows(source_dir, name)
        self.spark = spark
        self.name = name
        self.folder = folder
        self.pieces = [rows[start::num_batches] for start in range(num_batches)]
        (folder / f"{name}.parquet").mkdir()

    def deliver(self):
        batch = self.pieces.pop()
        pq.write_table(
            arrow_table(self.name, batch),
            self.folder / f"{self.name}.parquet/{len(self.pieces)}.parquet",
        )
        return batch

    def stream(self):
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def run_with_interruption(job, feeder, lake, monkeypatch):
    """Run a job over three batches, injecting a failure right after the second run's first table write."""
    feeder.deliver()
    job(feeder.stream())
    feeder.deliver()
    feeder.deliver()
    original_write = Table._write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, "_write", write_then_fail)
        job(feeder.stream())
    result = job(feeder.stream())

    previous_mtimes = get_file_mtimes(lake.root)
    job(feeder.stream())
    assert get_file_mtimes(lake.root) == previous_mtimes
    return result


@pytest.mark.parametrize(
    ("name", "job", "source", "lookups"),
    [
        ("stream_api_file_ingest", offers.ingest_api_files, "lake_files", []),
        ("stream_daily_collection_counts", offers.count_collection, "api_offers", []),
        (
            "stream_search_matches",
            offers.record_search_matches,
            "api_offers",
            ["search_requests"],
        ),
        ("stream_listing_spells", offers.follow_listing_spells, "api_offers", []),
        (
            "stream_skill_demand",
            postings.track_skill_demand,
            "web_postings",
            ["skill_terms"],
        ),
    ],
)
def test_result_is_independent_of_batching_and_restarts(
    spark, odd_dir, lake, tmp_path, monkeypatch, name, job, source, lookups
):
    # Lower the threshold so that the third micro-batch also triggers compaction.
    monkeypatch.setattr(table_module, "MOST_PARTS", 1)
    lookup_dfs = [read_table(spark, odd_dir, lookup) for lookup in lookups]
    feeder = StreamFeeder(spark, odd_dir, source, tmp_path)
    table = run_with_interruption(
        lambda stream: job(stream, *lookup_dfs, lake), feeder, lake, monkeypatch
    )
    assert_matches_reference_sql(table.read(), odd_dir, name)


def test_each_offer_is_appended_once_from_its_first_batch(
    spark, odd_dir, lake, tmp_path
):
    feeder = StreamFeeder(spark, odd_dir, "api_offers", tmp_path)
    columns = "id", "sighting_id", "fetched_at", "intitule"
    expected, previous_mtimes = {}, {}
    while feeder.pieces:
        for row in sorted(
            feeder.deliver(), key=lambda row: (row["fetched_at"], row["sighting_id"])
        ):
            if row["id"]:
                expected.setdefault(row["id"], {name: row[name] for name in columns})
        table = offers.append_new_offers(feeder.stream(), lake)
        assert_same_rows(collect_rows(table.read()), list(expected.values()))
        assert previous_mtimes.items() <= get_file_mtimes(table.path).items()
        previous_mtimes = get_file_mtimes(table.path)


def test_offer_dedupe_query(spark, data_dir, empty_dir):
    ids = {row["id"] for row in read_stored_rows(data_dir, "api_offers") if row["id"]}
    assert sorted(
        row.id for row in offers.stream_offer_dedupe(spark, data_dir).collect()
    ) == sorted(ids)
    assert offers.stream_offer_dedupe(spark, empty_dir).isEmpty()


def test_default_session_stores_state_off_heap_and_recovers_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    lake = Lake(session, str(tmp_path / "lake"))
    feeder = StreamFeeder(session, odd_dir, "api_offers", tmp_path)
    table = run_with_interruption(
        lambda stream: offers.count_collection(stream, lake), feeder, lake, monkeypatch
    )
    assert_matches_reference_sql(
        table.read(), odd_dir, "stream_daily_collection_counts"
    )
    assert any(Path(lake.root).rglob("*.changelog"))
