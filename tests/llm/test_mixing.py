"""Tests for source mixing: every schedule prefix is within one block of the target mix, and no document is lost."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hirelake.llm import fair_schedule
from hirelake.llm.fair_schedule import assign_fair_slots, compute_min_backlogs
from hirelake.llm.mixing import (
    MAX_PERIOD,
    OTHER_SOURCES,
    compute_damped_weights,
    document_sizes,
    mix_sources,
)
from hirelake.llm.queries import source_mix
from tests.helpers import assert_same_rows, collect_rows, read_stored_rows
from tests.llm.samples import documents, make_edge_case_documents


def assert_fair(schedule, weights):
    slot_counts = Counter()
    total_weight = sum(weights.values())
    for elapsed, source in enumerate(schedule, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] * total_weight - weight * elapsed) < total_weight
            for name, weight in weights.items()
        )


def make_document_sizes(spark, source_size_pairs):
    rows = [
        (doc_id, None, None, source, size)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    return document_sizes(documents(spark, rows), col("n_chars"))


@given(st.lists(st.integers(0, 40), max_size=12))
@settings(deadline=None, database=None)
def test_period_uses_every_slot_and_is_fair(weights):
    stream_counts = Counter(filter(None, weights))
    assignments = list(assign_fair_slots(stream_counts, 0, sum(weights), {}))
    assert [slot for _, _, slot in assignments] == list(range(sum(weights)))
    stream_weights = {
        (weight, index): weight
        for weight, count in stream_counts.items()
        for index in range(count)
    }
    assert_fair(
        [(weight, position // weight) for weight, position, _ in assignments],
        stream_weights,
    )


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), max_size=20), st.integers(1, 50)
)
@settings(deadline=None, database=None, max_examples=500)
def test_chunked_schedule_matches_single_pass(weights, chunk_size):
    stream_counts = Counter(weights)
    period = sum(weights)
    assignments = []
    min_backlog_by_release = {}
    min_backlogs = {}
    for start in range(0, period, chunk_size):
        stop = min(start + chunk_size, period)
        assignments += assign_fair_slots(stream_counts, start, stop, min_backlogs)
        for weight, release, backlog in compute_min_backlogs(
            stream_counts, start, stop
        ):
            min_backlogs[weight] = min_backlog_by_release[weight, release] = min(
                backlog, min_backlog_by_release.get((weight, release), backlog)
            )
    assert assignments == list(assign_fair_slots(stream_counts, 0, period, {}))


@pytest.mark.parametrize("epochs", [1, 3])
def test_mix_is_fair_and_runs_until_a_source_is_exhausted(
    spark, small_groups_are_heavy, epochs
):
    rng = random.Random(10)
    source_size_pairs = [
        (source, rng.choice([1, 30, 450]))
        for source in ["a", "a", "a", "b", "c", "d", None, "off"] * 25
    ]
    weights = {"a": 2, "b": 7, "c": 1, OTHER_SOURCES: 3}
    pieces = collect_rows(
        mix_sources(
            make_document_sizes(spark, source_size_pairs),
            weights | {"absent": 5, "off": 0},
            100,
            epochs,
        )
    )

    blocks = defaultdict(list)
    scheduled_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece["slot"], piece["offset"])):
        assert piece["release"] <= piece["slot"] < piece["deadline"]
        assert piece["start"] == scheduled_lengths[piece["doc_id"], piece["epoch"]]
        scheduled_lengths[piece["doc_id"], piece["epoch"]] += piece["length"]
        if piece["selected"]:
            assert piece["offset"] == sum(
                previous["length"] for previous in blocks[piece["slot"]]
            )
            blocks[piece["slot"]].append(piece)
    expected_sizes = [
        (doc_id, size)
        for doc_id, (source, size) in enumerate(source_size_pairs)
        if source != "off"
    ]
    assert scheduled_lengths == {
        (doc_id, epoch): size
        for doc_id, size in expected_sizes
        for epoch in range(epochs)
    }
    assert list(blocks) == list(range(len(blocks)))
    assert (
        sum(sum(piece["length"] for piece in block) != 100 for block in blocks.values())
        <= 1
    )
    assert_fair(
        [
            first["source"] if first["source"] in weights else None
            for first, *_ in blocks.values()
        ],
        weights,
    )
    assert all(piece["selected"] for piece in pieces if piece["source"] == "b")


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    sizes_df = make_document_sizes(spark, [("ab"[i % 2], 40) for i in range(40)])
    weights = {"a": 1, "b": 2}
    baseline, reseeded = (
        collect_rows(mix_sources(sizes_df, weights, 100, seed=seed).orderBy("doc_id"))
        for seed in (0, 1)
    )
    assert_same_rows(
        collect_rows(mix_sources(sizes_df.repartition(5), weights, 100)), baseline
    )
    assert reseeded != baseline


def test_large_sources_are_damped_and_tiny_sources_keep_nonzero_weight(spark):
    weights_df = compute_damped_weights(
        make_document_sizes(spark, [("a", 900), ("b", 200), ("c", 100)]), 10
    )
    assert dict(weights_df.collect()) == {"a": 60, "b": 20, "c": 10}
    weights_df = compute_damped_weights(
        make_document_sizes(
            spark, [("a", 10**14), ("b", 10**14), ("tiny", 5), (None, 5)]
        ),
        10,
    )
    assert dict(weights_df.collect()) == {
        "a": 7_071_067_811_866,
        "b": 7_071_067_811_866,
        "tiny": 1,
        None: 1,
    }


def test_long_tail_sources_are_fully_selected_and_meet_deadlines(
    spark, small_groups_are_heavy, monkeypatch
):
    monkeypatch.setattr(fair_schedule, "STRETCH_SLOTS", 500)
    tail_sources = [None, "", *(f"site{i}" for i in range(1998))]
    sizes_df = make_document_sizes(
        spark, [("hot", 30_000), *((source, 30) for source in tail_sources)]
    )
    pieces = (
        mix_sources(sizes_df, compute_damped_weights(sizes_df, 10), 10)
        .filter("selected")
        .orderBy("slot")
        .collect()
    )
    quotas = {"hot": 117} | dict.fromkeys(tail_sources, 3)
    period = sum(quotas.values())
    # The hot source also gets the first slot of the second period; the mix ends at the next slot.
    assert Counter(piece.source for piece in pieces) == quotas | {"hot": 118}
    assert [piece.slot for piece in pieces] == list(range(len(pieces)))
    for piece in pieces:
        assert (
            piece.release == piece.block * period // quotas[piece.source] <= piece.slot
        )
        assert (
            piece.deadline
            == -(-(piece.block + 1) * period // quotas[piece.source])
            > piece.slot
        )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_schedules_all_edge_case_rows(spark, rows):
    sizes_df = document_sizes(documents(spark, rows))
    first_pieces = (
        mix_sources(sizes_df, compute_damped_weights(sizes_df))
        .filter("start = 0 AND selected")
        .collect()
    )
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_rejects_invalid_weights(spark):
    for weights in ({"a": -1}, {"a": MAX_PERIOD + 1}):
        with pytest.raises(ValueError):
            mix_sources(spark.range(0), weights)


def test_query_schedules_every_character_once(spark, data_dir):
    lengths = dict(
        source_mix(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert lengths == {
        row["doc_id"]: max(len(row["text"]), 1)
        for row in read_stored_rows(data_dir, "documents")
    }
