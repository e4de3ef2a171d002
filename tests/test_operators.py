"""Tests comparing the generic operators with brute-force reference implementations."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros

from hirelake.operators import balance
from hirelake.operators.components import connected_components
from hirelake.operators.nearest import join_nearest_in_time
from hirelake.operators.ordered import (
    next_non_null,
    group_total,
    compute_window_measures,
    previous_non_null,
    running_min,
    running_total,
    split_skewed_groups,
)
from hirelake.operators.ranking import salted_top_per_group
from hirelake.plans.collection.search import offer_keyword_search
from hirelake.plans.web.clean import web_skill_extract
from tests.helpers import assert_matches_reference_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed_rows():
    """Return a hot key, a hot null key and many small groups; `mark` is sparse, so it is all null in some slices."""
    rng = Random(5)
    keys = ["hot"] * 400 + [None] * 200 + [f"k{rng.randrange(150)}" for _ in range(300)]
    rng.shuffle(keys)
    return [
        (key, n, rng.randrange(9), n if rng.random() < 0.02 else None)
        for n, key in enumerate(keys)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, n int, amount int, mark int")


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_window_measures_match_brute_force(skewed, skewed_rows):
    expected = []
    for key in {row[0] for row in skewed_rows}:
        _, row_ids, amounts, marks = zip(
            *(row for row in skewed_rows if row[0] == key), strict=True
        )
        for index, (n, total) in enumerate(
            zip(row_ids, accumulate(amounts), strict=True)
        ):
            previous_mark = max(
                (mark for mark in marks[:index] if mark is not None), default=None
            )
            next_mark = min(
                (mark for mark in marks[index + 1 :] if mark is not None), default=None
            )
            min_mark = min(
                (mark for mark in marks[: index + 1] if mark is not None), default=None
            )
            sums = {"total": total, "size": sum(amounts)}
            expected.append(
                {
                    "n": n,
                    **sums,
                    "before": previous_mark,
                    "after": next_mark,
                    "least": min_mark,
                }
            )
    measures = {
        "total": running_total("amount"),
        "size": group_total("amount"),
        "before": previous_non_null("mark"),
        "after": next_non_null("mark"),
        "least": running_min("mark"),
    }
    assert_same_rows(
        collect_rows(
            compute_window_measures(skewed, ["key"], ["n"], **measures).select(
                "n", *measures
            )
        ),
        expected,
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_skewed_group_is_split_into_multiple_slices(skewed):
    small_groups_df, hot_groups_df = split_skewed_groups(skewed, ["key"], ["n"])
    assert small_groups_df.filter("key = 'hot'").isEmpty()
    assert (
        hot_groups_df.filter("key = 'hot'")
        .groupBy("_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), (None, 3)], "key string, value int"
    )
    salted_df = balance.salted_join(skewed, lookup_df, ["key"], "n", how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_top_per_group_returns_rank_and_group_size(skewed, skewed_rows):
    expected = []
    for key in {row[0] for row in skewed_rows}:
        row_ids = [row[1] for row in skewed_rows if row[0] == key]
        expected += [
            {"n": n, "rank": rank, "group_size": len(row_ids)}
            for rank, n in enumerate(row_ids[:7], 1)
        ]
    assert_same_rows(
        collect_rows(
            salted_top_per_group(skewed, ["key"], ["n"], 7).select(
                "n", "rank", "group_size"
            )
        ),
        expected,
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(9)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 400)),
        *((700, leaf) for leaf in range(500, 701)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


@pytest.mark.usefixtures("small_groups_are_heavy")
def test_nearest_in_time_join_matches_brute_force(spark):
    rng = Random(4)

    def generate_events(count):
        """Generate events for a dense key and a sparse key, with timestamps on and around second boundaries."""
        keys = rng.choices([("crowded", 6), ("sparse", 900)], k=count)
        offsets_us = [-1, 0, 1, 250_000, 500_000, 500_001, 750_000]
        events = [
            (key, rng.randrange(-span, span) * 10**6 + rng.choice(offsets_us))
            for key, span in keys
        ]
        return [(event_id, *event) for event_id, event in enumerate(events)]

    def create_events_df(rows, id_column):
        df = spark.createDataFrame(rows, f"{id_column} int, key string, at bigint")
        return df.withColumn("at", timestamp_micros("at"))

    probes = generate_events(300)
    targets = generate_events(200)
    expected = []
    for probe, key, probe_ts in probes:
        gaps = [
            (abs(probe_ts - target_ts) // 10**6, target)
            for target, target_key, target_ts in targets
            if target_key == key
        ]
        if candidates := [pair for pair in gaps if pair[0] <= 8]:
            expected.append((probe, *min(candidates), len(candidates)))
    joined_df = join_nearest_in_time(
        create_events_df(probes, "probe"),
        create_events_df(targets, "target"),
        max_gap_seconds=8,
    )
    assert (
        sorted(
            joined_df.select("probe", "gap_seconds", "target", "candidates").collect()
        )
        == expected
    )


@pytest.mark.parametrize("query", [web_skill_extract, offer_keyword_search])
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_join_fallback_for_large_lookups_matches_reference_sql(
    spark, request, monkeypatch, query, tables
):
    monkeypatch.setattr(balance, "LITERAL_ROWS", 2)
    monkeypatch.setattr(balance, "BROADCAST_ROWS", 2)
    folder = request.getfixturevalue(tables)
    assert_matches_reference_sql(query(spark, folder), folder, query.__name__)
