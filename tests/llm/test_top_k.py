"""Tests for top-k inner product search against brute-force scoring of every pair."""

import numpy as np
import pytest

from hirelake.llm import top_k
from hirelake.llm.corpus import TABLES
from hirelake.llm.queries import nearest_embeddings
from hirelake.llm.top_k import VerticalBlock, quantize, top_k_inner_products
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.samples import create_test_df, run_reference_sql

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = (
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        )
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("largest", [1, 300, 10**8])
def test_multiple_blocks_with_ties_duplicates_and_mixed_dimensions(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(6)
    vectors = [
        rng.integers(-largest, largest + 1, rng.choice([0, 3, 50, 50])).tolist()
        for _ in range(200)
    ]
    rows = list(enumerate(vectors + vectors[:1] * 100, -50))
    result_df = top_k_inner_products(
        create_test_df(spark, VECTOR_SCHEMA, rows[::5]),
        create_test_df(spark, VECTOR_SCHEMA, rows),
        k=4,
    )
    assert sorted(result_df.collect()) == list(brute_force_top_k(rows[::5], rows, 4))


def test_bounds_prune_most_candidates_before_reading_trailing_dimensions():
    rng = np.random.default_rng(7)
    block = VerticalBlock(
        np.rint(rng.normal(size=(2000, 64)) * np.geomspace(200, 2, 64)).T
    )
    query = block.columns[:, 0].copy()
    expected_order = np.argsort(-(query @ block.columns))
    # Inflate the trailing dimensions of low-ranked vectors so they would score highest if not pruned.
    block.columns[16:, expected_order[500:]] = 1e9 * query[16:, None]
    indices, scores = block.survivors(query, block.remaining[:, 0], 5)
    assert indices[np.argsort(-scores)[:5]].tolist() == expected_order[:5].tolist()


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, float("inf")],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, []),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = create_test_df(spark, TABLES["embeddings"], rows).withColumn(
        "vector", quantize("embedding", 256)
    )
    result_df = top_k_inner_products(vectors_df.filter("vec_id != 1"), vectors_df)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 127 * 256),
        (0, 2, 2, 0),
        (2, 1, 0, 0),
        (2, 2, 1, 0),
    ]


def test_large_magnitude_vectors_work_as_queries_and_candidates(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 3)
    big = 2**40 + 1
    rows = list(
        enumerate(
            [
                [1, 2],
                [3, -1],
                [],
                [0, 5],
                [big, big],
                [big, -big],
                [-big, -big],
                [0, 0, 2**62],
            ]
        )
    )
    result_df = top_k_inner_products(
        create_test_df(spark, VECTOR_SCHEMA, rows),
        create_test_df(spark, VECTOR_SCHEMA, rows),
        k=3,
    )
    assert sorted(result_df.collect()) == list(brute_force_top_k(rows, rows, 3))


@pytest.mark.parametrize(
    ("first", "second"), [(1e10, 1e10), (1e10, -1e10), (1e30, 0.5)]
)
def test_bigint_overflow_raises(spark, first, second):
    embeddings_df = create_test_df(
        spark, TABLES["embeddings"], [(0, [first]), (1, [second])]
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 256))
    with pytest.raises(Exception, match="does not fit a bigint"):
        top_k_inner_products(vectors_df, vectors_df).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_test_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_test_df(spark, VECTOR_SCHEMA, [])
    assert (
        top_k_inner_products(vectors_df, empty_df).isEmpty()
        and top_k_inner_products(empty_df, vectors_df).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_rows(nearest_embeddings(spark, data_dir)),
        run_reference_sql(data_dir, "nearest_embeddings"),
    )
