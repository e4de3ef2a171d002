"""Exact Jaccard similarity self-join of documents on word n-grams, using vertical partitioning.

Following Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017), the
global n-gram ordering (here, hash order) is split into *fragments*. Set overlaps are computed independently
in each fragment, and the partial overlaps are summed per pair.

1. Deduplicate documents with identical n-gram sets.
2. Count the n-grams unique to each set in the leading fragments, and prune sets with too many to match.
3. Group the remaining sets into bounded *blocks*, co-locating similar sets. Each set probes the blocks that
   share one of its rarest n-grams; the sets from two blocks that probe each other's block form a *tile*.
4. Compute partial overlaps per tile and fragment, then sum them per tile and apply the threshold.
5. Emit a spanning forest and link counts per tile, so near-duplicate clusters never expand to one row per pair.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from hirelake.llm.buffers import (
    Batches,
    to_list_array,
    iter_byte_chunks,
    flatten_lists,
    lengths_to_offsets,
    make_cogroup_task,
    run_start_mask,
    make_task,
)
from hirelake.llm.corpus import (
    KEY_COLUMNS,
    with_document_key,
    min_jaccard_overlap,
    int_div,
)
from hirelake.llm.shingles import fingerprint, build_shingle_sets
from hirelake.operators.balance import broadcast_if_small
from hirelake.operators.components import connected_components
from hirelake.operators.ordered import compute_window_measures, running_total
from hirelake.session import get_shuffle_parallelism
from hirelake.storage import Materializer, pin, scratch_tables

# Overlaps are counted in 2**FRAGMENT_BITS fragments.
FRAGMENT_BITS = 2

# A block is full once it reaches this many sets or this many n-grams.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20

# Number of n-grams a task buffers while screening for unshared n-grams.
SCREEN_SHINGLES = 1 << 20

# Number of n-gram columns per matrix multiplication.
_PRODUCT_COLUMNS = 2048

_TILE_KEY = ["low_block", "high_block"]


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have a Jaccard similarity of at least `percent`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other rows it is directly linked to).

    A-Z are lowercased, and a text shorter than `width` words has one shingle. Shingles and sets are compared by
    64-bit hash. Rows with no words or a null `doc_id` are never linked. Duplicate rows link to each other.
    Different texts with the same `doc_id` are linked independently, which may merge their components.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = with_document_key(documents).select(
        *KEY_COLUMNS, col("row.doc_id").cast("bigint").alias("doc_id"), "text"
    )
    can_link = isnotnull("doc_id") & (col("size") > 0)
    with scratch_tables(documents.sparkSession) as materialize:
        schema = "id bigint, version bigint, doc_id bigint, set bigint, size bigint"
        doc_sets = pin(
            texts.mapInArrow(make_task(_fingerprint_shingle_sets, width=width), schema)
        )
        set_aggs = (
            F.min(struct(*KEY_COLUMNS)).alias("first"),
            F.max("size").alias("size"),
            count("*").alias("copies"),
        )
        sets = materialize(
            doc_sets.filter(can_link)
            .groupBy("set")
            .agg(*set_aggs)
            .select("set", "first.*", "size", "copies")
        )

        candidate_keys = _prune_by_shared_shingles(
            sets, texts.filter(isnotnull("doc_id")), width, percent, materialize
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidate_keys), KEY_COLUMNS, "left_semi"
        ).dropDuplicates(KEY_COLUMNS)
        shingle_sets = materialize(
            candidate_texts.mapInArrow(
                make_task(_extract_shingle_sets, width=width),
                "set bigint, shingles array<bigint>",
            )
        )
        candidates = materialize(
            _with_prefixes(shingle_sets, percent, materialize).join(sets, "set")
        )
        edges = materialize(
            _find_edges_by_tile(
                candidates, materialize(_assign_tiles(candidates, materialize)), percent
            )
        )

        components = connected_components(
            edges.selectExpr("id AS a", "root AS b")
        ).toDF("id", "component")
        neighbour_counts = edges.groupBy("set").agg(F.sum("partners").alias("partners"))
        matched_sets = (
            sets.join(neighbour_counts, "set", "left")
            .filter("copies > 1 OR partners > 0")
            .join(components, "id", "left")
        )
        result_exprs = (
            "coalesce(component, id) AS component",
            "coalesce(partners, 0) + copies - 1 AS links",
        )
        set_components = pin(
            matched_sets.selectExpr("set AS linked_set", *result_exprs)
        )

    return doc_sets.join(
        set_components, can_link & (col("set") == col("linked_set")), "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _prune_by_shared_shingles(
    sets: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Drop sets with too many unshared shingles to match; return the `KEY_COLUMNS` of each remaining set's first text."""
    # Scanning this fraction of the hash range is enough to prune a set whose shingles are 40% unshared.
    share = min(1.0, 2.5 * (100 - percent) / 100)
    estimated_shingles = (sets.agg(F.sum("size")).first()[0] or 0) * share
    num_partitions = max(
        ceil(estimated_shingles / SCREEN_SHINGLES),
        sets.sparkSession.sparkContext.defaultParallelism,
    )

    partition_task = make_task(
        _partition_shingles,
        width=width,
        share=share,
        parts=num_partitions,
        held=SCREEN_SHINGLES,
    )
    fragments = texts.select("text").mapInArrow(
        partition_task, "part bigint, shingles array<int>, sets array<bigint>"
    )
    count_task = make_task(_count_unshared, parts=num_partitions)
    counts = fragments.groupBy("part").applyInArrow(
        count_task, "part bigint, sets array<bigint>, counts array<bigint>"
    )
    unshared = counts.groupBy("part").applyInArrow(
        make_task(_sum_counts), "set bigint, unshared bigint"
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    candidates = sets.join(unshared, "set", "left").filter(
        max_overlap >= min_jaccard_overlap(col("size"), percent)
    )
    return materialize(candidates.select(*KEY_COLUMNS))


def _with_prefixes(
    shingle_sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return each set's `shared` shingles, a `prefix` of the rarest ones that any match must overlap, and its `kin`.

    `kin` is a locality key that near-duplicates usually share: the median of each shared shingle's minimum set id.
    """
    postings = shingle_sets.select(
        "set", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set").alias("first_holder")
    )
    per_set = (
        postings.join(materialize(frequencies.filter("holders > 1")), "shingle")
        .groupBy("set")
        .agg(
            F.max("size").alias("size"),
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "shared"
            ),
            sort_array(collect_list("first_holder"))[int_div(count("*"), 2)].alias(
                "kin"
            ),
        )
    )
    prefix_length = size("shared") - min_jaccard_overlap(col("size"), percent) + 1
    return per_set.filter(prefix_length > 0).select(
        "set", "shared", "kin", F.slice("shared", 1, prefix_length).alias("prefix")
    )


def _assign_tiles(candidates: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each `set` with its `block` and `slot`, once per tile in which it may have a match."""
    slot_weight = BLOCK_SHINGLES // BLOCK_SETS
    weighted = candidates.select(
        "set",
        "kin",
        pmod("kin", lit(get_shuffle_parallelism(candidates.sparkSession))).alias(
            "lane"
        ),
        greatest(size("shared"), lit(slot_weight)).alias("weight"),
    )
    cumulative_weights = compute_window_measures(
        weighted, ["lane"], ["kin", "set"], end=running_total("weight")
    )
    start = col("end") - col("weight")
    block = shiftleft("lane", 32) + int_div(start, BLOCK_SHINGLES)
    slot = int_div(start % BLOCK_SHINGLES, slot_weight)
    block_assignments = cumulative_weights.select(
        "set", block.alias("block"), slot.alias("slot")
    )

    prefixes = materialize(
        block_assignments.join(candidates.select("set", "prefix"), "set")
    )
    postings = prefixes.select(
        "set", "block", "slot", explode("prefix").alias("shingle")
    )
    shingle_blocks = materialize(
        postings.select("shingle", col("block").alias("host")).distinct()
    )
    tile_key = least("block", "host").alias("low_block"), greatest(
        "block", "host"
    ).alias("high_block")
    return (
        postings.join(shingle_blocks, "shingle")
        .select("set", "block", "slot", *tile_key)
        .distinct()
    )


def _find_edges_by_tile(
    candidates: DataFrame, tile_assignments: DataFrame, percent: int
) -> DataFrame:
    """Return, per tile and linked `set`, its `id`, smallest reachable id (`root`) and linked row count (`partners`)."""
    tiled_sets = candidates.join(broadcast_if_small(tile_assignments), "set")
    fragment = explode(sequence(lit(0), lit(2**FRAGMENT_BITS - 1)))
    segment = F.filter(
        "shared",
        lambda shingle: shiftrightunsigned(shingle, 64 - FRAGMENT_BITS)
        == col("fragment"),
    )
    by_fragment = tiled_sets.withColumn("fragment", fragment)
    segments = by_fragment.select(
        *_TILE_KEY, "fragment", "block", "slot", segment.alias("segment")
    )
    partial_overlaps = segments.groupBy(*_TILE_KEY, "fragment").applyInArrow(
        make_task(_count_partial_overlaps),
        "low_block bigint, high_block bigint, pairs array<int>, overlaps array<int>",
    )
    set_metadata = tiled_sets.select(
        *_TILE_KEY, "block", "slot", "set", "id", "size", "copies"
    )
    tiles = set_metadata.groupBy(*_TILE_KEY).cogroup(
        partial_overlaps.groupBy(*_TILE_KEY)
    )
    reduce_task = make_cogroup_task(_reduce_overlaps_to_edges, percent=percent)
    return tiles.applyInArrow(
        reduce_task, "set bigint, id bigint, root bigint, partners bigint"
    )


def _fingerprint_shingle_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in iter_byte_chunks(batches, "text"):
        sets = build_shingle_sets(data, offsets, width)
        fingerprinted = batch.drop_columns("text").append_column(
            "set", pa.array(map(fingerprint, sets), pa.int64())
        )
        yield fingerprinted.append_column("size", pa.array(map(len, sets), pa.int64()))


def _extract_shingle_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in iter_byte_chunks(batches, "text"):
        sets = build_shingle_sets(data, offsets, width)
        shingles = to_list_array(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )
        yield pa.record_batch(
            {"set": pa.array(map(fingerprint, sets), pa.int64()), "shingles": shingles}
        )


def _partition_shingles(
    batches: Batches, width: int, share: float, parts: int, held: int
) -> Iterator[pa.RecordBatch]:
    """Partition the shingles in the leading `share` of the hash range into fragments, tagged with their set id.

    A shingle found in several buffered sets is emitted once with set id 0, so frequent shingles do not cause skew.
    32 hash bits suffice within a fragment, because a collision can only prevent a set from being pruned.
    """
    for sets in _iter_prefix_shingles(batches, width, share, held):
        shingles = np.concatenate(list(sets.values()))
        set_ids = np.repeat(np.fromiter(sets, np.int64), list(map(len, sets.values())))
        is_first, is_singleton = _occurrence_masks(shingles)
        shingles = shingles[is_first]
        set_ids = np.where(is_singleton, set_ids, 0)[is_first]
        fragment_ids = ((shingles / 2**64 + 0.5) * (parts / share)).astype(np.int64)
        yield _pack_by_partition(
            fragment_ids, shingles=shingles.astype(np.int32), sets=set_ids
        )


def _iter_prefix_shingles(
    batches: Batches, width: int, share: float, held: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the leading shingles of distinct sets, keyed by fingerprint, in chunks of about `held` shingles."""
    max_hash = int(share * 2**64) - 2**63 - 1
    sets, buffer_size = {}, 0
    for _, data, offsets in iter_byte_chunks(batches, "text"):
        for shingles in build_shingle_sets(data, offsets, width):
            prefix = sets[fingerprint(shingles)] = shingles[
                : np.searchsorted(shingles, max_hash, "right")
            ]
            buffer_size += len(prefix) + 1
        if buffer_size >= held:
            yield sets
            sets, buffer_size = {}, 0
    if sets:
        yield sets


def _count_unshared(fragment: pa.Table, parts: int) -> pa.Table:
    (shingles, _), (set_ids, _) = flatten_lists(fragment["shingles"]), flatten_lists(
        fragment["sets"]
    )
    _, is_singleton = _occurrence_masks(shingles)
    sets, counts = np.unique(set_ids[is_singleton & (set_ids != 0)], return_counts=True)
    return pa.Table.from_batches(
        [_pack_by_partition(sets % parts, sets=sets, counts=counts)]
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    flat = pa.table(
        {
            "set": flatten_lists(counts["sets"])[0],
            "count": flatten_lists(counts["counts"])[0],
        }
    )
    return (
        flat.group_by("set", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["set", "unshared"])
    )


def _occurrence_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: one occurrence of each distinct value, and the values that occur exactly once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_first, is_singleton = np.empty((2, len(values)), bool)
    is_first[order], is_singleton[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    return is_first, is_singleton


def _pack_by_partition(parts: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column into one list per `part`. Lists are much cheaper to shuffle than individual rows."""
    order = np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )
    offsets = np.r_[np.flatnonzero(run_start_mask(parts[order])), len(parts)]
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"part": parts[order[offsets[:-1]]], **list_columns})


def _split_tile_by_block(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its low-block and high-block rows, sorted by slot. The two blocks may be the same."""
    ordered = tile.sort_by("slot")
    low, high = (
        ordered.filter(ordered["block"].to_numpy() == ordered[side].to_numpy())
        for side in _TILE_KEY
    )
    return low, high


def _count_partial_overlaps(segments: pa.Table) -> pa.Table:
    """Return the flat indices of overlapping `pairs` and their shared shingle counts for one tile and fragment."""
    low, high = _split_tile_by_block(segments)
    sides = [flatten_lists(side["segment"]) for side in (low, high)]
    common_shingles = np.intersect1d(
        *(np.unique_counts(shingles).values for shingles, _ in sides),
        assume_unique=True
    )
    overlaps = np.zeros((len(low), len(high)), np.int32)
    for left, right in zip(
        *(_iter_incidence_matrices(*side, common_shingles) for side in sides),
        strict=True
    ):
        overlaps += (left @ right.T).astype(np.int32)
    tile = segments.select(_TILE_KEY).slice(0, 1)
    if tile["low_block"] == tile["high_block"]:
        overlaps = np.triu(overlaps, 1)
    pairs = np.flatnonzero(overlaps).astype(np.int32)
    tile = tile.append_column("pairs", to_list_array(pairs, np.array([0, len(pairs)])))
    return tile.append_column(
        "overlaps", to_list_array(overlaps.ravel()[pairs], np.array([0, len(pairs)]))
    )


def _iter_incidence_matrices(
    shingles: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle incidence matrix for each slice of the sorted shingle `vocabulary`."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = np.repeat(np.arange(len(lengths)), lengths)[order]
    for start in range(0, len(vocabulary), _PRODUCT_COLUMNS):
        columns = vocabulary[start : start + _PRODUCT_COLUMNS]
        shingle_range = slice(
            np.searchsorted(shingles, columns[0]),
            np.searchsorted(shingles, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, shingles[shingle_range])
        is_match = columns[column_indices] == shingles[shingle_range]
        matrix = np.zeros((len(lengths), len(columns)), np.float32)
        matrix[row_indices[shingle_range][is_match], column_indices[is_match]] = 1
        yield matrix


def _reduce_overlaps_to_edges(
    set_metadata: pa.Table, partial_overlaps: pa.Table, percent: int
) -> pa.Table:
    """Sum a tile's partial overlaps per pair, then reduce the pairs that meet the threshold to one row per set."""
    low, high = _split_tile_by_block(set_metadata)
    overlaps = np.bincount(
        flatten_lists(partial_overlaps["pairs"])[0],
        flatten_lists(partial_overlaps["overlaps"])[0],
    )
    pairs = np.flatnonzero(overlaps)
    is_diagonal_tile = set_metadata["low_block"][0] == set_metadata["high_block"][0]
    sets = low if is_diagonal_tile else pa.concat_tables([low, high])
    left = pairs // len(high)
    right = pairs % len(high) + len(sets) - len(high)

    ids, sizes, copies = (sets[name].to_numpy() for name in ("id", "size", "copies"))
    is_similar = (
        overlaps[pairs] * (100 + percent) >= (sizes[left] + sizes[right]) * percent
    )
    src = np.r_[left[is_similar], right[is_similar]]
    dst = np.r_[right[is_similar], left[is_similar]]
    neighbour_counts = np.bincount(src, copies[dst], len(sets)).astype(np.int64)
    roots = ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table(
        {"set": sets["set"], "id": ids, "root": roots, "partners": neighbour_counts}
    ).filter(neighbour_counts > 0)
