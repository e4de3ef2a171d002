"""Exact substring deduplication: remove all long repeated substrings using per-shard run-length indexes.

A corpus is too large for one index, so it is sharded by content. A window's *anchor* (its minimizer) is the
minimum hash of its short substrings, and consecutive windows with the same anchor form a *segment*. Equal
windows have equal anchors, so a segment can only match segments with the same anchor:

- An anchor that occurs once has no match, and its bytes are never shuffled.
- Duplicate segments are counted, and only one copy is shuffled.
- An anchor's distinct segments are indexed together, and the matching statistics identify the long matches.
- If they do not fit in one index, they are resharded by longer anchors, and finally by whole windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    first,
    length,
    lit,
    some,
)

from hirelake.llm.buffers import (
    CHUNK_BYTES,
    Batches,
    RangeHasher,
    iter_byte_chunks,
    enumerate_items,
    run_start_mask,
    make_task,
)
from hirelake.llm.corpus import KEY_COLUMNS, with_document_key
from hirelake.llm.run_index import RunLengthIndex, concat_strings
from hirelake.session import get_shuffle_parallelism
from hirelake.storage import Materializer, pin, scratch_tables

# Anchors are added to an index until it reaches `INDEX_BYTES`. An anchor with over `ANCHOR_BYTES` is resharded.
INDEX_BYTES = 1 << 16
ANCHOR_BYTES = 1 << 20

# Anchor length at each sharding level, as a fraction of the window.
ANCHOR_SHARES = (0.32, 0.85, 1.0)

_SEGMENT_KEY = ["anchor", "segment"]
_SEGMENT_SCHEMA = "id bigint, version bigint, at bigint, length bigint, anchor bigint, segment bigint, recurs boolean"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a `window`-byte substring that also occurs elsewhere in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` spans (zero-based `start`,
    exclusive `end`) and the `kept` bytes. `kept` is binary because a span may end inside a character.

    All occurrences are removed, including the first. Matches may overlap or fall within one text, but never
    span texts. Every row counts regardless of `doc_id`, so duplicate rows match each other. Whole segments are
    treated as duplicates if their anchors and 64-bit hashes are equal; all else is compared byte by byte.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = with_document_key(documents).select(
        *KEY_COLUMNS, "row.doc_id", col("text").cast("binary").alias("bytes")
    )
    anchor_lengths = sorted(
        {max(1, int(fraction * window)) for fraction in ANCHOR_SHARES}
    )
    with scratch_tables(documents.sparkSession) as materialize:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), window, anchor_lengths, materialize
        )
        doc_spans = pin(
            spans.groupBy(*KEY_COLUMNS).agg(
                *(collect_list(name).alias(name) for name in ("start", "end"))
            )
        )
    texts_with_spans = texts.join(doc_spans, KEY_COLUMNS, "left").select(
        col("doc_id").cast("bigint"), "bytes", "start", "end"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return texts_with_spans.mapInArrow(make_task(_remove_spans), schema)


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    materialize: Materializer,
) -> DataFrame:
    """Return spans (`KEY_COLUMNS`, `start`, `end`) that cover exactly the repeated windows.

    `texts` must have the columns (`KEY_COLUMNS`, `bytes`).
    """
    anchor_length, *longer_anchor_lengths = anchor_lengths
    texts = texts.filter(length("bytes") >= window)
    occurrences = materialize(
        texts.mapInArrow(
            make_task(_split_into_segments, window=window, anchor_length=anchor_length),
            _SEGMENT_SCHEMA,
        )
    )

    needs_index = (F.min("segment") != F.max("segment")) | some("recurs")
    anchor_stats = occurrences.groupBy("anchor").agg(
        count("*").alias("uses"), needs_index.alias("contested")
    )
    candidates = materialize(
        occurrences.join(
            materialize(anchor_stats.filter("uses > 1 OR contested").drop("uses")),
            "anchor",
        )
    )

    location_aggs = (first(name).alias(name) for name in (*KEY_COLUMNS, "at", "length"))
    distinct_segments = materialize(
        candidates.filter("contested")
        .groupBy(*_SEGMENT_KEY)
        .agg(count("*").alias("copies"), *location_aggs)
    )
    segments = _with_segment_bytes(distinct_segments, texts)
    matches = distinct_segments.filter("copies > 1").select(
        *_SEGMENT_KEY, lit(0).alias("start"), col("length").alias("end")
    )

    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("size")
    )
    skewed_anchors = materialize(anchor_sizes.filter(col("size") > ANCHOR_BYTES))
    if longer_anchor_lengths and not skewed_anchors.isEmpty():
        segments = materialize(segments)
        segment_texts = segments.join(skewed_anchors, "anchor", "left_semi").toDF(
            *KEY_COLUMNS, "bytes"
        )
        matches = matches.union(
            _find_repeated_spans(
                segment_texts, window, longer_anchor_lengths, materialize
            )
        )
        segments = segments.join(skewed_anchors, "anchor", "left_anti")
    shards = segments.repartition(
        get_shuffle_parallelism(texts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    match_task = make_task(_find_long_matches, window=window, index_bytes=INDEX_BYTES)
    matches = materialize(
        matches.union(
            shards.mapInArrow(
                match_task, "anchor bigint, segment bigint, start bigint, end bigint"
            )
        )
    )

    full_segment_spans = candidates.filter("NOT contested").selectExpr(
        *KEY_COLUMNS, "at AS start", "at + length AS end"
    )
    return full_segment_spans.union(
        candidates.filter("contested")
        .join(matches, _SEGMENT_KEY)
        .selectExpr(*KEY_COLUMNS, "at + start", "at + end")
    )


def _with_segment_bytes(distinct_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `anchor`, `segment` and `bytes` for each distinct segment, sliced from one text that contains it."""
    segment_locations = distinct_segments.groupBy(*KEY_COLUMNS).agg(
        collect_list(array(*_SEGMENT_KEY, "at", "length")).alias("wanted")
    )
    # Deduplicate so that duplicate rows do not emit the same segments more than once.
    source_texts = (
        texts.join(segment_locations, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("bytes", "wanted")
    )
    return source_texts.mapInArrow(
        make_task(_slice_segments), "anchor bigint, segment bigint, bytes binary"
    )


def _split_into_segments(
    batches: Batches, window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Assign every window to one segment. A window can repeat within a segment only if its anchor `recurs`."""
    for batch, data, offsets, chunk_offset in _iter_overlapping_chunks(batches, window):
        hasher = RangeHasher(data)
        substring_hashes = hasher.sliding(anchor_length).view(np.int64)
        anchors = _sliding_min(substring_hashes, window - anchor_length + 1)

        is_boundary = np.r_[run_start_mask(anchors), True]
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        # Periodic text can keep the same anchor indefinitely, so split long runs further.
        run_indices, split_indices = enumerate_items(-(-np.diff(boundaries) // window))
        first_windows = boundaries[run_indices] + split_indices * window
        last_windows = (
            np.minimum(first_windows + window, boundaries[run_indices + 1]) - 1
        )
        doc_indices = np.searchsorted(offsets, first_windows, "right") - 1
        in_bounds = first_windows + window <= offsets[doc_indices + 1]
        first_windows = first_windows[in_bounds]
        last_windows = last_windows[in_bounds]
        doc_indices = doc_indices[in_bounds]

        anchor_positions = np.flatnonzero(substring_hashes[: len(anchors)] == anchors)
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indices),
                "version": batch["version"].take(doc_indices),
                "at": chunk_offset + first_windows - offsets[doc_indices],
                "length": last_windows + window - first_windows,
                "anchor": anchors[first_windows],
                "segment": hasher.between(first_windows, last_windows + window).view(
                    np.int64
                ),
                "recurs": np.searchsorted(anchor_positions, last_windows)
                > np.searchsorted(anchor_positions, first_windows),
            }
        )


def _iter_overlapping_chunks(
    batches: Batches, window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Like `iter_byte_chunks`, but split long texts into overlapping chunks, each yielded with its byte offset."""
    for batch, data, offsets in iter_byte_chunks(batches, "bytes"):
        for chunk_offset in range(0, len(data) - window + 1, CHUNK_BYTES):
            chunk = data[chunk_offset : chunk_offset + CHUNK_BYTES + window - 1]
            yield batch, chunk, np.minimum(offsets, len(chunk)), chunk_offset


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _slice_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in iter_byte_chunks(batches, "bytes"):
        anchors, segments, starts, lengths = (
            batch["wanted"].flatten().flatten().to_numpy().reshape(-1, 4).T
        )
        starts = starts + np.repeat(offsets[:-1], batch["wanted"].value_lengths())
        source = data.tobytes()
        strings = [
            source[start:end]
            for start, end in zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
        ]
        yield pa.record_batch(
            {"anchor": anchors, "segment": segments, "bytes": strings}
        )


def _find_long_matches(
    batches: Batches, window: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each segment whose windows have a matching statistic of at least `window`."""
    for shard in _iter_shards(batches, index_bytes):
        anchors, segments, strings = zip(*shard, strict=True)
        text, offsets = concat_strings(strings)
        segment_indices, positions = enumerate_items(np.diff(offsets))
        in_bounds = positions + window < np.diff(offsets)[segment_indices]
        is_long_match = in_bounds & (
            RunLengthIndex.of(text).matching_statistics()[:-1] >= window
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {
                "anchor": np.array(anchors)[segment_indices[run_starts]],
                "segment": np.array(segments)[segment_indices[run_starts]],
                "start": positions[run_starts],
                "end": positions[run_ends - 1] + window,
            }
        )


def _iter_shards(
    batches: Batches, index_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Group anchor-sorted segments into one shard per index, never splitting an anchor across shards."""
    shard, shard_bytes = [], 0
    for batch, _, _ in iter_byte_chunks(batches, "bytes"):
        for anchor, segment, string in zip(*batch.to_pydict().values(), strict=True):
            if shard_bytes >= index_bytes and anchor != shard[-1][0]:
                yield shard
                shard, shard_bytes = [], 0
            shard.append((anchor, segment, string))
            shard_bytes += len(string)
    if shard:
        yield shard


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, _, offsets in iter_byte_chunks(batches, "bytes"):
        removed_spans, cleaned_texts = [], []
        for text, starts, ends in zip(
            batch["bytes"].to_pylist(), batch["start"], batch["end"], strict=True
        ):
            spans = (
                _merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
                if starts.is_valid
                else []
            )
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span),
                len(text),
            ]
            removed_spans.append(spans)
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(
                        boundaries[::2], boundaries[1::2], strict=True
                    )
                )
            )
        spans = pa.array(removed_spans, pa.list_(_SPAN_TYPE))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": spans,
                "kept": cleaned_texts,
            }
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            [starts[0], *starts[1:][has_gap]],
            [*ends[:-1][has_gap], ends[-1]],
            strict=True,
        )
    )
