"""Compute one period of an earliest-deadline-first schedule in parallel, for any number of streams.

Streams of equal weight share release times and deadlines, so they are served round-robin using a single counter.
A period of n slots has fewer than sqrt(2n) distinct weights.

The period is split into chunks. The backlog (the number of released blocks still pending) at any time depends only
on the weights. Its minima determine which blocks are pending at the start of a chunk, so each chunk can be
scheduled independently, with the same result as a sequential pass over the period.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list

from hirelake.llm.buffers import make_task
from hirelake.session import get_shuffle_parallelism

# Number of slots per chunk of work. Does not affect the resulting schedule.
STRETCH_SLOTS = 1 << 16

# Maps each positive weight to the number of streams with that weight.
StreamCounts = Mapping[int, int]


def schedule_period(streams: StreamCounts) -> int:
    return sum(weight * count for weight, count in streams.items())


def build_slot_table(spark: SparkSession, streams: StreamCounts) -> DataFrame:
    """Run `assign_fair_slots` over a full period, returning the columns `weight`, `place` and `slot`."""
    period = schedule_period(streams)
    chunk_size = STRETCH_SLOTS
    n_partitions = max(1, min(get_shuffle_parallelism(spark), -(-period // chunk_size)))

    def compute_chunk_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["start"].to_pylist():
                rows = (
                    (start, *row)
                    for row in compute_min_backlogs(streams, start - chunk_size, start)
                )
                yield _batch(rows, "start", "weight", "release", "low")

    def schedule_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, minima in zip(
                batch["start"].to_pylist(), batch["lows"], strict=True
            ):
                rows = assign_fair_slots(
                    streams,
                    start,
                    min(start + chunk_size, period),
                    dict(minima.as_py() or []),
                )
                yield _batch(rows, "weight", "place", "slot")

    starts_df = spark.range(0, period, chunk_size, n_partitions).toDF("start")
    boundaries_df = starts_df.filter("start > 0")
    backlogs_df = boundaries_df.mapInArrow(
        make_task(compute_chunk_backlogs),
        "start bigint, weight bigint, release bigint, low bigint",
    )
    min_since_release = F.min("low").over(
        Window.partitionBy("weight", "release").orderBy("start")
    )
    running_min_df = backlogs_df.withColumn("low", min_since_release)
    min_backlogs_df = running_min_df.groupBy("start").agg(
        collect_list(array("weight", "low")).alias("lows")
    )
    chunks_df = starts_df.join(
        min_backlogs_df.hint("merge"), "start", "left"
    ).repartition(n_partitions, "start")
    return chunks_df.mapInArrow(
        make_task(schedule_chunks), "weight bigint, place bigint, slot bigint"
    )


def compute_min_backlogs(
    streams: StreamCounts, start: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each weight, its last release time before `stop`, and the minimum backlog since then within this chunk."""
    period = schedule_period(streams)
    deltas = [-1] * (stop - start)
    deltas[0] -= start
    last_releases = {}
    for weight, count in streams.items():
        first_block, end_block = (-(-time * weight // period) for time in (start, stop))
        deltas[0] += first_block * count
        for block in range(first_block, end_block):
            deltas[block * period // weight - start] += count
        last_releases[weight] = (end_block - 1) * period // weight
    suffix_min = list(accumulate(reversed(list(accumulate(deltas))), min))[::-1]
    return (
        (weight, release, suffix_min[max(0, release - start)])
        for weight, release in last_releases.items()
    )


def assign_fair_slots(
    streams: StreamCounts, start: int, stop: int, min_backlogs: Mapping[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (`weight`, `place`, `slot`) for each block in a chunk. Ties go to the larger weight.

    Block j of the i-th stream of a given weight has `place` i * weight + j. `min_backlogs` holds the minimum
    backlog since each weight's last release before `start`, and is empty for the first chunk.
    """
    period = schedule_period(streams)
    served = _count_served_before(streams, start, min_backlogs)
    release_heap = sorted(
        (served[weight] // streams[weight] * period // weight, weight)
        for weight in streams
    )
    ready_heap = []
    for slot in range(start, stop):
        while release_heap and release_heap[0][0] <= slot:
            _, weight = heapq.heappop(release_heap)
            heapq.heappush(
                ready_heap,
                (
                    -(-(served[weight] // streams[weight] + 1) * period // weight),
                    -weight,
                ),
            )
        weight = -heapq.heappop(ready_heap)[1]
        block, stream = divmod(served[weight], streams[weight])
        yield weight, stream * weight + block, slot
        served[weight] += 1
        heapq.heappush(
            release_heap, (served[weight] // streams[weight] * period // weight, weight)
        )


def _count_served_before(
    streams: StreamCounts, start: int, min_backlogs: Mapping[int, int]
) -> dict[int, int]:
    """Count the blocks of each weight that are scheduled before `start`.

    Among the blocks released up to a given time, the number still pending is bounded by the minimum backlog
    since that time. The pending blocks are those with the latest deadlines.
    """
    period = schedule_period(streams)
    released_blocks = {weight: -(-start * weight // period) for weight in streams}
    served = {
        weight: released_blocks[weight] * count for weight, count in streams.items()
    }
    ready_heap, backlog = [], 0
    for weight in sorted(
        min_backlogs,
        key=lambda weight: (released_blocks[weight] - 1) * period // weight,
    ):
        heapq.heappush(
            ready_heap, (-(-released_blocks[weight] * period // weight), -weight)
        )
        served[weight] -= streams[weight]
        backlog += streams[weight]
        while backlog > min_backlogs[weight]:
            next_weight = -ready_heap[0][1]
            n_pending = (
                released_blocks[next_weight] * streams[next_weight]
                - served[next_weight]
            )
            n_to_serve = min(n_pending, backlog - min_backlogs[weight])
            served[next_weight] += n_to_serve
            backlog -= n_to_serve
            if n_to_serve == n_pending:
                heapq.heappop(ready_heap)
    return served


def _batch(rows: Iterator[tuple[int, ...]], *names: str) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
        names=names,
    )
