"""Interleave sources so that every prefix of the mix contains each source in its target proportion.

Implements single-processor proportionate-fair scheduling (Baruah et al., "Proportionate Progress", 1996). Each
source is a stream of fixed-size blocks. For a source with share w, block j has release time floor(j / w) and
deadline ceil((j + 1) / w), and each slot takes the released block with the earliest deadline. Every source
therefore deviates from its target share by less than one block.

With integer weights, the schedule's period is their sum, so any block's slot can be computed from a single period.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    raise_error,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from hirelake.llm.corpus import int_div
from hirelake.llm.fair_schedule import schedule_period, build_slot_table
from hirelake.operators.balance import broadcast_if_small
from hirelake.operators.ordered import compute_window_measures, running_total
from hirelake.storage import pin

# Key for the weight shared by all unlisted sources, including the null source.
OTHER_SOURCES = None

# Block size in characters, roughly the length of one training sequence.
BLOCK_SIZE = 8192

# Maximum sum of weights passed as a mapping. Weights passed as a DataFrame have no such limit.
MAX_PERIOD = 1 << 16

Weights = Mapping[str | None, int]


def document_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` (at least 1, in characters by default) for mixing."""
    size = length("text") if size is None else size
    return pin(
        documents.select(
            "doc_id", "source", greatest(size, lit(1)).cast("bigint").alias("size")
        )
    )


def compute_damped_weights(sizes: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute a `weight` in blocks for each `source`, including the null source.

    Sources below the mean size are used in full. Larger ones are capped at the geometric mean of their size and the mean.
    """
    source_sizes = pin(sizes.groupBy("source").agg(F.sum("size").alias("size")))
    mean_size = source_sizes.agg(avg("size")).scalar()
    damped_size = least("size", ceil(sqrt(col("size") * mean_size)))
    return source_sizes.select(
        "source", int_div(damped_size + block_size - 1, block_size).alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule the output of `document_sizes`, returning one row per document segment, split at block boundaries.

    Each source's documents are shuffled using `seed`, concatenated and repeated `epochs` times. A segment
    has `doc_id`, `source`, `epoch`, its `start` and `length` in the document, its `offset` in the source's
    `block`, and that block's `release`, `deadline` and `slot`. Sorting by slot and offset gives the mix. The mix
    ends as soon as any source runs out of blocks, and only segments before that point are marked `selected`.

    `weights` is either a DataFrame with one integer `weight` per `source`, or a mapping in which unlisted
    sources share the weight of `OTHER_SOURCES`. Sources without a positive weight produce no rows, and weights
    without documents are ignored. Duplicate rows and rows with a null `doc_id` are scheduled like any other.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    spark = sizes.sparkSession
    source = col("source")
    if isinstance(weights, Mapping):
        if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
            raise ValueError(
                f"weights must not be negative, nor sum to more than {MAX_PERIOD}"
            )
        source = when(source.isin(sorted(weights.keys() - {OTHER_SOURCES})), source)
        weights = spark.createDataFrame(
            list(weights.items()), "source string, weight bigint"
        )
    documents = sizes.select("doc_id", "source", "size", _stream_key(source))
    streams = _weighted_streams(documents, weights)

    # Safe to collect: one row per distinct weight, so fewer than sqrt(2 * period) rows for any number of sources.
    weight_counts = dict(streams.groupBy("weight").count().collect())
    slots = broadcast_if_small(pin(build_slot_table(spark, weight_counts)))
    period = schedule_period(weight_counts)
    weight, block = col("weight"), col("block")

    def assign_slots(blocks: DataFrame) -> DataFrame:
        joined = blocks.withColumn("place", col("first_place") + block % weight).join(
            slots, ["weight", "place"]
        )
        return joined.withColumn("slot", int_div(block, weight) * period + col("slot"))

    first_missing_blocks = streams.withColumn(
        "block", int_div(col("total") * epochs + block_size - 1, block_size)
    )
    cutoff_slot = assign_slots(first_missing_blocks).agg(F.min("slot")).first()[0] or 0
    segments = _split_into_blocks(
        documents.join(broadcast_if_small(streams), "stream"), block_size, epochs, seed
    )
    # Cast to decimal because this product overflows bigint on a large corpus.
    scaled_block = block.cast("decimal(19, 0)") * period
    return assign_slots(segments).select(
        *("doc_id", "source", "epoch", "start", "length", "block", "offset"),
        int_div(scaled_block, weight).alias("release"),
        int_div(scaled_block + period + weight - 1, weight).alias("deadline"),
        "slot",
        (col("slot") < cutoff_slot).alias("selected"),
    )


def _stream_key(source: Column) -> Column:
    """Build a non-null join key that distinguishes the null source from every named source."""
    return coalesce(concat(lit(":"), source), lit("")).alias("stream")


def _weighted_streams(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each active `stream` with its `weight`, `total` size and slot table offset (`first_place`)."""
    is_valid = (count("*") == 1) & (F.min("weight") >= 0)
    validation_error = raise_error(
        lit("each source needs one weight that is not negative")
    )
    weight = when(is_valid, F.min("weight").cast("bigint")).otherwise(validation_error)
    positive_weights = (
        weights.groupBy(_stream_key(col("source")))
        .agg(weight.alias("weight"))
        .filter("weight > 0")
    )
    streams = pin(
        documents.groupBy("stream")
        .agg(F.sum("size").alias("total"))
        .join(positive_weights, "stream")
    )
    with_offsets = compute_window_measures(
        streams, ["weight"], ["stream"], end=running_total("weight")
    )
    return pin(
        with_offsets.select(
            "stream",
            "weight",
            "total",
            (col("end") - col("weight")).alias("first_place"),
        )
    )


def _split_into_blocks(
    documents: DataFrame, block_size: int, epochs: int, seed: int
) -> DataFrame:
    with_sort_key = documents.withColumn(
        "lot", xxhash64(lit(seed), "doc_id", "source", "size")
    )
    with_offsets = compute_window_measures(
        with_sort_key, ["stream"], ["lot", "doc_id"], end=running_total("size")
    )
    with_epochs = with_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    doc_end = col("end") + col("epoch") * col("total")
    doc_start = doc_end - col("size")
    blocks = sequence(int_div(doc_start, block_size), int_div(doc_end - 1, block_size))
    segment_start = greatest(doc_start, col("block") * block_size)
    return with_epochs.withColumn("block", explode(blocks)).select(
        "doc_id",
        "source",
        "weight",
        "first_place",
        "epoch",
        (segment_start - doc_start).alias("start"),
        (least(doc_end, (col("block") + 1) * block_size) - segment_start).alias(
            "length"
        ),
        "block",
        (segment_start % block_size).alias("offset"),
    )
