"""Remove lines that are near-duplicates of earlier lines, using an exact set-similarity join.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008)
and Sandes et al., "Bitmap Filter" (2017). None produces false negatives. All steps use the DataFrame API.

1. Deduplicate identical token sets, so a very frequent line is joined only once.
   Text is tokenised only in this step; later steps use the materialised hashes of the distinct sets.
2. Sort each set's tokens by ascending frequency. Two similar sets must share a token in their short prefixes.
3. Use a semi-join to keep the prefix entries with a candidate that passes the length, position and bitmap filters.
4. Verify in two passes, since one earlier match is enough to remove a line. The first checks each token's earliest
   sets, resolving most of a large near-duplicate cluster. The second checks the rest against all its earlier sets.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    first,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    lower,
    ltrim,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.common import empty_if_null
from hirelake.llm.corpus import (
    KEY_COLUMNS,
    with_document_key,
    min_jaccard_overlap,
    lines,
    int_div,
    remove_lines,
)
from hirelake.operators.ranking import top_per_group
from hirelake.session import get_shuffle_parallelism
from hirelake.storage import Materializer, pin, scratch_tables

# Number of hash buckets for token counts. Any consistent token ordering gives the same result.
RARITY_CELLS = 1 << 19

# Number of earliest sets per token to compare against in the first verification pass.
EARLIEST_HOLDERS = 16

# A token's rank packs its frequency level into the high bits, followed by `_HASH_BITS` bits of its hash.
_LEVELS_PER_BIT = 3
_HASH_BITS = 56

# The bits of a rank used as the join key. A shorter key shuffles faster, and a collision only adds a candidate.
_TOKEN_MASK = 2**32 - 1

# Word separators other than the space character.
_OTHER_WHITESPACE = "\t\v\f\r"


def remove_similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove near-duplicate lines from each row's `text` and list their zero-based indices in `removed_lines`.

    A line is removed if its lowercased words have a Jaccard similarity of at least `percent` with any
    earlier line in the input, even one that is itself removed. Lines are ordered by `doc_id` (nulls
    last), then by position in the text. Words are compared using hashes of at least 56 bits.

    Blank lines are always retained, and null text stays null. Duplicate rows count as one document and get
    the same result. Different texts with the same `doc_id` are ordered by a hash of the text.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    keyed_docs = with_document_key(documents)
    with scratch_tables(documents.sparkSession) as materialize:
        sets = _distinct_token_sets(keyed_docs, None, percent, materialize)
        duplicates = _sets_with_earlier_match(
            materialize(_candidate_prefix_entries(sets, percent)),
            sets,
            percent,
            materialize,
        )
        retained = sets.select("set", "place").join(duplicates, "set", "left_anti")
        retained_by_doc = pin(
            retained.select("place.*")
            .groupBy(*KEY_COLUMNS)
            .agg(collect_list("line").alias("numbers"))
        )

    nonblank_indices = transform(
        lines("text"), lambda line, index: when(_has_word(line), index)
    )
    removed_indices = array_except(
        array_compact(nonblank_indices), coalesce("numbers", array())
    )
    joined = (
        keyed_docs.drop("text")
        .join(retained_by_doc, KEY_COLUMNS, "left")
        .withColumn("text", empty_if_null("row.text"))
    )
    deduped_text = remove_lines(col("row.text"), col("removed"))
    row = (
        col("row")
        .withField("text", deduped_text)
        .withField("removed_lines", col("removed"))
    )
    return (
        joined.withColumn("removed", removed_indices)
        .select(row.alias("row"))
        .select("row.*")
    )


def _has_word(line: Column) -> Column:
    return ltrim(line, lit(" " + _OTHER_WHITESPACE)) != ""


def _token_set(line: Column) -> Column:
    """Return the distinct word hashes of a line in ascending order."""
    # Splitting on a single character avoids a regex and takes half the time.
    has_other_whitespace = reduce(or_, map(line.contains, _OTHER_WHITESPACE))
    normalised = when(
        has_other_whitespace, regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    hashes = transform(split(lower(normalised), " "), lambda word: xxhash64(word))
    return sort_array(array_except(hashes, array(xxhash64(lit("")))))


def _with_bitmap(sets: DataFrame) -> DataFrame:
    """Add XOR bitmaps of the sorted `tokens`: negative tokens flip a bit in `low_bits`, the others in `high_bits`."""

    def build_bitmap(tokens: Column) -> Column:
        def flip_bit(bits: Column, token: Column) -> Column:
            bit_index = token.bitwiseAND(63).cast("int")
            return bits.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit_index)
            )

        return aggregate(tokens, zero, flip_bit)

    zero = lit(0).cast("bigint")
    split_position = col("middle")
    zero_position = array_position(
        sort_array(concat("tokens", array(zero))), zero
    ).cast("int")
    low = F.slice("tokens", 1, split_position - 1)
    high = F.slice("tokens", split_position, F.size("tokens"))
    bitmap_cols = {"low_bits": build_bitmap(low), "high_bits": build_bitmap(high)}
    return (
        sets.withColumn("middle", zero_position).withColumns(bitmap_cols).drop("middle")
    )


def _build_count_sketch(sets: DataFrame) -> DataFrame:
    """Return every hash bucket (`cell`) with the `count` of its token occurrences across the sets, plus one."""
    spark = sets.sparkSession
    # Each task emits most buckets regardless of its input size, so fewer, larger partitions shuffle less data.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_parallelism(spark) // 8
    )
    tokens = sets.coalesce(num_partitions).select(
        explode_outer("tokens").alias("token")
    )
    cell_counts = tokens.groupBy(_cell(col("token")).alias("cell")).count()
    all_cells = spark.range(RARITY_CELLS).withColumn("count", lit(1))
    return (
        cell_counts.union(all_cells).groupBy("cell").agg(F.sum("count").alias("count"))
    )


def _frequency_level(count: Column) -> Column:
    return least(floor(_LEVELS_PER_BIT * log2(count)), lit(127))


def _cell(token: Column) -> Column:
    return token.bitwiseAND(RARITY_CELLS - 1).cast("int")


def _distinct_token_sets(
    keyed_docs: DataFrame,
    counts: DataFrame | None,
    percent: int,
    materialize: Materializer = pin,
) -> DataFrame:
    """Return each distinct `set` with its first occurrence (`place`), `tokens`, `size`, bitmap and `prefix`.

    The prefix holds the ranks of the rarest tokens, based on `counts` or, if None, on how many sets contain a token.
    It is not materialised, so it is computed only by the steps that read it.
    """
    exploded = keyed_docs.select(
        *KEY_COLUMNS, posexplode_outer(lines("text")).alias("line", "content")
    )
    hashed = exploded.select(
        struct(*KEY_COLUMNS, "line").alias("place"),
        _token_set(col("content")).alias("tokens"),
    )
    grouped = hashed.groupBy(xxhash64("tokens").alias("set"))
    first_occurrences = grouped.agg(
        F.min("place").alias("place"), first("tokens").alias("tokens")
    )
    sets = materialize(
        _with_bitmap(
            first_occurrences.withColumn("size", F.size("tokens")).filter("size > 0")
        )
    )

    if counts is None:
        counts = materialize(_build_count_sketch(sets))
    packed_levels = sort_array(
        collect_list(col("cell") * 128 + _frequency_level(col("count")))
    )
    # This fixed-size array is referenced only once, so Spark inlines the lookup instead of copying it into each row.
    levels = counts.select(
        transform(packed_levels, lambda entry: (entry % 128).cast("tinyint"))
    ).scalar()

    def rank_token(token: Column) -> Column:
        level = shiftleft(get("levels", _cell(token)).cast("bigint"), _HASH_BITS)
        # Spark sorts several times faster when the elements are non-nullable.
        return coalesce(
            level.bitwiseOR(shiftrightunsigned(token, 64 - _HASH_BITS)), lit(0)
        )

    size = col("size")
    prefix = F.slice(
        sort_array(transform("tokens", rank_token)),
        1,
        size - min_jaccard_overlap(size, percent) + 1,
    )
    return sets.withColumn("levels", levels).withColumn("prefix", prefix).drop("levels")


def _candidate_prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return the (`set`, `token`) prefix entries that could produce a match.

    An entry's `reach` is the maximum size of a matching set, assuming this is their first shared token.
    It equals the length filter bound at the first position and decreases as the position (`before`) increases.
    """
    ranks = posexplode_outer("prefix").alias("before", "rank")
    exploded = sets.select("set", "size", "low_bits", "high_bits", ranks)
    max_match_size = int_div(
        (col("size") - col("before")).cast("bigint") * (100 + percent), percent
    ) - col("size")

    # The semi-join sends all entries for a token to one task. Skewed tokens that could overload a task bypass
    # the filters: their entries are salted by set into negative join keys and allowed to match themselves.
    total_tokens = RARITY_CELLS + (sets.agg(F.sum("size")).first()[0] or 0)
    entries_per_task = (
        total_tokens
        * (101 - percent)
        / 100
        / get_shuffle_parallelism(sets.sparkSession)
    )
    is_skewed = shiftright("rank", _HASH_BITS) >= _frequency_level(
        lit(entries_per_task)
    )
    salt = when(
        is_skewed, col("set").bitwiseOR(-(2**63)).bitwiseAND(~_TOKEN_MASK)
    ).otherwise(0)
    token = col("rank").bitwiseAND(_TOKEN_MASK).bitwiseOR(salt)
    entries = exploded.withColumns({"reach": max_match_size, "token": token}).drop(
        "before", "rank"
    )

    is_candidate = (_may_match(percent) & (col("x.set") != col("y.set"))) | (
        col("x.token") < 0
    )
    candidates = entries.alias("x").join(
        entries.alias("y"), expr("x.token = y.token") & is_candidate, "left_semi"
    )
    return candidates.select(
        "set", "reach", col("token").bitwiseAND(_TOKEN_MASK).alias("token")
    )


def _may_match(percent: int) -> Column:
    """Check whether the token of entries `x` and `y` could be the first token shared by two similar sets."""
    hamming_distance = (
        "(bit_count(x.low_bits ^ y.low_bits) + bit_count(x.high_bits ^ y.high_bits))"
    )
    bitmap_filter = f"{100 + percent} * {hamming_distance} <= {100 - percent} * (bigint(x.size) + y.size)"
    # Apply the bitmap filter first because it prunes nearly every pair.
    return expr(f"{bitmap_filter} AND y.size <= x.reach AND x.size <= y.reach")


def _sets_with_earlier_match(
    found: DataFrame, sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return the sets that match an earlier set, verifying only those with candidate entries in `found`."""
    entries_by_set = found.groupBy("set").agg(
        collect_list(struct("token", "reach")).alias("entries")
    )
    candidates = materialize(sets.drop("prefix").join(entries_by_set, "set"))
    entries = candidates.select(
        "set", "place", "size", "low_bits", "high_bits", inline("entries")
    )
    tokens = candidates.select("set", "tokens")
    earliest_entries = top_per_group(entries, ["token"], ["place"], EARLIEST_HOLDERS)
    first_pass_matches = materialize(
        _verify_candidates(entries, earliest_entries, tokens, percent)
    )
    return first_pass_matches.union(
        _verify_candidates(
            entries.join(first_pass_matches, "set", "left_anti"),
            entries,
            tokens,
            percent,
        )
    )


def _verify_candidates(
    probe_entries: DataFrame, index_entries: DataFrame, tokens: DataFrame, percent: int
) -> DataFrame:
    """Return each `set` in `probe_entries` that meets the Jaccard threshold with an earlier set in `index_entries`."""
    is_earlier_occurrence = expr("x.token = y.token AND y.place < x.place")
    joined = probe_entries.alias("x").join(
        index_entries.alias("y"), _may_match(percent) & is_earlier_occurrence
    )
    pairs = joined.select("x.set", col("y.set").alias("earlier")).distinct()
    pairs_with_tokens = pairs.join(tokens, "set").join(
        tokens.toDF("earlier", "earlier_tokens"), "earlier"
    )
    overlap = F.size(array_intersect("tokens", "earlier_tokens")).cast("bigint")
    total_size = F.size("tokens").cast("bigint") + F.size("earlier_tokens")
    return (
        pairs_with_tokens.filter(overlap * (100 + percent) >= total_size * percent)
        .select("set")
        .distinct()
    )
