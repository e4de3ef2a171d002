"""Format conversations as training windows that fit a token budget, using only the DataFrame API.

A turn is rendered as `<turn>ROLE<text>TEXT</turn>` followed by a newline. If a role or text contains one of these
three markers, with any number of backslashes after its `<`, it is escaped with one more backslash. This prevents
content from being parsed as a marker and leaves all other text unchanged. `unescape` restores the original.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from hirelake.functions.common import ColumnOrName, empty_if_null
from hirelake.llm.corpus import int_div
from hirelake.operators.ordered import (
    compute_window_measures,
    previous_non_null,
    running_min,
    running_total,
)
from hirelake.storage import pin

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

# Per-turn token overhead: the three markers and the role.
TURN_TOKENS = 4

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: ColumnOrName) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count as roughly one token per four letters, per three digits and per symbol."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S|\s{2,16}"))


def build_chat_windows(
    turns_df: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Pack rows of (`conv_id`, `turn`, `role`, `text`) into windows of whole turns with at most `budget` tokens.

    Every turn is new in exactly one window. Each window after the first starts by repeating the conversation's
    opening system turn, if any, followed by as many of the most recent turns as fit in `history` tokens.

    The output has `conv_id`, a zero-based `window_no`, `text`, `n_tokens`, `n_repeated` (the number of leading
    repeated turns) and `loss_spans` (zero-based `start` and `length`, in code points) covering only new assistant
    text. Turns are never split: a turn that does not fit gets its own window, flagged as `over_budget`.
    `count_tokens` receives the escaped text, and may also return an input column of exact token counts.

    Null roles and texts are treated as empty strings. Rows are not deduplicated. Null turn numbers sort
    last, and ties are broken by role and text. Rows with a null `conv_id` form a single conversation.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be from 0 to less than budget")
    spans_df = pin(
        _assign_turns_to_windows(
            _with_token_offsets(turns_df, count_tokens), budget, history
        )
    )
    measures = {
        "before": previous_non_null("turns"),
        "system": running_min("own_system"),
        "number": running_total("one"),
    }
    context_df = compute_window_measures(
        spans_df.withColumn("one", lit(1)), ["conv_id"], ["span"], **measures
    )

    first_turn = element_at("turns", 1)
    last_turn = element_at("turns", -1)
    history_start = greatest(
        first_turn["start"] - history, last_turn["end"] - col("room"), lit(0)
    )
    history_turns = F.filter("before", lambda turn: turn["start"] >= history_start)
    repeated_turns = coalesce(
        concat(array_compact(array("system")), history_turns), F.slice("turns", 1, 0)
    )
    windows_df = context_df.withColumn("repeated", repeated_turns).withColumn(
        "all", concat("repeated", "turns")
    )

    n_tokens = aggregate(
        "all",
        lit(0).cast("bigint"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows_df.select(
        "conv_id",
        (col("number") - 1).alias("window_no"),
        array_join(transform("all", _render_turn), "").alias("text"),
        _loss_spans(col("all"), size("repeated")).alias("loss_spans"),
        size("repeated").alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_new_turns(text: ColumnOrName, n_repeated: Column) -> Column:
    """Parse a window into the unescaped `role` and `text` of each turn, skipping the repeated turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        role, content = (substring_index(rendered_turn, TEXT, side) for side in (1, -1))
        return struct(
            unescape(substr(role, lit(len(OPEN) + 1))).alias("role"),
            unescape(content).alias("text"),
        )

    return transform(
        F.filter(split(text, CLOSE), lambda turn, i: (i >= n_repeated) & (turn != "")),
        parse_turn,
    )


def extract_loss_texts(text: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )


def _with_token_offsets(
    turns_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Add `start` and `end` token offsets. The opening system turn has length `system_tokens` and ends at offset 0."""
    text = empty_if_null("text")
    df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        empty_if_null("role").alias("role"),
        text.alias("text"),
        (
            greatest(count_tokens(escape(text)), lit(0)).cast("bigint") + TURN_TOKENS
        ).alias("tokens"),
    )
    order_by = ["unnumbered", "turn", "role", "text"]
    # Only system turns need their text, as a tiebreaker when selecting the opening turn.
    system_text = when(col("role") == "system", col("text"))
    df = df.withColumn(
        "as_opening", struct(*order_by[:-1], system_text.alias("text"), "tokens")
    )
    totals_df = compute_window_measures(
        df,
        ["conv_id"],
        order_by,
        so_far=running_total("tokens"),
        opening=running_min("as_opening"),
    )
    system_tokens = when(
        col("opening.role") == "system", col("opening.tokens")
    ).otherwise(0)
    end = col("so_far") - system_tokens
    return totals_df.withColumns(
        {"system_tokens": system_tokens, "start": end - col("tokens"), "end": end}
    )


def _assign_turns_to_windows(
    offsets_df: DataFrame, budget: int, history: int
) -> DataFrame:
    """Collect each window's new `turns`. `room` is the budget left for them and their history after the system turn.

    Token offsets are divided into buckets of size `room` that overlap by up to `history`. A turn is assigned to the
    first bucket in which it ends. If it starts before that bucket, it gets its own span immediately before it.
    """
    capacity = greatest(budget - col("system_tokens"), lit(1))
    stride = greatest(capacity - history, int_div(capacity + 1, 2))
    bucket = int_div(greatest(col("end") - capacity, lit(0)) + stride - 1, stride)
    span_id = 2 * bucket + (greatest("start", lit(0)) >= bucket * stride).cast("int")
    turn = struct(
        "start", "end", escape("role").alias("role"), escape("text").alias("text")
    )
    grouped = offsets_df.groupBy(
        "conv_id", span_id.alias("span"), capacity.alias("room")
    )
    spans_df = grouped.agg(sort_array(collect_list(turn)).alias("turns"))
    first_turn = element_at("turns", 1)
    return spans_df.withColumn("own_system", when(first_turn["start"] < 0, first_turn))


def _render_turn(turn: Column) -> Column:
    return concat(lit(OPEN), turn["role"], lit(TEXT), turn["text"], lit(CLOSE))


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def make_state(n_seen: Column, offset: Column, spans: Column) -> Column:
        return struct(n_seen.alias("seen"), offset.alias("at"), spans.alias("spans"))

    def update_state(acc: Column, turn: Column) -> Column:
        start = acc["at"] + len(OPEN + TEXT) + F.length(turn["role"])
        length = F.length(turn["text"])
        is_target = (turn["role"] == "assistant") & (acc["seen"] >= n_repeated)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(is_target, extended_spans).otherwise(acc["spans"])
        return make_state(acc["seen"] + 1, start + length + len(CLOSE), spans)

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(turns, make_state(lit(0), lit(0), empty_spans), update_state)[
        "spans"
    ]
