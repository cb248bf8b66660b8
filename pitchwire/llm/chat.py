"""Format conversations as training windows within a token budget, using only column expressions.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. To prevent marker
injection, `<|` is escaped as `<\\|` and roles are URL-encoded.

Long conversations are first split into segments with a bounded number of turns, which are packed independently. A
task therefore holds at most one segment at a time, regardless of conversation length.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    instr,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from pitchwire.llm.cluster import stored
from pitchwire.llm.expressions import let, prefix_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5


def escape(text: Column) -> Column:
    """Insert an extra backslash into every `<|`, `<\\|` and so on, leaving all other text unchanged."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens without a tokenizer: one per four ASCII letters of a word, one per other non-space character."""
    return regexp_count(text, lit("[A-Za-z]{1,4}|[^ ]"))


def format_chats(
    turns_df: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_turns: int = 256,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into windows of whole turns with at most `budget` tokens.

    Every window begins with the conversation's first turn if that is a system turn. It then repeats as many
    preceding turns as `history_turns`, `history_tokens` and the budget allow, and appends new turns while they
    fit. An oversized turn is not truncated: its window is flagged `over_budget`.

    Windows are ordered by `segment` (out of `n_segments`) and `window`. Each has `text`, `n_tokens`, `n_repeated`
    (the number of leading turns repeated from earlier windows) and `loss_spans` (the code point range
    [`start`, `end`) of each new assistant text). Every assistant response is a training target exactly once.

    A null text or role is treated as empty. Turns are ordered by `turn` (nulls last), then by role and text, and
    are not deduplicated. Rows with a null `conv_id` form one conversation. Other columns are ignored, unless
    `count_tokens`, which receives the escaped text, reads exact counts from one.
    """
    if not 0 <= history_turns <= segment_turns or segment_turns < 1:
        raise ValueError("A segment must have turns, and no fewer than the history")
    escaped_text = escape(coalesce(col("text").cast("string"), lit("")))
    prepared_df = turns_df.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        (coalesce(count_tokens(escaped_text), lit(0)) + TEMPLATE_TOKENS)
        .cast("long")
        .alias("tokens"),
    )
    segments_df = (
        _segment_turns(prepared_df, segment_turns, history_turns)
        .groupBy("conv_id", "segment", "n_segments")
        .agg(
            sort_array(
                collect_list(
                    struct("position", "turn", "role", "text", "tokens", "new")
                )
            ).alias("turns")
        )
    )
    spans = _window_spans(col("turns"), budget, history_turns, history_tokens)
    windows = transform(spans, lambda span: _render_window(col("turns"), span))
    return (
        segments_df.select(
            "conv_id",
            "segment",
            "n_segments",
            posexplode(windows).alias("window", "rendered"),
        )
        .select("conv_id", "segment", "n_segments", "window", "rendered.*")
        .withColumn("over_budget", col("n_tokens") > budget)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse text in the chat template back into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        header_length = instr(turn, "\n")
        body = substring(
            turn, header_length + 1, length(turn) - header_length - len(TURN_END)
        )
        return struct(
            url_decode(left(turn, header_length - 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _segment_turns(
    turns_df: DataFrame, segment_size: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a `segment`, flagged as `new`, and copy it to later segments that need it as context.

    `position` is computed only for multi-segment conversations, in two stages: cumulative counts over blocks of
    turn numbers, then row numbers within each block. It is always 0 in single-segment conversations.
    """
    turns_df = turns_df.withColumn("block", expr(f"turn DIV {segment_size}"))
    conversation_window = Window.partitionBy("conv_id")
    blocks_df = (
        turns_df.groupBy("conv_id", "block")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(conversation_window.orderBy("block")) - col("count"),
        )
        .withColumn(
            "n_segments", ceil(F.sum("count").over(conversation_window) / segment_size)
        )
    )
    join_key = struct("conv_id", "block").alias("key")
    block_offsets_df = stored(
        blocks_df.filter("n_segments > 1").select(join_key, "before", "n_segments"),
        "long-conversations",
    )
    keyed_df = turns_df.select("*", join_key)
    columns = turns_df.columns

    single_segment_df = keyed_df.join(block_offsets_df, "key", "left_anti").selectExpr(
        *columns, "0L AS position", "0L AS segment", "1L AS n_segments", "true AS new"
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text"))
    last_segment_sql = f"if(position = 0 AND role = 'system', n_segments, (position + {history_turns}) DIV {segment_size})"
    multi_segment_df = (
        keyed_df.join(block_offsets_df, "key")
        .withColumn("position", col("before") + rank - 1)
        .withColumn(
            "segment",
            expr(
                f"explode(sequence(position DIV {segment_size}, least({last_segment_sql}, n_segments - 1)))"
            ),
        )
        .selectExpr(
            *columns,
            "position",
            "segment",
            "n_segments",
            f"segment = position DIV {segment_size} AS new",
        )
    )
    return single_segment_df.union(multi_segment_df)


def _window_spans(
    turns: Column, budget: int, history_turns: int, history_tokens: int
) -> Column:
    """Return a segment's windows as structs of `places` (turn indices) and `first_new` (the first new turn's index)."""
    n_pinned = ((turns[0].position == 0) & (turns[0].role == "system")).cast("int")

    def find_window_starts(cum_tokens: Column) -> Column:
        capacity = budget - cum_tokens[n_pinned]

        def start_window(idx: Column) -> Column:
            def history_fits(start: Column) -> Column:
                return (cum_tokens[idx] - cum_tokens[start] <= history_tokens) & (
                    cum_tokens[idx + 1] - cum_tokens[start] <= capacity
                )

            max_start = greatest(n_pinned, idx)
            valid_starts = F.filter(
                sequence(greatest(n_pinned, idx - history_turns), max_start),
                history_fits,
            )
            return struct(
                coalesce(get(valid_starts, 0), max_start).alias("start"),
                idx.alias("first_new"),
            )

        def add_turn(acc: Column, idx: Column) -> Column:
            fits = (idx == n_pinned) | (
                cum_tokens[idx + 1] - cum_tokens[element_at(acc, -1).start] <= capacity
            )
            return when(fits, acc).otherwise(array_append(acc, start_window(idx)))

        def pack_turns(first_new: Column) -> Column:
            remaining = F.slice(sequence(first_new, size(turns) - 1), 2, size(turns))
            return aggregate(
                remaining,
                array(start_window(first_new)).cast(
                    "array<struct<start: int, first_new: int>>"
                ),
                add_turn,
            )

        return let((array_position(turns.new, True) - 1).cast("int"), pack_turns)

    def build_spans(window_starts: Column) -> Column:
        def build_span(window_start: Column, window_idx: Column) -> Column:
            end = coalesce(get(window_starts, window_idx + 1).first_new, size(turns))
            turn_range = sequence(
                least(window_start.start, window_start.first_new), end - 1
            )
            turn_indices = array_union(array_repeat(lit(0), n_pinned), turn_range)
            return struct(
                turn_indices.alias("places"), window_start.first_new.alias("first_new")
            )

        return transform(window_starts, build_span)

    return let(let(prefix_sums(turns.tokens), find_window_starts), build_spans)


def _render_window(turns: Column, span: Column) -> Column:
    """Render one window as a struct of `text`, `n_tokens`, `n_repeated` and `loss_spans`."""

    def render_turn(idx: Column) -> Column:
        turn = turns[idx]
        header = concat(lit(TURN_START), url_encode(turn.role), lit("\n"))
        return struct(
            concat(header, escape(turn.text), lit(TURN_END)).alias("text"),
            length(header).alias("header"),
            ((idx >= span.first_new) & (turn.role == "assistant")).alias("target"),
        )

    def assemble_window(parts: Column) -> Column:
        def build_loss_spans(offsets: Column) -> Column:
            def build_loss_span(part: Column, idx: Column) -> Column:
                start = offsets[idx] + part.header
                end = offsets[idx + 1] - len(TURN_END)
                return when(part.target, struct(start.alias("start"), end.alias("end")))

            return F.filter(
                transform(parts, build_loss_span),
                lambda loss_span: loss_span.isNotNull(),
            )

        n_tokens = aggregate(
            span.places, lit(0).cast("long"), lambda acc, idx: acc + turns[idx].tokens
        )
        return struct(
            array_join(parts.text, "").alias("text"),
            n_tokens.alias("n_tokens"),
            size(F.filter(span.places, lambda idx: idx < span.first_new)).alias(
                "n_repeated"
            ),
            let(
                prefix_sums(transform(parts, lambda part: length(part.text))),
                build_loss_spans,
            ).alias("loss_spans"),
        )

    return let(transform(span.places, render_turn), assemble_window)
