"""Render chat logs as training text, deduplicating snapshots of the same conversation.

Many services log the full history with every request. Training on all of those snapshots would
repeat a conversation's opening once per turn, so only maximal conversations (those that are not a
prefix of another) are rendered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icelane.llm.shared.frames import materialize
from icelane.llm.shared.prefix_sums import with_exclusive_prefix_sum

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_TURN_ORDER = ["turn", "role", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `before_role`, role, `after_role`, text, `after_text`. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.expr(f"coalesce(turn, 0) DIV {turns_per_part}").alias("part"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def _turn_hash() -> Column:
    """Return an 88-bit hash of a turn and its position, to be summed into rolling prefix hashes."""
    hex_digest = F.md5(F.concat_ws(" ", "position", F.hex("digest"), "role"))
    high, low = (
        F.conv(hex_digest.substr(start, 11), 16, 10).cast("decimal(14,0)")
        for start in (1, 12)
    )
    return (high * F.lit(16**11) + low).cast("decimal(38,0)")


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return the prefix hash `before` each turn, and the prefix length and hash including it."""
    distinct_turns = (
        turns.drop("text").distinct().withColumn("one", F.lit(1).cast("long"))
    )
    with_position = with_exclusive_prefix_sum(
        distinct_turns, "one", ["conv_id"], ["part"], _TURN_ORDER, "position"
    )
    turn_hashes = with_position.select(
        "conv_id", "part", "position", _turn_hash().alias("own")
    )
    rolling_hashes = with_exclusive_prefix_sum(
        turn_hashes, "own", ["conv_id"], ["part"], ["position"], "before"
    )
    return rolling_hashes.selectExpr(
        "conv_id", "part", "position + 1 AS n_turns", "before", "before + own AS prefix"
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return (conv_id, part, n_turns, n_copies) for conversations not a prefix of another."""
    parts = prefixes.groupBy("conv_id", "part").agg(
        F.max("n_turns").alias("n_turns"), F.max_by("prefix", "n_turns").alias("prefix")
    )
    conversations = parts.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max_by("prefix", "n_turns").alias("prefix")
    )
    deduplicated = conversations.groupBy("n_turns", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.selectExpr(
        "n_turns - 1 AS n_turns", "before AS prefix"
    ).distinct()
    maximal = deduplicated.join(
        proper_prefixes, ["n_turns", "prefix"], "left_anti"
    ).drop("prefix")
    return parts.select("conv_id", "part").join(maximal, "conv_id")


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the rendered text of an array of turns and the spans to include in the loss."""

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn.role, F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn.text, F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.at + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            turn.role.isin(list(template.trained_roles)), appended
        ).otherwise(acc.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<at: long, spans: array<struct<start: long, end: long>>>"
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(render_header(turn), render_body(turn))
        ),
        "",
    )
    return text, F.aggregate(
        turns, initial_acc, accumulate_spans, lambda acc: acc.spans
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in (conv_id, turn, role, text) that are not a prefix of another.

    Returns conv_id, part, n_turns and n_copies (both for the whole conversation), text, and
    trained_spans: the zero-based, end-exclusive character ranges of the trained roles' turns.
    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Among
    duplicates, the smallest id is kept. Each row holds the turns where `turn // turns_per_part`
    equals `part`, so a very long conversation is never collected in a single task.

    A null text is treated as empty, a null role becomes "unknown", and a null turn number sorts
    first in part 0. Rows with a null conv_id are dropped, and duplicate rows count once. Distinct
    turns that share a turn number are all kept, ordered by role and text hash. Other columns are
    ignored, and an empty input produces an empty result.
    """
    normalized = _normalize_turns(turns, turns_per_part)
    maximal_parts = _find_maximal_parts(
        materialize(_with_prefix_hashes(normalized), "chat-prefixes").rows
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text")))
    text, spans = _render_turns(F.col("turns"), template)
    group_keys = ["conv_id", "part", "n_turns", "n_copies"]
    return (
        normalized.join(maximal_parts, ["conv_id", "part"])
        .groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
        .select(*group_keys, text.alias("text"), spans.alias("trained_spans"))
    )
