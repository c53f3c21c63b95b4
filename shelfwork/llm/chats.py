"""Deduplicate logged conversations by prefix and render them for training.

A service that logs every request stores a snapshot of the conversation at each turn. Each prefix of
turns gets a 128-bit rolling hash. A conversation whose hash matches a proper prefix of another is
such a snapshot, and an anti-join drops it. That join uses only hashes, and texts are shuffled once.

Turns are hashed in blocks of consecutive turn numbers to support conversations of any length.
The block size does not affect the output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwork.functions.columns import aliased_exprs
from shelfwork.llm.frames import store
from shelfwork.scratch import discarding_steps

_BLOCK_KEY = ["conv_id", "block"]
_HASH_COLUMNS = ["high", "low"]
_TURN_SORT_COLUMNS = ["turn", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, role, `after_role`, text, `closing` and `after_turn`.

    Defaults to the ChatML format. Training spans cover the text and closing of `trained_role` turns.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 65_536,
    block_turns: int = 1024,
) -> DataFrame:
    """Deduplicate and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among exact
    duplicates, the lowest id is kept and `n_copies` holds the count. Each output row has `n_turns`,
    the rendered `text` and its `trained_spans`, as end-exclusive code point offsets. Turn numbers are
    used only for ordering.

    To bound row size, a new `part` (one output row) starts roughly every `part_turns` turns: after
    an answer where possible, and never between a prompt and its answer.

    Rows with a null `conv_id` are dropped. A null text is treated as empty, a null role defaults to
    `template.missing_role`, and a null turn sorts last. Duplicate rows count once; distinct rows with
    the same turn number are all kept, ordered by hash. Template markers inside a turn are escaped
    with a space after their first character to prevent turn injection. Empty input yields no rows.
    """
    if part_turns < 2 or block_turns < 1:
        raise ValueError("a part needs at least two turns, and a block at least one")
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns_df = turns_df.dropna(subset="conv_id").select(
        "conv_id",
        F.call_function("div", turn, F.lit(block_turns)).alias("block"),
        turn.alias("turn"),
        *(
            F.xxhash64(F.lit(hash_col), role, text).alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
        (role == template.trained_role).alias("is_answer"),
        role.alias("role"),
        text.alias("text"),
    )
    with discarding_steps() as keep:
        indexed_df = _add_turn_positions(
            store(_collect_turns(turns_df, _BLOCK_KEY, "is_answer"))
        )
        retained_blocks_df = keep(
            _find_split_points(indexed_df, part_turns).join(
                _find_maximal_conversations(indexed_df), "conv_id"
            )
        )
    part = F.col("earlier_cuts") + F.size(
        F.filter("cuts", lambda split: split <= F.struct(*_TURN_SORT_COLUMNS))
    )
    with_part_df = turns_df.join(retained_blocks_df, _BLOCK_KEY).withColumn(
        "part", part.cast("int")
    )
    return _render(
        _collect_turns(with_part_df, ["conv_id", "part", "n_copies"], "role", "text"),
        template,
    )


def _collect_turns(
    turns_df: DataFrame, group_cols: list[str], *fields: str
) -> DataFrame:
    """Collect each group's distinct turns into a sorted `turns` array."""
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS, *fields)))
    return turns_df.groupBy(*group_cols).agg(sorted_turns.alias("turns"))


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_turn_positions(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into turns, adding the conversation position `nth` and `follows_answer`."""
    offsets_df = blocks_df.selectExpr(
        *_BLOCK_KEY, "size(turns) AS size", "turns[size - 1].is_answer AS ends"
    )
    offsets_df = offsets_df.select(
        *_BLOCK_KEY,
        F.coalesce(F.sum("size").over(_preceding_blocks_window()), F.lit(0)).alias(
            "start"
        ),
        F.last("ends").over(_preceding_blocks_window()).alias("follows_answer"),
    )
    return store(
        blocks_df.join(offsets_df, _BLOCK_KEY)
        .selectExpr("*", "turns.is_answer AS answers", "posexplode(turns) AS (i, own)")
        .selectExpr(
            *[*_BLOCK_KEY, "own.*", "start + i AS nth"],
            "coalesce(get(answers, i - 1), follows_answer) AS follows_answer",
        )
    )


def _find_split_points(indexed_df: DataFrame, part_turns: int) -> DataFrame:
    """Return each block's split points (`cuts`) and the count in prior blocks (`earlier_cuts`)."""
    turn_sql = f"struct(block, struct({', '.join(_TURN_SORT_COLUMNS)}) AS cut)"
    after_answer_sql = (
        f"min({turn_sql}) FILTER (WHERE follows_answer AND NOT is_answer)"
    )
    fallback_sql = f"min({turn_sql}) FILTER (WHERE follows_answer = is_answer)"
    split_sql = f"coalesce({after_answer_sql}, if(count(*) = {part_turns}, {fallback_sql}, NULL))"
    splits_df = (
        indexed_df.filter(f"nth >= {part_turns}")
        .groupBy("conv_id", F.expr(f"nth DIV {part_turns}"))
        .agg(*aliased_exprs(chosen=split_sql))
        .groupBy("conv_id", "chosen.block")
        .agg(*aliased_exprs(cuts="collect_list(chosen.cut)"))
    )
    blocks_df = (
        indexed_df.select(*_BLOCK_KEY).distinct().join(splits_df, _BLOCK_KEY, "left")
    )
    blocks_df = blocks_df.withColumn("cuts", F.coalesce("cuts", F.array()))
    prior_split_count = F.coalesce(
        F.sum(F.size("cuts")).over(_preceding_blocks_window()), F.lit(0)
    )
    return blocks_df.withColumn("earlier_cuts", prior_split_count)


def _find_maximal_conversations(indexed_df: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for distinct conversations that are not a prefix of another.

    A prefix hash is the XOR of its turns' hashes, each mixed with the turn's position. It is computed
    as a running XOR within each block, seeded with the combined hash of the preceding blocks.
    """
    block_window = _preceding_blocks_window()
    turn_hashes_df = indexed_df.select(
        *_BLOCK_KEY, "nth", *(F.xxhash64("nth", h).alias(h) for h in _HASH_COLUMNS)
    )
    xor_aggs = [F.bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS]
    block_hashes_df = store(turn_hashes_df.groupBy(*_BLOCK_KEY).agg(*xor_aggs))

    def prefix_xor(hash_col: str, window) -> Column:
        return F.coalesce(F.bit_xor(hash_col).over(window), F.lit(0))

    seeds_df = block_hashes_df.select(
        *_BLOCK_KEY,
        *(prefix_xor(h, block_window).alias(f"{h}_in") for h in _HASH_COLUMNS),
    )
    turn_window = Window.partitionBy(*_BLOCK_KEY).orderBy("nth")
    turn_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    proper_prefixes_df = turn_hashes_df.join(seeds_df, _BLOCK_KEY).select(
        *(
            prefix_xor(h, turn_window).bitwiseXOR(F.col(f"{h}_in")).alias(h)
            for h in _HASH_COLUMNS
        )
    )
    return (
        block_hashes_df.groupBy("conv_id")
        .agg(*xor_aggs)
        .groupBy(*_HASH_COLUMNS)
        .agg(*aliased_exprs(conv_id="min(conv_id)", n_copies="count(*)"))
        .join(proper_prefixes_df.distinct(), _HASH_COLUMNS, "left_anti")
        .drop(*_HASH_COLUMNS)
    )


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(content: Column) -> Column:
        for marker in (template.opening, template.closing):
            if len(marker) > 1:
                content = F.replace(
                    content, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return content

    def build_segments(turn: Column) -> Column:
        role = escape_markers(turn["role"])
        return F.struct(
            F.concat(F.lit(template.opening), role, F.lit(template.after_role)).alias(
                "head"
            ),
            F.concat(escape_markers(turn["text"]), F.lit(template.closing)).alias(
                "body"
            ),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        updated_spans = F.array_append(acc["spans"], span)
        return F.struct(
            (end + len(template.after_turn)).alias("length"),
            F.when(turn["is_trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn["body"], F.lit(template.after_turn))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return parts_df.withColumn("turns", F.transform("turns", build_segments)).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
