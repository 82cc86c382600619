"""Preference pairs for training: one prompt, two completions, and what to learn of each.

A pair has a chosen and a rejected conversation. The longest run of turns that
both start with is rendered once as the prompt. What follows is rendered as the
two completions. Their masks hold the character spans to learn: the assistant's
texts with the mark that ends them.

Turns are ordered by ``turn``, and equal rows of a side count once. A null role
or text renders as empty. Equal conversations share everything and have empty
completions. A pair with one side only has no common turns and keeps that side.
Turns without a pair are left out, as are all other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_SPANS = "CAST(array() AS array<struct<start: int, last: int>>)"


def _completion(side: str) -> str:
    """SQL that renders the turns after the prompt and collects the spans to learn."""
    head = f"concat('{TURN_START}', turn.role, '\\n')"
    tail = f"'{TURN_END}'"
    start = f"length(made.text) + length({head})"
    return f"""aggregate(
        slice({side}, n_common + 1, greatest(size({side}) - n_common, 0)),
        struct('' AS text, {_SPANS} AS mask),
        (made, turn) -> struct(
            concat(made.text, {head}, turn.text, {tail}, '\\n') AS text,
            IF(turn.role = '{LEARNED_ROLE}',
               concat(made.mask, array(struct({start} AS start, {start} + length(turn.text) + length({tail}) AS last))),
               made.mask) AS mask))"""


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: prompt, both completions and their masks.

    Both inputs hold turns: pair_id, turn, role, text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [
        df.where("pair_id IS NOT NULL").select("pair_id", turn.alias("turn"), F.lit(side).alias("side"))
        for df, side in ((chosen, "chosen"), (rejected, "rejected"))
    ]
    turns = sides[0].unionAll(sides[1]).groupBy("pair_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn")))).alias(side) for side in ("chosen", "rejected")]
    )
    # Shorter conversations are padded with nulls, which end the common part.
    alike = "zip_with(chosen, rejected, (a, b) -> coalesce(a.role = b.role AND a.text = b.text, false))"
    common = turns.withColumn("alike", F.expr(alike)).withColumn(
        "n_common", F.expr("CAST(IF(array_contains(alike, false), array_position(alike, false) - 1, size(alike)) AS int)")
    )
    prompt = f"array_join(transform(slice(chosen, 1, n_common), t -> concat('{TURN_START}', t.role, '\\n', t.text, '{TURN_END}', '\\n')), '')"
    made = common.select(
        "pair_id",
        "n_common",
        F.expr(prompt).alias("prompt"),
        F.expr(_completion("chosen")).alias("chosen"),
        F.expr(_completion("rejected")).alias("rejected"),
    )
    return made.select(
        "pair_id",
        F.col("n_common").alias("n_prompt_turns"),
        "prompt",
        F.col("chosen.text").alias("chosen"),
        F.col("chosen.mask").alias("chosen_mask"),
        F.col("rejected.text").alias("rejected"),
        F.col("rejected.mask").alias("rejected_mask"),
    )
