"""Preference pairs for training: one shared prompt and two masked completions.

A chosen and a rejected conversation usually start alike. Their longest common prefix of
turns is rendered once as the prompt; what follows on each side is a completion. A
completion is a list of parts, each marked as trained on or not: only what the assistant
says is, while turn markers and other roles' turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "\n<|end|>\n"
TRAINED_ROLE = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order.

    A conversation becomes one training example, so it has to fit into a row in any case.
    Copies of a turn are dropped before the shuffle.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t")).distinct()
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias(name)))


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _part(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _completion(turns: Column) -> Column:
    """Turn markers, masked, around each turn's text."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        _part(_opening(t), F.lit(False)), _part(t["text"], t["role"] == TRAINED_ROLE),
        _part(F.lit(TURN_END), F.lit(False)))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations with the same ``conv_id``.

    Both tables have a row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Returns ``conv_id``,
    ``n_shared`` (turns in the prompt), ``prompt``, and ``chosen`` and ``rejected``, each a list of
    parts (``text``, ``trained``). Turns are ordered by number, nulls first, then by role and text;
    exact copies of a turn count once. A null role or text is taken as empty. Conversations without
    a partner or an id are left out, equal ones have two empty completions, and other columns are
    ignored.
    """
    pairs = _conversations(chosen, "_chosen").join(_conversations(rejected, "_rejected"), "conv_id")
    same = F.zip_with("_chosen", "_rejected", lambda x, y: F.coalesce(
        (x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    different = F.array_position(same, False)
    pairs = pairs.withColumn("n_shared", F.when(different == 0, F.size("_chosen")).otherwise(different - 1).cast("int"))
    rest = lambda c: F.slice(c, F.col("n_shared") + 1, F.size(c))
    prompt = F.transform(F.slice("_chosen", 1, F.col("n_shared")),
                         lambda t: F.concat(_opening(t), t["text"], F.lit(TURN_END)))
    return pairs.select("conv_id", "n_shared", F.array_join(prompt, "").alias("prompt"),
                        _completion(rest("_chosen")).alias("chosen"), _completion(rest("_rejected")).alias("rejected"))
