"""Training texts from dialogues, once from the view of every participant.

In each view one participant is the assistant and all others are users, marked
by their names. The loss mask covers what the assistant says, with the mark
that ends its turn. Only the marks set here begin and end turns: where a text
or a name holds one, ``<|`` becomes ``<\\|``, and a name stays on one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>"
#: Turn numbers that one text spans. A longer dialogue continues in further parts.
PART_TURNS = 128


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _rendered(turn: Column, speaker: Column, narrator: str) -> Column:
    """One turn as the mark with its role and name, and the text with the end mark."""
    text = _escaped(F.coalesce(turn["text"], F.lit("")))
    name = F.regexp_replace(_escaped(F.coalesce(turn["speaker"], F.lit("unknown"))), r"[\r\n]+", " ")
    role = (
        F.when(turn["speaker"] == speaker, F.lit("assistant"))
        .when(turn["speaker"] == narrator, F.lit("system"))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        F.concat(text, F.lit(TURN_END + "\n")).alias("body"),
        F.coalesce(turn["speaker"] == speaker, F.lit(False)).alias("learned"),
    )


def participant_views(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrator: str = "system",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One text for each dialogue, participant and part.

    Returns ``dialogue_id``, ``assistant`` (the participant who speaks as
    assistant), ``part``, ``n_turns``, ``text`` and ``mask``: the stretches of
    characters to learn, as ``first`` and ``after``. Turns stand in order of
    their number; equal numbers in order of speaker and text. Repeated rows
    are repeated turns. The ``narrator`` sets the scene and is no participant,
    nor are turns without a speaker, which appear as ``unknown``. Null texts
    are empty turns, a null turn number comes first, and rows without dialogue
    are left out. A dialogue of more than ``part_turns`` turn numbers goes on in
    further parts, and each begins with the narrator's first turn. A part without a word of its participant has an empty mask.
    """
    rows = turns.select(
        F.col(dialogue).alias("dialogue_id"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.col(text).alias("text")
    ).where("dialogue_id IS NOT NULL")
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part")
    said = F.struct("turn", "speaker", "text")
    parts = rows.groupBy("dialogue_id", part).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    # The scene is set by the narrator's first turn, which is one row for each dialogue.
    scenes = rows.where(F.col("speaker") == narrator).groupBy("dialogue_id").agg(F.min(said).alias("scene"))
    scenes = scenes.withColumn("set_in", F.coalesce(F.floor(F.col("scene.turn") / part_turns), F.lit(0)))
    parts = parts.join(scenes, "dialogue_id", "left")
    later = F.col("part") > F.col("set_in")
    parts = parts.withColumn("turns", F.when(later, F.concat(F.array("scene"), "turns")).otherwise(F.col("turns"))).drop("scene", "set_in")
    speakers = rows.where(F.col("speaker") != narrator).select("dialogue_id", F.col("speaker").alias("assistant")).distinct()
    views = parts.join(speakers, "dialogue_id").withColumn("said", F.transform("turns", lambda t: _rendered(t, F.col("assistant"), narrator)))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, after: int>>").alias("mask"))

    def extend(seen: Column, said: Column) -> Column:
        first = seen["at"] + F.char_length(said["head"])
        after = first + F.char_length(said["body"])
        own = F.array(F.struct(first.alias("first"), after.alias("after")))
        return F.struct(after.alias("at"), F.when(said["learned"], F.concat(seen["mask"], own)).otherwise(seen["mask"]).alias("mask"))

    return views.select(
        "dialogue_id",
        "assistant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("said", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
        F.aggregate("said", nothing, extend)["mask"].alias("mask"),
    )
