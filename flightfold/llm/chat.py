"""Dialogues rendered once from every speaker's perspective, with training masks.

For each participant the dialogue is written with that speaker as the assistant and all
others as named users; the masked spans are what the assistant says. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speakers that instruct and take no part: they keep their role in every rendering.
NARRATORS = ("system",)


def _header(speaker: Column, perspective: Column) -> Column:
    return F.when(speaker.isin(*NARRATORS), F.concat(F.lit("<|im_start|>"), speaker, F.lit("\n"))) \
        .when(speaker == perspective, F.lit("<|im_start|>assistant\n")) \
        .otherwise(F.concat(F.lit("<|im_start|>user name="), speaker, F.lit("\n")))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, perspective, turns, text, trained) from ``turns`` (conv_id, turn, role, text).

    ``trained`` lists the spans of ``text`` (start, length, in characters) to learn from: all that the
    perspective's speaker says, with the mark that ends the turn. A dialogue is rendered whole, in the order
    of its turn numbers, whatever these are.

    A null role is the speaker ``unknown``, a null text is empty. Rows that repeat all four columns
    are one turn; different rows with one turn number follow each other by role and text.
    Rows without a conv_id or a turn number have no place in a dialogue: each distinct one is
    a dialogue of its own. A dialogue of narrators alone has no perspective and gives no row.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("unknown")).alias("speaker"), F.coalesce(F.col("text"), F.lit("")).alias("said"))
    alone = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("conv_id", "turn", "speaker", "said"))
    dialogues = rows.groupBy("conv_id", alone.alias("alone")).agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "said"))).alias("said"))
    speakers = F.array_distinct(F.filter(F.transform("said", lambda x: x["speaker"]), lambda speaker: ~speaker.isin(*NARRATORS)))
    rendered = dialogues.select("conv_id", F.size("said").alias("turns"), "said", F.explode(speakers).alias("perspective")).withColumn(
        "segments", F.transform("said", lambda x: F.struct(
            _header(x["speaker"], F.col("perspective")).alias("header"), F.concat(x["said"], F.lit("<|im_end|>\n")).alias("body"),
            (x["speaker"] == F.col("perspective")).alias("own"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(sofar, x):
        start = sofar["at"] + F.length(x["header"])
        span = F.array(F.struct(start.alias("start"), F.length(x["body"]).alias("length")))
        return F.struct((start + F.length(x["body"])).alias("at"), F.when(x["own"], F.concat(sofar["spans"], span)).otherwise(sofar["spans"]).alias("spans"))

    return rendered.select(
        "conv_id", "perspective", "turns",
        F.array_join(F.transform("segments", lambda x: F.concat(x["header"], x["body"])), "").alias("text"),
        F.aggregate("segments", nothing, add, lambda x: x["spans"]).alias("trained"))
