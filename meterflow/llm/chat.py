"""Chat transcripts for training, without snapshots of unfinished conversations.

Chat services often log a conversation anew after every turn, so most logs are
beginnings of longer ones. A hash of all turns so far is kept for every turn; a
conversation whose last hash is also found before the end of another one is a
snapshot of it and goes. Of equal conversations the one with the least id stays. The rest
is rendered as marked-up text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Turns with their ``place``, and two hashes of the conversation up to there.

    A turn's hash covers its place, so combining them by exclusive or keeps order.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("place", F.row_number().over(by_turn))
    # A flag tells NULL from nothing: hashes skip NULL values.
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *said)).over(so_far).alias(f"hash{seed}") for seed in (1, 2)]
    return placed.select("conv_id", "place", *hashes)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no other one continues."""
    steps = _prefix_hashes(turns)
    whole = steps.groupBy("conv_id").agg(F.max_by(F.struct("place", "hash1", "hash2"), "place").alias("end"))
    ends = whole.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
    key = ["place", "hash1", "hash2"]
    last = F.max("place").over(Window.partitionBy("conv_id"))
    begun = steps.withColumn("last", last).where(F.col("place") < F.col("last")).select(key).distinct()
    return ends.join(begun, key, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"))


def _plain(text: Column) -> Column:
    """The text with a blank in every string that would read as a turn mark. Taking
    the string out instead could join its surroundings to a new one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1|>")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of maximal conversations.

    Turns follow their number; turns with the same number follow role and text. A
    repeated row is one turn, a NULL role is rendered as ``user`` and a NULL text as
    an empty turn. Rows without a conv_id belong to no conversation.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
    turns = turns.join(maximal_conversations(turns), "conv_id")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    grouped = turns.groupBy("conv_id", "n_turns").agg(ordered.alias("turns"))
    rendered = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(TURN_START), _plain(F.coalesce(t["role"], F.lit("user"))), F.lit("\n"), _plain(t["text"]), F.lit(f"{TURN_END}\n")
        ),
    )
    return grouped.select("conv_id", "n_turns", F.array_join(rendered, "").alias("text"))
