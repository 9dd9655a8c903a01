"""Chat formatting of logged conversations.

Logs often hold a conversation many times, each time a few turns longer. The
running hash over a conversation's turns names each of its beginnings; one whose
full hash names a beginning of a longer conversation is such a snapshot and is
left out, so that each exchange is rendered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns`` and ``text``.

    Each turn is rendered as START, its role, a line feed, its text, END and a
    line feed. Where a text or role contains one of the two markers, a space after
    its first character keeps it from being read as one. Of equal conversations the one with the smallest id stays.
    Turns follow ``turn``, then role and text; repeated rows count once; a NULL
    role or text reads as empty, a NULL turn comes first, and rows without a
    conversation are left out. Other columns play no part.
    """
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), role_.alias("role"), text_.alias("text"))
    rows = rows.where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id")))
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = rows.select(
        "conv_id",
        "place",
        "n_turns",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(until).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), "place", "role", "text")).over(until).alias("b"),
    )
    beginnings = begun.where("place < n_turns").select("place", "a", "b").distinct()
    whole = begun.where("place = n_turns").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    longest = whole.join(beginnings, ["place", "a", "b"], "left_anti").select("conv_id")

    def plain(c: str):
        # no marker can arise anew, as neither has a space
        return F.replace(F.replace(F.col(c), F.lit(START), F.lit("< " + START[1:])), F.lit(END), F.lit("< " + END[1:]))

    rendered = F.concat(F.lit(START), plain("role"), F.lit("\n"), plain("text"), F.lit(END + "\n"))
    chats = rows.join(longest, "conv_id").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", rendered.alias("turn")))).alias("turns"))
    return chats.select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.turn", "").alias("text"))
