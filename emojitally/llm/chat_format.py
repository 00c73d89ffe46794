"""Training examples from conversations: one for each reply of the assistant.

An example holds all turns up to its reply, and only the reply is to be learned.
A turn is written as ``<turn>role<says>text</turn>`` and a line break. Where a
role or text itself holds one of these three marks, a backslash goes behind its
``<``, and one more where backslashes already stand there. So marks stay
unambiguous and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, SAYS, END = "<turn>", "<says>", "</turn>\n"
_MARK = r"(/?turn>|says>)"


def escape(text: Column) -> Column:
    """The text with its own marks made harmless."""
    return F.regexp_replace(text, rf"<(\\*){_MARK}", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, rf"<\\(\\*){_MARK}", "<$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, text, loss_from, loss_chars, is_whole``: an example for each assistant turn.

    ``text`` holds the first ``turns`` turns; of it, ``loss_chars`` characters behind
    the first ``loss_from`` are the reply to learn. What follows the last reply, or
    a conversation without any, makes one more row that has nothing to learn
    (null). ``is_whole`` marks the row with all turns of its conversation.

    Turns are in order of ``turn``, null first, then by role and text, so repeated
    rows stay repeated. A null role or text is empty; rows without ``conv_id`` are
    one conversation. Other columns are ignored. The result grows with the
    square of a conversation's length, as every example repeats its context.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(SAYS)).alias("head"),
                       escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.col("role") == "assistant"
    rows = rows.select("conv_id", "role", F.length("body").alias("size"), F.row_number().over(order).alias("turns"),
                       F.collect_list(F.concat("head", "body", F.lit(END))).over(upto).alias("parts"),
                       F.lead(F.lit(False), 1, True).over(order).alias("is_whole"))
    text = F.array_join("parts", "")
    begin = F.length("text") - F.col("size") - len(END)
    return (rows.filter(is_reply | F.col("is_whole"))
            .select("conv_id", "turns", text.alias("text"), F.when(is_reply, F.col("size")).alias("loss_chars"), "size",
                    "is_whole")
            .select("conv_id", "turns", "text", F.when(F.col("loss_chars").isNotNull(), begin).alias("loss_from"),
                    "loss_chars", "is_whole"))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    def read(part: Column) -> Column:
        role = F.substring_index(part, SAYS, 1)
        begin = F.length(role) + len(SAYS)
        body = F.substring(part, begin + 1, F.length(part) - begin - len(END))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, BEGIN)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), read)


def reply_of(text: Column, loss_from: Column, loss_chars: Column) -> Column:
    """The reply that an example teaches; null where it teaches none."""
    return unescape(F.substring(text, loss_from + 1, loss_chars))


def digest_of_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: sizes and SHA-256 digests of turns and replies.

    ``turns_sha256`` covers role and text of each turn, each followed by a line
    break; ``loss_sha256`` all replies without anything between them.
    """
    turn_lines = F.transform(turns_of(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id", "turns", F.length("text").cast("long").alias("chars"),
        reply_of(F.col("text"), F.col("loss_from"), F.col("loss_chars")).alias("reply"),
        F.when(F.col("is_whole"), F.sha2(F.array_join(turn_lines, ""), 256)).alias("digest"),
        F.when(F.col("is_whole"), F.size(turn_lines)).cast("long").alias("n_turns"))
    replies = F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("turns", "reply"))))
    return (read.groupBy("conv_id")
            .agg(F.max("n_turns").alias("n_turns"), F.max("digest").alias("turns_sha256"),
                 F.array_join(F.transform(replies, lambda r: r["reply"]), "").alias("replies"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
                    F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars"))
