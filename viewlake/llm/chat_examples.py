"""Turn conversations into training examples with one trainable reply each.

Every assistant turn is the target of its own example; all turns before it are
its context, and only the reply counts for the loss.  The examples of a
conversation are prefixes of one text, so that text is put together once, from
a piece per turn, and each example is cut from it.  Together they grow with the
square of the number of turns; they are written out one at a time, so memory
follows the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that chat templates use for control.  In a text their first
#: character is written as a character reference, as is every ``&``.
CONTROL = ("</s>", "<s>", "<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
REFERENCES = {"<": "&lt;", "|": "&vert;", "[": "&lsqb;", "&": "&amp;"}
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Write a text so that it holds none of the control strings."""
    out = F.replace(text, F.lit("&"), F.lit(REFERENCES["&"]))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(REFERENCES[mark[0]] + mark[1:]))
    return out


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for character, reference in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def role_in(piece: Column) -> Column:
    """The role that a piece of formatted text names."""
    return unescape(F.regexp_extract(piece, r"(?s)^<\|(.*?)\|>\n", 1))


def chat_pieces(turns: DataFrame) -> DataFrame:
    """The formatted text of every conversation, one piece per turn.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, position`` (from
    0), ``piece, start, reply_start, reply_end`` and ``trainable``.  Offsets
    count characters of the whole conversation; ``reply_start`` to
    ``reply_end`` holds the turn's own escaped text.  Null texts and roles
    count as empty.  Turns with equal numbers are ordered by role and text, and
    repeated rows stay repeated.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"))
    body = escape(F.col("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = rows.select(
        "conv_id",
        (F.row_number().over(in_order) - 1).alias("position"),
        F.concat(head, body, F.lit(END)).alias("piece"),
        F.length(head).alias("head"),
        F.length(body).alias("body"),
        (F.col("role") == "assistant").alias("trainable"),
    )
    start = F.sum(F.length("piece")).over(Window.partitionBy("conv_id").orderBy("position")) - F.length("piece")
    return pieces.withColumn("start", start).select(
        "conv_id",
        "position",
        "piece",
        "start",
        (F.col("start") + F.col("head")).alias("reply_start"),
        (F.col("start") + F.col("head") + F.col("body")).alias("reply_end"),
        "trainable",
    )


def conversation_texts(pieces: DataFrame) -> DataFrame:
    """``conv_id, turns, formatted``: each conversation's pieces in order, and
    the text that they make."""
    columns = [c for c in pieces.columns if c not in ("conv_id", "position")]
    turns = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", *columns))).alias("turns"))
    return turns.withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["piece"]), ""))


def with_examples(texts: DataFrame) -> DataFrame:
    """Expand ``conversation_texts`` to one row per example.

    ``example`` takes the place of ``turns`` and ``formatted``; it holds
    ``target, text, loss_start, loss_end``.  The text is the conversation up to
    the end of the target turn, and the loss is on the reply alone.  A
    conversation without replies keeps one row, whose ``example`` is null.
    """
    others = [c for c in texts.columns if c not in ("turns", "formatted")]
    replies = texts.select(*others, "formatted", F.explode_outer(F.filter("turns", lambda t: t["trainable"])).alias("reply"))
    end = (F.col("reply.start") + F.length("reply.piece")).cast("int")
    example = F.struct(
        F.col("reply.position").alias("target"),
        F.substring("formatted", F.lit(1), end).alias("text"),
        F.col("reply.reply_start").alias("loss_start"),
        F.col("reply.reply_end").alias("loss_end"),
    )
    return replies.select(*others, F.when(F.col("reply").isNotNull(), example).alias("example"))


def example_texts(pieces: DataFrame) -> DataFrame:
    """``conv_id, target, text, loss_start, loss_end`` of every example."""
    return with_examples(conversation_texts(pieces)).where("example is not null").select("conv_id", "example.*")
