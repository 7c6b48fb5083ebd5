"""Chat formatting: every assistant turn becomes one training example.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings
inside roles and texts get one backslash after their first character, and those
that already have backslashes there get one more, so that the marks can be read
back and texts come out unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What tokenizers may take as control strings: <| as above, <s>, </s>, [INST], [/INST].
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with its control strings disarmed."""
    return F.regexp_replace(text, rf"{_OPEN}(\\*){_REST}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"{_OPEN}(\\*)\\{_REST}", "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn, with all turns before it as context.

    Reads ``conv_id, turn, role, text``.  Turns stand in the order of ``turn``,
    then role and text where it repeats; nulls first.  Null roles and texts are
    empty.  Returns ``conv_id, example`` (from 0), ``formatted``,
    ``loss_start`` (code points before the reply) and ``loss_length``: only the
    reply is trained on.  Turns after the last reply, or of a conversation
    without one, form a last example with nothing to train on.  Other columns
    are ignored, repeated rows are turns of their own, null ``conv_id`` is one
    conversation, and an empty input gives an empty result.
    """
    said = lambda c: F.coalesce(F.col(c), F.lit(""))
    conversations = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn"), F.lit(-(2**63))).alias("turn"), said("role").alias("role"), said("text").alias("text")))).alias("turns")
    )
    marked = conversations.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("turns", i)["reply"] | (i == last))
    example = marked.select("conv_id", "turns", F.posexplode(ends).alias("example", "end")).select(
        "conv_id",
        "example",
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("context"),
        F.get("turns", F.col("end")).alias("target"),
    )
    return example.select(
        "conv_id",
        "example",
        F.concat("context", "target.head", "target.body", F.lit(END)).alias("formatted"),
        (F.length("context") + F.length("target.head")).alias("loss_start"),
        F.when(F.col("target.reply"), F.length("target.body")).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    marked = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    parts = lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
    return F.transform(marked, lambda t: F.struct(unescape(parts(t)[0]).alias("role"), unescape(parts(t)[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold of each conversation, read back from their text.

    ``conv_id, n_turns, turns_sha256`` (role, newline, text, newline for each
    turn), ``loss_chars, loss_sha256`` (all text that is trained on, in order)
    and ``formatted_chars`` (all examples together).
    """
    trained = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    told = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "example", trained.alias("trained"), F.length("formatted").alias("chars"), read_turns(F.col("formatted")).alias("turns"))
    one = read.select(
        "conv_id", "example", "trained", "chars", F.size("turns").cast("long").alias("n_turns"), F.sha2(told(F.col("turns")), 256).alias("turns_sha256")
    )
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda t: t["trained"]), "")
    return (
        one.groupBy("conv_id")
        .agg(F.max(F.struct("example", "n_turns", "turns_sha256")).alias("last"), whole.alias("trained"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            "last.n_turns",
            "last.turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
