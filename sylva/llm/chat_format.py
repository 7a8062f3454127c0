"""Conversations as training texts with a loss mask, by Spark expressions alone.

Turns are collected per conversation, sorted, and cut into runs of the same role. A run is one block:

    <|im_start|>role
    text<|next|>text<|im_end|>

so that merged turns can still be told apart. Inside roles and texts a backslash is put into whatever could
begin a mark (``<|`` becomes ``<\\|``, which becomes ``<\\\\|``), and taken out again when a text is read back.

A formatted conversation is a list of segments, each trained on or not; joined they are the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|next|>", "<|im_end|>\n"
#: Stands for a line break inside a role, as the first line break of a block ends its role.
LINE = "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(turns: Column) -> Column:
    """The sorted turns cut wherever the role changes."""
    changes = lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"])
    cut = lambda begins: F.transform(begins, lambda b, k: F.slice(turns, b + 1, F.coalesce(F.get(begins, k + 1), F.size(turns)) - b))
    return _with(F.filter(F.sequence(F.lit(0), F.size(turns) - 1), changes), cut)


def _block(run: Column, trained: Sequence[str]) -> Column:
    """The segments of one run."""
    opening = F.concat(F.lit(START), F.replace(escape(run[0]["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))

    def turn(x: Column, k: Column) -> Column:
        before = F.struct(F.when(k == 0, opening).otherwise(F.lit(NEXT)).alias("text"), F.lit(False).alias("trained"))
        return F.array(before, F.struct(escape(x["text"]).alias("text"), x["role"].isin(*trained).alias("trained")))

    closing = F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained"))
    return F.concat(F.flatten(F.transform(run, turn)), F.array(closing))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """Per conversation its ``segments`` (text, trained) and the ``formatted`` text that they make up.

    Every row is a turn, repeated rows too. Turns of the same number are ordered by role and text, those without a
    number come first. A null role or text is empty, and rows without a conversation are one conversation of their own.
    Only the texts of ``trained`` roles are trained on, not the marks around them. A conversation is one row of
    the result, so it must fit into one.
    """
    said = F.struct(F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    whole = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    segments = _with(F.col("turns"), lambda t: F.flatten(F.transform(_runs(t), lambda run: _block(run, trained))))
    return whole.select(conversation, segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|next\|>")
        spoken_by = unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit(LINE), F.lit("\n")))
        return _with(spoken_by, lambda who: F.transform(texts, lambda x: F.struct(who.alias("role"), unescape(x).alias("text"))))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column | str) -> Column:
    """All that is trained on, as it was said."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
