"""Chat conversations as training text, and back.

The turns of a conversation are collected, sorted, and written one after the other:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant<|im_sep|>answer<|im_end|>

Adjacent turns of one role become one message whose texts stay apart by ``<|im_sep|>``.  A text or
role cannot forge these marks: ``<|`` inside it is written ``<\\|`` (with one more backslash than it
had), which ``read_turns`` takes back, so every turn is read as it was given.  The result is a list of
segments with a flag, the loss mask: only texts of the assistant are to be learned.

Defined results: null texts and roles count as empty ones.  Turns with one number follow each other by
role, then text; a turn without a number comes first; rows that repeat are turns of their own.  Rows
without a conversation id form one conversation.  A conversation is one training example and must fit
into one row (2 GB of text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def parts(text: Column, mark: str) -> Column:
    """The pieces between the marks; the regular expression quotes the mark."""
    return F.split(text, rf"\Q{mark}\E", -1)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation: its id and ``segments``, a list of (``text``, ``learned``).

    The segments' texts, one after the other, are the training text.
    """
    def blank(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))

    given = F.struct(F.col(f"`{turn}`").alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    said = turns.groupBy(F.col(f"`{conversation}`").alias(conversation)).agg(F.sort_array(F.collect_list(given)).alias("said"))

    def role_at(i: Column) -> Column:
        return F.get("said", i - 1)["role"]

    def message(first: Column, i: Column) -> Column:
        """Adjacent turns of one role, from the ``first`` up to the next message's."""
        length = F.coalesce(F.get("firsts", i + 1), F.size("said") + 1) - first
        return F.struct(role_at(first).alias("role"), F.slice("said", first, length)["text"].alias("texts"))

    def segment(content: Column, learned: Column = F.lit(False)) -> Column:
        return F.struct(content.alias("text"), learned.alias("learned"))

    def written(message: Column) -> Column:
        learned = message["role"] == LEARNED_ROLE
        texts = F.transform(message["texts"], lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR))).otherwise(F.lit(SEPARATOR))),
            segment(escape(t), learned)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END))))

    firsts = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: (i == 1) | (role_at(i) != role_at(i - 1)))
    messages = said.withColumn("firsts", firsts).withColumn("messages", F.transform("firsts", message))
    return messages.select(conversation, F.flatten(F.transform("messages", written)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was given."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(training: Column) -> Column:
    """The turns (``role``, ``text``) that a training text holds."""
    messages = F.transform(parts(training, END), lambda m: parts(m, SEPARATOR))
    turns = F.transform(F.filter(messages, lambda m: F.size(m) > 1), lambda m: F.transform(
        F.slice(m, 2, F.size(m) - 1), lambda t: F.struct(unescape(F.substr(m[0], F.lit(len(START) + 1))).alias("role"), unescape(t).alias("text"))))
    return F.flatten(turns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: its number of turns and digests of all turns and of the learned text."""
    formatted = format_conversations(turns).select(
        "conv_id", training_text(F.col("segments")).alias("training"), learned_text(F.col("segments")).alias("learned"))
    back = formatted.select("conv_id", "training", "learned", read_turns(F.col("training")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("training").cast("long").alias("formatted_chars"))
