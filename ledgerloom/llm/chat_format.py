"""Chat formatting with typed content parts.

A turn is a list of parts: text, image, audio or document. Each part is visited by its type: text is
escaped and kept, an attachment becomes a placeholder in its place, and its reference and the number of
tokens that it expands to are recorded in order. Turns are joined into one string per conversation:

    <|role|>user<|text|>Hello <|image:0|><|end|>

``<|`` never occurs in an escaped text: a backslash is put between the two characters, and one more if
there are some already, which ``unescape`` takes back. So control strings inside a text stay
ordinary text, and the conversation can be read back exactly.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

#: Tokens that one attachment of each type expands to where the part doesn't say so itself.
EXPANSION = {"image": 576, "audio": 750, "document": 1024}

PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: str) -> Column:
    """A plain text as a list of one part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), none.cast("string").alias("ref"),
                            none.cast("int").alias("tokens")))


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*EXPANSION), F.lit(False))


def flattened(parts: Column) -> Column:
    """The parts of a turn as one text, visited in order: attachments as numbered placeholders, texts escaped.

    Neighbouring texts are joined before they are escaped, as a control string may begin in one and end in
    the next."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.lit(0).alias("attachments"))

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), state["attachments"].cast("string"), F.lit("|>"))
        closed = F.struct(F.concat(state["done"], escape(state["open"]), placeholder).alias("done"), F.lit("").alias("open"),
                          (state["attachments"] + 1).alias("attachments"))
        longer = F.struct(state["done"].alias("done"), F.concat(state["open"], F.coalesce(part["text"], F.lit(""))).alias("open"),
                          state["attachments"].alias("attachments"))
        return F.when(is_attachment(part), closed).otherwise(longer)

    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escape(state["open"])))


def format_turns(messages: DataFrame) -> DataFrame:
    """Adds to each message: body (its parts, visited in order) and attachments (array of type,
    ref, tokens, in the placeholders' order).

    ``messages`` has conv_id, turn, role and parts. A null role or text counts as empty. A part of an
    unknown type is taken as text.
    """
    expansion = F.create_map(*[F.lit(x) for pair in EXPANSION.items() for x in pair])
    parts = F.coalesce("parts", F.array().cast(PARTS))
    attachments = F.transform(F.filter(parts, is_attachment), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"), F.coalesce(part["tokens"], expansion[part["type"]]).alias("tokens")))
    return messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flattened(parts).alias("body"), attachments.alias("attachments"))


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_mask, attachments, attachment_tokens.

    Turns are in the order of ``turn`` (null first), then role and text. ``loss_mask`` lists the
    spans (start from 0, length, in code points of ``formatted``) that a model should learn: the texts
    of ``learned_role``, nothing between them. Repeated rows are repeated turns. A null
    conv_id is a conversation like any other.
    """
    turns = format_turns(messages)
    head = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", "body", head.alias("head"), "attachments").alias("t"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    lengths = F.transform("turns", lambda t: F.struct(
        F.char_length(t["head"]).alias("head"), F.char_length(t["body"]).alias("body"), (t["role"] == learned_role).alias("learned")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def advance(state: Column, t: Column) -> Column:
        start = state["at"] + t["head"]
        span = F.array(F.struct(start.alias("start"), t["body"].alias("length")))
        return F.struct((start + t["body"] + len(END)).alias("at"), F.when(
            t["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return ordered.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate(lengths, begin, advance, lambda state: state["spans"]).alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.regexp_extract(piece, r"(?s)^<\|role\|>(.*?)<\|text\|>(.*)$", 1)).alias("role"),
        unescape(F.regexp_extract(piece, r"(?s)^<\|role\|>(.*?)<\|text\|>(.*)$", 2)).alias("text")))


def read_learned(formatted: str, loss_mask: str) -> Column:
    """The text under the loss mask, span after span."""
    return F.array_join(F.transform(loss_mask, lambda span: unescape(F.substring(
        formatted, span["start"] + 1, span["length"]))), "")
