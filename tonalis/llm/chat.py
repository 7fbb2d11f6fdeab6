"""Chat formatting for messages made of typed content parts.

A message holds text, image, audio and document parts in order. Text parts are written as escaped
text; every other part becomes a placeholder, and its reference and the number of tokens that it
expands to are recorded in the order of the placeholders. All work is done by SQL functions.

The template is ``<|turn|>role<|text|>content<|end|>`` for each message. Inside roles and texts a
backslash is doubled and ``<`` is written ``<\\``, so ``<|`` appears only where the template puts it,
also where one text part follows another, and reading back gives the same characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one attachment of each kind expands to, for each of its units (tiles, seconds, pages).
EXPANSION = {"image": 256, "audio": 50, "document": 512}
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    opened = F.replace(text, F.lit("<\\"), F.lit("<"))
    return F.replace(opened, F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A content part that holds text alone."""
    return F.struct(F.lit("text").alias("kind"), text.alias("text"),
                    F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units"))


def _placeholder(part: Column) -> Column:
    written = F.lit("<|attachment|>")
    for kind in EXPANSION:
        written = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(written)
    return written


def _expanded(part: Column) -> Column:
    tokens = F.lit(1)
    for kind, each in EXPANSION.items():
        tokens = F.when(part["kind"] == kind, F.greatest(F.coalesce(part["units"], F.lit(1)),
                                                         F.lit(1)) * each).otherwise(tokens)
    return tokens.cast("long")


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: its formatted text, loss mask and attachments.

    ``parts`` is an array of structs (kind, text, ref, units). Messages are put in the order of
    their turn; equal turns, which repeated rows have, by role and content, and all are kept. A
    null role, text or array counts as empty, a null kind as text. An unknown kind gets the
    placeholder ``<|attachment|>`` of one token.

    Returns the conversation, ``formatted``, ``loss`` (start from 0 and length in characters of
    each assistant content), ``attachments`` (kind, ref, tokens) and ``expanded_tokens``. A
    conversation is one value, so one row must hold all of its text.
    """
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    content = F.array_join(F.transform(F.coalesce(parts, F.array()), lambda p: F.when(
        is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(_placeholder(p))), "")
    rendered = messages.select(
        F.col(conversation), F.col(turn).alias("_turn"),
        F.concat(F.lit(TURN), escape(F.coalesce(role, F.lit(""))), F.lit(TEXT)).alias("_head"),
        content.alias("_content"), F.coalesce(F.col(role) == TRAINED_ROLE, F.lit(False)).alias("_loss"),
        F.transform(F.filter(F.coalesce(parts, F.array()), lambda p: ~is_text(p)),
                    lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                       _expanded(p).alias("tokens"))).alias("_attached"))
    order = Window.partitionBy(conversation).orderBy("_turn", "_head", "_content")
    length = F.length("_head") + F.length("_content") + len(END)
    placed = (rendered.withColumn("_place", F.row_number().over(order))
              .withColumn("_start", F.coalesce(F.sum(length).over(
                  order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                  + F.length("_head")))
    message = F.struct("_place", "_head", "_content", "_loss", "_start", "_attached")
    gathered = placed.groupBy(conversation).agg(F.sort_array(F.collect_list(message)).alias("m"))
    attachments = F.flatten(F.transform("m", lambda x: x["_attached"]))
    return gathered.select(
        conversation,
        F.array_join(F.transform("m", lambda x: F.concat(x["_head"], x["_content"], F.lit(END))),
                     "").alias("formatted"),
        F.transform(F.filter("m", lambda x: x["_loss"]), lambda x: F.struct(
            x["_start"].alias("start"), F.length(x["_content"]).alias("length"))).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda a, x: a + x["tokens"])
        .alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text)."""
    turns = F.split(F.substring(formatted, len(TURN) + 1, 2 ** 31 - 1), r"<\|turn\|>")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its pieces."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and digest what is read back."""
    parts = messages.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))
    read = format_conversations(parts).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"), "expanded_tokens")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars", "expanded_tokens")
