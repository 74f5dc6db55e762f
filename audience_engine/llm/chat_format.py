"""Formatting conversations of typed content parts as training text.

A turn is a list of parts.  Each kind of part has a visitor that turns it into the text
put in the conversation: escaped text, or a placeholder for an image, audio clip or
document, which is also listed as an attachment with the tokens it expands to.

Template: ``<|turn|>role`` newline, the parts, ``<|end|>`` newline.  Texts never hold a
``<`` after escaping, so no text can imitate a marker, and unescaping restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
PART_TYPE = "array<struct<kind:string,text:string,uri:string,units:double>>"
#: In the order in which they are applied; undone in reverse.
ESCAPES = (("\\", "\\0"), ("<", "\\1"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "\\2"))
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, coded in escapes:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, coded in reversed(escapes):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _visit(part: Column) -> Column:
    """The text that stands for a part; an unknown kind is treated as text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in TOKENS_PER_UNIT:
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def _attachments(parts: Column) -> Column:
    tokens = lambda part: sum((F.when(part["kind"] == kind, F.lit(n)).otherwise(0) for kind, n in TOKENS_PER_UNIT.items()), F.lit(0))
    return F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), lambda p: F.struct(
        p["kind"].alias("kind"), p["uri"].alias("uri"),
        F.ceil(tokens(p) * F.coalesce(p["units"], F.lit(1.0))).alias("tokens")))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("units")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation, its turns ordered by turn number, role and content.

    A null role, text or list of parts counts as empty, repeated rows are kept as turns
    of their own, and null turn numbers come first.  Other columns are ignored.  A
    conversation is one row of the result, so it must fit in one.

    Returns ``(conv_id, segments, attachments)``: the formatted text as consecutive
    segments ``(text, trained)``, where ``trained`` is the loss mask and covers exactly
    what ``trained_role`` says, and all attachments in placeholder order.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PART_TYPE))
    rendered = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.array_join(F.transform(parts, _visit), "").alias("body"),
                 _attachments(parts).alias("attachments")).alias("said"))
    whole = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return whole.select(
        "conv_id",
        F.flatten(F.transform("said", lambda t: F.array(
            segment(F.concat(F.lit(TURN), escape(t["role"], ROLE_ESCAPES), F.lit("\n")), F.lit(False)),
            segment(t["body"], t["role"] == trained_role),
            segment(F.lit(END), F.lit(False))))).alias("segments"),
        F.flatten(F.transform("said", lambda t: t["attachments"])).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.substring_index(F.substr(b, F.lit(len(TURN) + 1)), "\n", 1), ROLE_ESCAPES).alias("role"),
        unescape(F.substr(b, F.locate("\n", b) + 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what can be read back from the result.

    Takes ``(conv_id, turn, role, text)``.  Returns the number of turns, a digest of all
    roles and texts, the length and digest of the text under the loss mask, and the
    length of the formatted text.
    """
    chats = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    read = chats.select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted")).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: s["text"]), "")).alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
