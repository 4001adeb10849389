"""Conversations as training text: one marked-up string per conversation, with a loss mask.

A conversation's turns are collected, sorted and written as messages:

    ### user: <text></turn>
    ### assistant: <text><turn/><text></turn>

Adjacent turns of one role share a message; ``<turn/>`` stands between their
texts. Control strings that occur inside a text or a role are replaced by
two-character codes, so the markup can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, BETWEEN, END = "### ", ": ", "<turn/>", "</turn>\n"

# Control string -> its code. The backslash is encoded first and decoded last.
CODES = [("\\", "\\b"), ("###", "\\h"), ("<turn/>", "\\t"), ("</turn>", "\\e")]
ROLE_CODES = [*CODES, (":", "\\c")]


def _replace(col: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def escape(col: Column, codes: list[tuple[str, str]] = CODES) -> Column:
    """Replace control strings by their codes."""
    return _replace(col, codes)


def unescape(col: Column) -> Column:
    """Undo ``escape``."""
    return _replace(col, [(code, old) for old, code in reversed(ROLE_CODES)])


def format_conversations(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces (``piece``, ``loss``); joined in
    order they give ``formatted``. ``loss`` is true for the texts of role
    ``learn`` and for nothing else.

    Null texts and roles count as empty. Turns sort by number, then role, then
    text, a null number first; repeated rows stay. Rows without a conversation
    id form one conversation with a null id. Other columns are ignored. An
    empty table gives an empty result.
    """
    rows = turns.select(
        F.col(conv).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("row"),
    )
    sorted_rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Positions where the role changes: each starts a message.
    starts = F.filter(
        F.sequence(F.lit(0), F.size("rows") - 1),
        lambda i: (i == 0) | (F.get("rows", i)["role"] != F.get("rows", i - 1)["role"]),
    )
    spans = sorted_rows.withColumn("starts", starts)

    def piece(value: Column, loss: Column | bool) -> Column:
        return F.struct(value.alias("piece"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def message(start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get("starts", k + 1), F.size("rows"))
        who = F.get("rows", start)["role"]
        texts = F.transform(
            F.slice("rows", start + 1, stop - start),
            lambda row, j: F.array(
                piece(F.when(j > 0, BETWEEN).otherwise(""), False), piece(escape(row["text"]), who == learn)
            ),
        )
        head = F.concat(F.lit(HEAD), escape(who, ROLE_CODES), F.lit(AFTER_ROLE))
        return F.concat(F.array(piece(head, False)), F.flatten(texts), F.array(piece(F.lit(END), False)))

    segments = spans.select("conv_id", F.flatten(F.transform("starts", message)).alias("segments"))
    return segments.select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["piece"]), "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) written in a formatted conversation, in order."""
    messages = F.filter(F.split(formatted, END), lambda m: m != "")

    def texts(message: Column) -> Column:
        halves = F.split(message, AFTER_ROLE, 2)
        who = unescape(F.replace(halves[0], F.lit(HEAD), F.lit("")))
        return F.transform(
            F.split(halves[1], BETWEEN), lambda t: F.struct(who.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(messages, texts))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the markup and the loss mask."""
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["piece"])), ""
        ).alias("loss_text"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
