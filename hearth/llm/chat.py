"""Conversations as training text with turn marks and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|start|>", "\n<|next|>\n", "\n<|end|>\n"
#: What all marks begin with; a text's own is written with one backslash more before it.
MARK = "<|"
#: Characters of role names that would end the role line or look like a mark.
ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """`text` without the start of a mark that no backslash precedes."""
    return F.regexp_replace(text, r"(\\*)<\|", r"\\$1<|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)<\|", r"$1<|")


def _role(role: Column, back: bool = False) -> Column:
    for plain, code in reversed(ROLE_CODES) if back else ROLE_CODES:
        role = F.replace(role, F.lit(code if back else plain), F.lit(plain if back else code))
    return role


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, parts) of every conversation in `turns` (conv_id, turn, role, text).

    Turns are sorted by number (nulls first, ties by role and text); neighbours of one role share a block:
    a role line, the texts with NEXT between them, and END.  `parts` is the same text in pieces, each with
    whether the model is trained on it: the assistant's texts are, marks and other texts are not.  Null
    roles and texts count as empty, repeated rows are turns each, and an empty table gives an empty result.
    A conversation becomes one string, so it has to fit into one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def block(turn: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        opening = F.when(before.eqNullSafe(turn["role"]), F.lit("")).otherwise(
            F.concat(F.lit(START), _role(turn["role"]), F.lit("\n"))
        )
        closing = F.when(after.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(F.lit(END))
        part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        no = F.lit(False)
        return F.array(part(opening, no), part(escape(turn["text"]), turn["role"] == TRAINED_ROLE), part(closing, no))

    parts = sorted_turns.select("conv_id", F.flatten(F.transform("turns", block)).alias("parts"))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from, in order."""
    blocks = F.filter(F.split(formatted, r"\n<\|end\|>\n"), lambda b: b != "")

    def texts(block: Column) -> Column:
        head = F.instr(block, "\n")
        role = _role(F.substring(block, F.lit(len(START) + 1), head - len(START) - 1), back=True)
        body = F.substring(block, head + 1, F.length(block))
        return F.transform(F.split(body, r"\n<\|next\|>\n"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives when read back: turns, trained text and lengths.

    turns_sha256 covers role, line feed, text and line feed of each turn; loss_sha256 the trained texts
    one after the other.
    """
    read = format_chats(turns).select("conv_id", "formatted", "parts", read_turns(F.col("formatted")).alias("back"))
    each = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["trained"]), lambda p: unescape(p["text"])), "")
    return read.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), loss.alias("loss"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
