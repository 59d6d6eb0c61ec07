"""Formatting conversations of any known layout as training text.

Chat data comes as one row per turn, as lists of messages under various names,
or as instructions and prompts with answers.  Each layout is declared once, by
its field paths and the expression that makes canonical turns (role, text) of
them.  A table's own nested field paths are hashed to find its layout.

The template marks every turn::

    <|im_start|>role
    text<|im_end|>

Texts may hold such control strings themselves.  They are escaped with a
backslash after ``<``, one more than the text has there, so reading the output
back gives the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``paths`` that the layout needs, and its turns as SQL over them.

    ``grouped`` layouts have a row per turn: ``turns`` is then a single turn,
    and ``order`` says where it belongs.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    order: str | None = None


# Conversations are told apart by conv_id in every layout.
LAYOUTS = [
    Layout("turn rows", ("conv_id", "turn", "role", "text"), "struct(role as role, text as text)", "turn"),
    Layout("messages", ("conv_id", "messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(
        "from and value",
        ("conv_id", "conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    Layout(
        "instruction with input",
        ("conv_id", "instruction", "input", "output"),
        "array(struct('user' as role, concat_ws('\n\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
    ),
    Layout("instruction", ("conv_id", "instruction", "output"), "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))"),
    Layout("prompt", ("conv_id", "prompt", "completion"), "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
]


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of all fields, nested ones included; ``[]`` marks list elements."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of field paths in any order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def find_layout(schema: T.StructType) -> Layout:
    """The layout whose fingerprint the table has, apart from extra columns.

    If several fit, the one that explains most fields.
    """
    own = set(field_paths(schema))
    known = {fingerprint(layout.paths): layout for layout in LAYOUTS}
    seen = (fingerprint(own.intersection(layout.paths)) for layout in LAYOUTS)
    fitting = [known[f] for f in seen if f in known]
    if not fitting:
        raise ValueError(f"no known conversation layout has the fields {sorted(own)}")
    return max(fitting, key=lambda layout: len(layout.paths))


def canonical_turns(df: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, from a table of any known layout.

    Null roles and texts become empty.  Rows of one turn that share its number
    are ordered by role and text, and repeated rows stay.  A null list of
    messages has no turns.
    """
    layout = find_layout(df.schema)
    filled = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    if layout.order is None:
        turns = F.coalesce(F.expr(layout.turns), F.array().cast(TURNS))
        return df.select("conv_id", F.transform(turns, filled).alias("turns"))
    rows = df.select("conv_id", F.expr(layout.order).alias("at"), F.expr(layout.turns).alias("turn"))
    # A conversation is one training text, so its turns meet in one row.
    gathered = rows.select("conv_id", F.struct("at", filled(F.col("turn")).alias("turn")).alias("placed")).groupBy("conv_id")
    return gathered.agg(F.transform(F.sort_array(F.collect_list("placed")), lambda p: p["turn"]).alias("turns"))


def escape(text: Column) -> Column:
    """The text without control strings: one more backslash between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chat(df: DataFrame) -> DataFrame:
    """One training text per conversation, and which parts of it to learn from.

    Returns ``conv_id``, ``formatted``, and ``loss_mask`` with one entry per
    turn: where its learned text starts, counted from the turn's own marker,
    and its length, in characters of ``formatted``.  Only texts of the
    assistant are learned; other turns have length 0.  Roles are percent-encoded.
    """
    role = lambda t: F.url_encode(t["role"])
    learned = lambda t: t["role"] == LEARNED_ROLE
    mask = lambda t: F.struct(
        F.when(learned(t), F.length(role(t)) + len(START) + 1).otherwise(0).alias("start"),
        F.when(learned(t), F.length(escape(t["text"]))).otherwise(0).alias("length"),
    )
    turn = lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), escape(t["text"]), F.lit(f"{END}\n"))
    return canonical_turns(df).select(
        "conv_id",
        F.array_join(F.transform("turns", turn), "").alias("formatted"),
        F.transform("turns", mask).alias("loss_mask"),
    )


def read_chat(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts, read back from the output of ``format_chat``.

    Returns ``conv_id``, ``formatted``, ``turns`` as they went in, and
    ``learned``: the texts under the loss mask, one after another.
    """
    # Control strings occur only as marks, so each part is one whole turn.
    parts = F.array_remove(F.split("formatted", r"<\|im_start\|>"), "")
    text = lambda p: F.substring(p, F.locate("\n", p) + 1, F.length(p) - F.locate("\n", p) - len(END) - 1)
    turn = lambda p: F.struct(
        F.url_decode(F.substring_index(p, "\n", 1)).alias("role"), unescape(text(p)).alias("text")
    )
    under_mask = lambda p, m: unescape(F.substring(p, m["start"] + 1 - len(START), m["length"]))
    return formatted.select("conv_id", "formatted", "loss_mask", parts.alias("parts")).select(
        "conv_id",
        "formatted",
        F.transform("parts", turn).alias("turns"),
        F.array_join(F.zip_with("parts", "loss_mask", under_mask), "").alias("learned"),
    )


def chat_digest(df: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what came through.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over the lines of roles
    and texts, ``loss_chars`` and ``loss_sha256`` of all learned text, and
    ``formatted_chars``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chat(format_chat(df)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
