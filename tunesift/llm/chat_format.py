"""Chats of many layouts as one canonical template, with column functions only.

Sources store chats as a prompt and its completion, as an instruction with input and output, or as lists of
messages. The nested field paths that a record fills are hashed; the hash selects the layout whose
declared fields it has, and the layout says which field speaks in which role. So records of
different sources can lie in one table.

The template writes ``<|turn|>`` role ``<|text|>`` text ``<|end|>`` for every turn. Where a text holds
``<|`` itself, a backslash goes between the two characters, and one more where backslashes already stand there,
so reading back restores every text exactly. The result is a list of segments; those marked
``loss`` are what a model learns to write: the texts of the assistant.

A chat becomes one row, so the longest chat sets the least memory of a task.

Nulls: in a list of messages a null role or text is empty. An empty list has no turns. A record that fits
no layout gets a null layout and null segments. Columns that no layout names are passed on.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Fields(NamedTuple):
    """Turns in single fields: (role, fields joined by a blank line); optional fields may be null."""

    name: str
    turns: Sequence[tuple[str, Sequence[str]]]
    optional: Sequence[str] = ()


class Messages(NamedTuple):
    """Turns in a list of structs, with other names for roles in ``roles``."""

    name: str
    field: str
    role: str
    text: str
    roles: dict[str, str] = {}


LAYOUTS = (
    Messages("messages", "messages", "role", "content"),
    Messages("conversations", "conversations", "from", "value",
             {"human": "user", "gpt": "assistant", "bot": "assistant"}),
    Fields("instruction", [("system", ["system"]), ("user", ["instruction", "input"]), ("assistant", ["output"])],
           ["system", "input"]),
    Fields("prompt", [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["completion"])], ["system"]),
)


def _paths(layout: Fields | Messages) -> list[str]:
    if isinstance(layout, Messages):
        return [f"{layout.field}[].{layout.role}", f"{layout.field}[].{layout.text}"]
    return [field for _, fields in layout.turns for field in fields]


def _known_paths(schema: T.StructType, layouts: Sequence[Fields | Messages]) -> dict[str, Column]:
    """Every path of a layout that the table has, and whether a record fills it."""
    found = {}
    kinds = {f.name: f.dataType for f in schema.fields}
    for path in sorted({p for layout in layouts for p in _paths(layout)}):
        field, _, inner = path.partition("[].")
        kind = kinds.get(field)
        if inner and isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) \
                and inner in kind.elementType.names:
            found[path] = F.col(f"`{field}`").isNotNull()
        elif not inner and isinstance(kind, T.StringType):
            found[path] = F.col(f"`{field}`").isNotNull()
    return found


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.concat_ws("\n", paths))


def _turns(layout: Fields | Messages, known: dict[str, Column]) -> Column:
    if isinstance(layout, Messages):
        def turn(message: Column) -> Column:
            role = F.coalesce(message[layout.role], F.lit(""))
            for other, name in layout.roles.items():
                role = F.when(role == other, name).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(message[layout.text], F.lit("")).alias("text"))

        return F.transform(f"`{layout.field}`", turn)
    turns = []
    for role, fields in layout.turns:
        text = F.array_compact(F.array(*[F.col(f"`{f}`") if f in known else F.lit(None).cast("string") for f in fields]))
        turns.append(F.when(F.size(text) > 0, F.struct(F.lit(role).alias("role"),
                                                       F.array_join(text, "\n\n").alias("text"))))
    return F.array_compact(F.array(*turns))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, layouts: Sequence[Fields | Messages] = LAYOUTS) -> DataFrame:
    """``records`` with layout (its name) and segments: array of (text, loss)."""
    records = records.drop("layout", "segments")
    known = _known_paths(records.schema, layouts)
    own = _fingerprint(F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(filled, F.lit(path)) for path, filled in known.items()])))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in reversed(layouts):
        optional = [p for p in getattr(layout, "optional", ()) if p in known]
        needed = [p for p in _paths(layout) if p not in getattr(layout, "optional", ())]
        if not set(needed) <= set(known):
            continue
        fits = [_fingerprint(F.array(*map(F.lit, sorted([*needed, *more]))))
                for n in range(len(optional) + 1) for more in itertools.combinations(optional, n)]
        chosen = F.col("_fingerprint").isin(*fits)
        name = F.when(chosen, layout.name).otherwise(name)
        turns = F.when(chosen, _turns(layout, known)).otherwise(turns)

    def segments(turn: Column) -> Column:
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(F.concat(F.lit("<|turn|>"), escape(turn["role"]), F.lit("<|text|>"))),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       mark(F.lit("<|end|>")))

    return (records.withColumn("_fingerprint", own).withColumn("layout", name)
            .withColumn("segments", F.flatten(F.transform(turns, segments))).drop("_fingerprint"))


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What stands under the loss mask, as it was before the template escaped it."""
    own = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(own, lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted chat."""
    parts = F.slice(F.split(text, r"<\|turn\|>"), 2, 2_000_000_000)

    def turn(part: Column) -> Column:
        role, mark, end = F.split_part(part, F.lit("<|text|>"), F.lit(1)), F.lit("<|text|>"), F.lit("<|end|>")
        body = F.split_part(F.split_part(part, mark, F.lit(2)), end, F.lit(1))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def gather_messages(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from one row for each turn; equal turn numbers go by role and text."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text"))))
    return rows.groupBy("conv_id").agg(F.transform(
        turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))
