"""Convert heterogeneous chat records into one training format.

A record is a JSON document.  The nested paths of its fields and their types
are hashed into a fingerprint, which selects a declarative mapping: where the
turns are and what their roles are called.  Canonical turns are then written
through a template that marks turns, with a mask over the assistant's texts.

Texts may hold anything, the template's own marks included: marks inside a
text are escaped, and ``read_back`` restores every text exactly.

Defined results: a null text is empty, and so is a null role; records whose
layout no mapping knows come back with null turns and their fingerprint, so
that they can be counted and a mapping added; repeated records are formatted
alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
OPEN, CLOSE = "<turn:", "</turn>\n"
ASSISTANT = "assistant"
#: Texts may be as long as a row holds.
READER = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    ``schema`` names the fields.  ``turns`` is the path of a list of turns, of
    which ``role`` and ``text`` are fields; without it, ``fields`` lists single
    text fields in turn order with the role each one has.  ``roles`` renames
    roles to the canonical ones.
    """

    name: str
    schema: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def canonical(self, record: Column) -> Column:
        parsed = F.from_json(record, self.schema, READER)
        if not self.turns:
            return F.array(*[_turn(F.lit(role), parsed[field]) for field, role in self.fields])
        names = F.create_map(*[F.lit(x) for pair in self.roles for x in pair]) if self.roles else None
        named = lambda role: F.coalesce(F.element_at(names, F.coalesce(role, F.lit(""))), role) if self.roles else role
        return F.transform(parsed[self.turns], lambda t: _turn(named(t[self.role]), t[self.text]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


LAYOUTS = (
    Layout("messages", "messages array<struct<content: string, role: string>>", "messages", "role", "content"),
    Layout(
        "exchanges", "conversations array<struct<from: string, value: string>>", "conversations", "from", "value",
        roles=(("human", "user"), ("gpt", ASSISTANT)),
    ),
    Layout("instruction", "instruction string, output string", fields=(("instruction", "user"), ("output", ASSISTANT))),
    Layout(
        "prompt", "system string, prompt string, response string",
        fields=(("system", "system"), ("prompt", "user"), ("response", ASSISTANT)),
    ),
)


def fingerprint(paths: Column) -> Column:
    """Hash of a record's field paths; a field that is null everywhere counts as text."""
    return F.xxhash64(F.regexp_replace(paths, "VOID", "STRING"))


def field_paths(record: Column) -> Column:
    """The nested field names and types of a JSON text, in one order; null if it is not valid."""
    return F.schema_of_variant(F.from_json(record, "variant", READER))


def layout_fingerprint(layout: Layout) -> Column:
    """The fingerprint that records of a layout have, taken from an example that fills every field."""
    example = F.to_json(F.from_json(F.lit(_example(layout)), layout.schema))
    return fingerprint(field_paths(example))


def _example(layout: Layout) -> str:
    if layout.turns:
        return f'{{"{layout.turns}": [{{"{layout.role}": "", "{layout.text}": ""}}]}}'
    return "{" + ", ".join(f'"{field}": ""' for field, _ in layout.fields) + "}"


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint``, ``layout`` and ``turns`` in place of the JSON text."""
    known = records.withColumn("fingerprint", fingerprint(field_paths(F.col(record))))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        chosen = F.col("fingerprint") == layout_fingerprint(layout)
        name = F.when(chosen, F.lit(layout.name)).otherwise(name)
        turns = F.when(chosen, layout.canonical(F.col(record))).otherwise(turns)
    return known.withColumns({"layout": name, "turns": turns}).drop(record)


def escaped(text: Column) -> Column:
    r"""Backslashes doubled, and the first sign of each mark written as ``\l``."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=turn:|/turn>)", "\\\\l")


def unescaped(text: Column) -> Column:
    # Between doubled backslashes, every backslash left begins a written-out sign.
    parts = F.transform(
        F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">"))
    )
    return F.array_join(parts, "\\")


def formatted(conversations: DataFrame, turns: str = "turns") -> DataFrame:
    """``conversations`` with ``formatted`` text and ``loss_mask`` in place of the turns.

    The mask lists (start, length) in characters of each assistant text.
    """
    written = F.transform(
        turns,
        lambda t: F.struct(
            # A role ends at the first closing sign, so it may hold none.
            F.concat(F.lit(OPEN), F.replace(escaped(t.role), F.lit(">"), F.lit("\\g")), F.lit(">")).alias("head"),
            escaped(t.text).alias("text"),
            (t.role == ASSISTANT).alias("learned"),
        ),
    )
    staged = conversations.withColumn("__written", written).drop(turns)
    whole = F.array_join(F.transform("__written", lambda w: F.concat(w["head"], w["text"], F.lit(CLOSE))), "")
    spans = F.aggregate(
        "__written",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda done, w: F.struct(
            (done["at"] + F.length(w["head"]) + F.length(w["text"]) + F.lit(len(CLOSE))).alias("at"),
            F.when(
                w["learned"],
                F.array_append(
                    done["spans"],
                    F.struct((done["at"] + F.length(w["head"])).alias("start"), F.length(w["text"]).alias("length")),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return staged.withColumns({"formatted": whole, "loss_mask": spans}).drop("__written")


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation."""
    pieces = F.split(text, CLOSE)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
            unescaped(F.regexp_replace(p, r"\A[^>]*>", "")).alias("text"),
        ),
    )


def learned_text(text: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(mask, lambda s: unescaped(F.substring(text, s.start + 1, s.length))), "")


def conversation_digests(records: DataFrame, key: str = "conv_id", record: str = "record") -> DataFrame:
    """Format chat records and describe what reads back from the result.

    Per record: its key, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars`` and ``loss_sha256`` of the learned text,
    and ``formatted_chars``.
    """
    done = formatted(canonical_turns(records.select(key, record), record))
    back = done.withColumns({"__turns": read_back(F.col("formatted")), "__learned": learned_text(F.col("formatted"), F.col("loss_mask"))})
    lines = F.array_join(F.transform("__turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        key,
        F.size("__turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("__learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("__learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
