"""Repair the structure of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Each turn is kept, given another role or deleted,
and empty turns are inserted where one is missing; of all ways to a sound
conversation the cheapest is taken.

A way is one whole number.  Its high digits hold the cost; below them lie the
initials of its edits, one byte each at the edit's own place, zeros after the
last.  The least number is the cheapest way, and of equally cheap ones that
whose initials come first in text order.  Steps add to the number, so a shortest
path over the turns decides everything.

Turns are numbered by a global sort and their texts stay spread over the
cluster.  Only two signs per turn come together for a conversation, about as much
as the list of edits that its result holds anyway.

Defined results: a null role or text counts as one blank; turns without a number
come first; equal numbers are ordered by role and text; a null conversation id is
an id of its own; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.operators.order import numbered_in_order
from callrecon.sources.lake import reliable_checkpoint

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = "0123"
SIGN = r"[^\x20\x09-\x0D]"

#: What has been written so far: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each of them.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns after which the ways found so far are put in order and written down, so that numbers stay short.
TURNS_AT_ONCE = 64
TURNS_TOGETHER = 4096


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The report and the turns of the repaired conversations.

    The report has one row per conversation: ``conv_id``, ``gaps`` (numbers
    missing between the least and the greatest), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles
    may not follow each other), ``cost`` and ``audit`` (initials of the edits).

    The turns have ``conv_id``, ``role``, ``text``, and ``position`` and ``place``
    that put them in order.
    """
    blank = F.lit(" ")
    rows = turns.select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text")
    )
    # Equal turns are told apart only so that the sort can spread them.
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text", "copy")]
    rows = numbered_in_order(rows.withColumn("copy", F.monotonically_increasing_id()), order).drop("copy")
    rows = reliable_checkpoint(_with_faults(rows))
    edited = reliable_checkpoint(_conversations(rows).withColumn("way", _ways(F.col("marks"))))
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
        F.min("position").alias("position"),
    )
    report = counts.join(edited.select("position", "way"), "position").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "way.illegal", "way.cost", "way.audit"
    )
    return report, _edited_turns(rows, edited)


def _with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` with the first fault of each: no text, seen before, or no end."""
    first = rows.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(SIGN), BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.join(first, "position", "left").withColumn("fault", fault).drop("first")


def _conversations(rows: DataFrame) -> DataFrame:
    """Per conversation, ``marks``: the initial and the fault of each turn in order, and the ``position`` of the first."""
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")
    marked = rows.select("conv_id", "position", mark.alias("marks"), F.floor(F.col("position") / TURNS_TOGETHER).alias("stretch"))
    return _in_one(_in_one(marked, "conv_id", "stretch"), "conv_id").drop("conv_id")


def _in_one(parts: DataFrame, *keys: str) -> DataFrame:
    """The ``marks`` of equal keys joined in order, with the first ``position``."""
    ordered = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("position", "marks"))).alias("parts"))
    return ordered.select(*keys, F.col("parts")[0]["position"].alias("position"), F.array_join("parts.marks", "").alias("marks"))


def _ways(marks: Column) -> Column:
    """Cost, initials and turn by turn effect of the cheapest edits, and how many neighbours were illegal."""
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("edits", pa.list_(pa.string()))])

    @F.arrow_udf("struct<cost: long, audit: string, illegal: long, edits: array<string>>")
    def ways(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            cost, audit = cheapest_edits(text)
            initials = text[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            found.append({"cost": cost, "audit": audit, "illegal": illegal, "edits": edits_by_turn(text, audit)})
        return pa.array(found, kind)

    return ways(marks)


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation, given initial and fault of each turn.

    Two equally cheap ways to the same point always differ in an edit before it
    (neither just goes on where the other stops, as going on costs something), so
    what follows cannot change which of them is less.
    """
    places = 3 * min(TURNS_AT_ONCE, len(marks) // 2) + 2
    low = 8 * places
    # By what has been written: the way's number, how many edits it holds, and where it stood at the last note.
    ways, notes = {NOTHING: (0, 0, NOTHING)}, []

    def step(found: dict, to: int, way: tuple, cost: int, edit: str) -> None:
        number, length, since = way
        number += (cost << (low + 8)) + (ord(edit) << (low - 8 * (length + 1)))
        if to not in found or number < found[to][0]:
            found[to] = (number, length + 1, since)

    def with_inserts(found: dict) -> dict:
        # More than a missing pair is never worth inserting in one place.
        for _ in range(2):
            for state, way in list(found.items()):
                step(found, NEXT[state], way, INSERT_COST, INSERT)
        return found

    for i in range(0, len(marks), 2):
        initial, fault = marks[i], marks[i + 1]
        after: dict = {}
        for state, way in with_inserts(ways).items():
            step(after, state, way, DELETE_COST, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            step(after, NEXT[state], way, REROLE_COST + extra, REROLE)
            if initial == "s" and state == NOTHING:
                step(after, SYSTEM, way, extra, KEEP)
            elif initial == "ua"[NEXT[state] == ASSISTANT]:
                step(after, NEXT[state], way, extra, KEEP)
        ways = after
        if (i // 2 + 1) % TURNS_AT_ONCE == 0:
            notes.append({s: (_initials(n, places), since) for s, (n, _, since) in ways.items()})
            in_order = sorted(ways, key=lambda s: ways[s][0] & ((1 << (low + 8)) - 1))
            # The order of the edits so far takes one digit between the cost and the next edits.
            ways = {s: ((ways[s][0] >> (low + 8) << 8 | rank) << low, 0, s) for rank, s in enumerate(in_order)}
    number, _, state = min(way for s, way in with_inserts(ways).items() if s in COMPLETE)
    audit = [_initials(number, places)]
    for note in reversed(notes):
        edits, state = note[state]
        audit.append(edits)
    return number >> (low + 8), "".join(reversed(audit))


def _initials(number: int, places: int) -> str:
    return (number & ((1 << 8 * places) - 1)).to_bytes(places).rstrip(b"\0").decode()


def edits_by_turn(marks: str, audit: str) -> list[str]:
    """What each turn becomes: a small letter per empty turn around it, and K, U, A or D for the turn itself."""
    state, edits, own, turn = NOTHING, [], "", 0
    for edit in audit:
        if edit == INSERT:
            state = NEXT[state]
            own += ROLES[state][0]
            continue
        if edit == KEEP:
            state = SYSTEM if marks[2 * turn] == "s" else NEXT[state]
        elif edit == REROLE:
            state = NEXT[state]
        edits.append(own + (ROLES[state][0].upper() if edit == REROLE else edit))
        own, turn = "", turn + 1
    edits[-1] += own
    return edits


def _edited_turns(rows: DataFrame, edited: DataFrame) -> DataFrame:
    edits = edited.select(F.col("position").alias("start"), F.posexplode("way.edits").alias("at", "edits"))
    edits = edits.select((F.col("start") + F.col("at")).alias("position"), "edits")
    made = rows.join(edits, "position").select("conv_id", "position", "role", "text", F.posexplode(F.split("edits", "")).alias("place", "edit"))
    edit = F.col("edit")
    role = F.when(edit == KEEP, F.col("role")).when(F.lower(edit) == "u", ROLES[USER]).otherwise(ROLES[ASSISTANT])
    return made.where((edit != DELETE) & (edit != "")).select(
        "conv_id", "position", "place", role.alias("role"), F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text")
    )
