"""Conversation repair against trying every way; all turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from callrecon.llm.dialogues import cheapest_edits, repaired

SOUND_ROLES = re.compile("(s?(ua)+)?")


def every_way(marks: str) -> tuple[int, str]:
    """The least (cost, edits) over all edits with up to two empty turns in each place."""
    turns = [marks[i : i + 2] for i in range(0, len(marks), 2)]
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for way in product(inserts, *[x for _ in turns for x in ("KUAD", inserts)]):
        roles, edits, cost = "", "", 0
        for i, step in enumerate(way):
            if i % 2 == 0:
                roles, edits, cost = roles + step, edits + "I" * len(step), cost + 3 * len(step)
                continue
            initial, fault = turns[i // 2]
            if step == "D":
                edits, cost = edits + "D", cost + 4
            elif fault in "12":
                break
            else:
                roles += initial if step == "K" else step.lower()
                edits += "K" if step == "K" else "R"
                cost += 3 * (step != "K") + 3 * (fault == "3")
        else:
            if SOUND_ROLES.fullmatch(roles) and (best is None or (cost, edits) < best):
                best = cost, edits
    return best


def plain_way(marks: str) -> tuple[int, str]:
    """The same for long conversations: a search over texts instead of numbers."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def least(ways):
        out: dict = {}
        for state, way in ways:
            out[state] = min(out.get(state, way), way)
        return out

    def inserted(ways):
        for _ in range(2):
            ways = least([*ways.items(), *[(after[s], (c + 3, e + "I")) for s, (c, e) in ways.items()]])
        return ways

    ways = {"": (0, "")}
    for i in range(0, len(marks), 2):
        found, extra = [], 3 * (marks[i + 1] == "3")
        for state, (cost, edits) in inserted(ways).items():
            found.append((state, (cost + 4, edits + "D")))
            if marks[i + 1] in "03":
                found.append((after[state], (cost + 3 + extra, edits + "R")))
                if marks[i] == after[state] or marks[i] == "s" and state == "":
                    found.append((marks[i], (cost + extra, edits + "K")))
        ways = least(found)
    return min(way for state, way in inserted(ways).items() if state in ("", "a"))


def test_the_cheapest_edits_are_those_that_trying_every_way_finds():
    kinds = [a + b for a in "sua-" for b in "0123"]
    short = [a + b for a in ["", *kinds] for b in kinds] + random.Random(1).choices(["".join(t) for t in product(kinds[:12], repeat=3)], k=60)
    for marks in ["", *short]:
        assert cheapest_edits(marks) == every_way(marks), marks


def test_long_conversations_are_repaired_alike():
    r = random.Random(2)
    for turns in (63, 64, 65, 130, 700):
        marks = "".join(r.choice("ssuuuaaa-") + r.choice("0000123") for _ in range(turns))
        assert cheapest_edits(marks) == plain_way(marks)


def test_turns_and_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Where?"), (1, 1, "assistant", "Here."), (1, 1, "assistant", "Here."), (1, 4, "user", "And now"), (1, None, "system", "Be kind."),
        (2, 3, None, None), (2, 4, "user", " \t"), (3, 0, "assistant", "First."), (None, None, "user", "Lost?"),
        (4, 0, "system", "One."), (4, 1, "system", "Two."), (4, 2, "user", "Hi."), (4, 3, "user", "Hi!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, position string").repartition(4)
    report, written = repaired(turns)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(
        [
            (1, 2, 0, 1, 1, 1, 8, "KKKDD"),
            (2, 0, 2, 0, 0, 1, 8, "DD"),
            (3, 0, 0, 0, 0, 0, 3, "IK"),
            (None, 0, 0, 0, 0, 0, 3, "KI"),
            (4, 0, 0, 0, 0, 2, 7, "DKKR"),
        ],
        key=str,
    )
    texts: dict = {}
    for r in sorted(written.collect(), key=lambda r: (r.position, r.place)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts == {
        1: [("system", "Be kind."), ("user", "Where?"), ("assistant", "Here.")],
        3: [("user", ""), ("assistant", "First.")],
        None: [("user", "Lost?"), ("assistant", "")],
        4: [("system", "Two."), ("user", "Hi."), ("assistant", "Hi!")],
    }


def test_no_turns_give_an_empty_result(spark):
    report, written = repaired(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.count() == written.count() == 0
