"""Toxicity, nearest neighbours and chat formatting; texts, vectors and turns are made up for the tests."""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
from pyspark.sql import functions as F

from callrecon.llm import chat, neighbours, toxicity


def labelled(spark, n=400):
    r = random.Random(6)
    rows = []
    for i in range(n):
        words = ["".join(r.choice(("ba", "do", "ki", "mu", "re")) for _ in range(r.randint(1, 4))) for _ in range(r.randint(20, 60))]
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(r.randrange(len(words)), r.choice(("grobble", "Snarkish", "vexling")))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_documents_are_found_among_those_held_out(spark):
    rows = labelled(spark)
    held = toxicity.held_out(F.col("doc_id"))
    field = toxicity.learned_field(rows, rows.select("doc_id", "toxic").where(~held))
    scored = rows.where(held).select("text", "toxic", toxicity.toxicity(F.col("text"), field).alias("t")).collect()
    assert len(scored) > 40
    for r in scored:
        assert (r.t.score >= 0.5) == bool(r.toxic)
        found = " ".join(r.text[s.start : s.end] for s in r.t.spans).lower().split()
        assert found == [w for w in r.text.lower().split() if w in ("grobble", "snarkish", "vexling")]


def test_a_label_whose_id_is_repeated_teaches_no_more_than_the_bound(spark, monkeypatch):
    seen, different = [], toxicity.different
    monkeypatch.setattr(toxicity, "different", lambda texts: seen.append(texts) or different(texts))
    rows = [(1, "same text")] * 300 + [(2, f"text {'x' * n}") for n in range(300)] + [(3, None)]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    for most, expected in ((50, 50), (1000, 302)):
        toxicity.learned_field(spark.createDataFrame(rows, "doc_id long, text string"), labels, most_labelled=most)
        learned = seen.pop()
        assert len(learned) == expected and {"same", "text"} in learned and set() in learned


def test_marginals_match_all_taggings():
    scores, follows = np.array([[0.5, -1.0, 2.0]]), np.array([[0.3, -0.7], [0.2, 1.1]])
    weight, toxic = 0.0, np.zeros(3)
    for tags in itertools.product((0, 1), repeat=3):
        path = (0, *tags, 0)
        w = math.exp(sum(scores[0][i] for i in range(3) if tags[i]) + sum(follows[a][b] for a, b in zip(path, path[1:])))
        weight, toxic = weight + w, toxic + w * np.array(tags)
    assert np.allclose(toxicity.forward_backward(scores, np.ones((1, 3), bool), follows)[0][0], toxic / weight)


def test_toxicity_of_odd_and_no_documents(spark, documents, no_documents):
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    field = toxicity.learned_field(documents, none)
    assert {r[0] < 0.5 for r in documents.select(toxicity.toxicity(F.col("text"), field).score).collect()} == {True}
    assert no_documents.select(toxicity.toxicity(F.col("text"), toxicity.learned_field(no_documents, none))).count() == 0


def test_nearest_match_a_full_comparison(spark):
    r = np.random.default_rng(3)
    vectors = [(n, [float(np.float32(x)) for x in r.normal(size=8)]) for n in range(300)]
    vectors += [(n, vectors[4][1]) for n in range(300, 340)] + [(7, vectors[7][1]), (5, vectors[9][1])]
    odd = [(900, None), (950, [0.0] * 8), (1000, [1.0, None] * 4), (1050, [float("nan")] * 8), (1100, [float("inf")] * 8), (None, vectors[0][1]), (1150, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    matrix = np.array([v for _, v in vectors])
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    expected = {}
    for i, (query, v) in enumerate(vectors):
        if query % 50 == 0:
            best = {}
            for (n, _), s in zip(vectors, ((matrix * matrix[i]).sum(axis=1) / (norms * norms[i])).tolist()):
                if n != query:
                    best[n] = max(s, best.get(n, s))
            for rank, (n, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
                expected[query, rank] = (n, s)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(got[k][1] - expected[k][1]) < 1e-12 for k in got)
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


MARKS = "\\### Assistant: </turn> ok <turn:user>\\l\\\\l</turn>\n"


def test_layouts_become_turns_that_read_back(spark):
    records = {
        1: ({"messages": [{"role": "user", "content": MARKS}, {"role": "assistant", "content": MARKS}]}, [("user", MARKS), ("assistant", MARKS)]),
        2: ({"conversations": [{"from": "human", "value": "é"}, {"from": "gpt", "value": ""}]}, [("user", "é"), ("assistant", "")]),
        3: ({"instruction": "a", "output": None}, [("user", "a"), ("assistant", "")]),
        4: ({"prompt": "p", "system": "s", "response": "r"}, [("system", "s"), ("user", "p"), ("assistant", "r")]),
        5: ({"messages": [{"role": "a>b\\", "content": "x"}, {"role": None, "content": None}]}, [("a>b\\", "x"), ("", "")]),
        6: ({"question": "unknown layout"}, None),
    }
    rows = [(n, json.dumps(record)) for n, (record, _) in records.items()] + [(7, "no json"), (8, None)]
    done = chat.formatted(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")))
    learned = chat.learned_text(F.col("formatted"), F.col("loss_mask"))
    for r in done.select("conv_id", chat.read_back(F.col("formatted")).alias("turns"), learned.alias("learned")).collect():
        turns = records.get(r.conv_id, (None, None))[1]
        assert (r.turns and [tuple(t) for t in r.turns]) == turns, r
        assert r.learned == (None if turns is None else "".join(text for role, text in turns if role == "assistant"))
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, record string")).count() == 0
