"""Long texts, frequent words and repeated ids; everything is made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb, isclose
from time import perf_counter

from pyspark.sql import functions as F

from callrecon.llm import chat, personal, quality, secrets, sharding, toxicity


def test_a_turn_of_25_million_characters_is_formatted(spark):
    records = spark.range(1).select(
        F.lit(1).alias("conv_id"), F.concat(F.lit('{"instruction": "'), F.repeat(F.lit("x"), F.lit(25_000_000)), F.lit('", "output": "y"}')).alias("record")
    )
    found = chat.canonical_turns(records).select("layout", F.length(F.col("turns")[0]["text"]).alias("n")).first()
    assert tuple(found) == ("instruction", 25_000_000)


def test_runs_of_digits_take_time_in_proportion():
    started = perf_counter()
    assert personal.base_spans("7" * 1_000_000 + " 10.0.0.1")[-1][:1] == ("ip",)
    assert perf_counter() - started < 20


def test_lines_like_the_start_of_a_key_take_time_in_proportion():
    started = perf_counter()
    assert secrets.find_secrets("\n".join(["MIIEowIBAAKCAQEA" + "A" * 48] * 16_000)) == []
    assert perf_counter() - started < 20


def test_cut_stretches_give_the_same_segments():
    r = random.Random(1)
    weights = {f"{kind} {f}": r.uniform(-1, 2) for kind in personal.KINDS for f in ("any", "groups 2", "groups 3", "digits 10", "digits 8", "signs -")}
    for _ in range(40):
        text = " ".join(r.choice(("12", "345-6789", "call", "(603)", "555", "1000", "me", "a@b", "9", "-", "no", "4 of 5")) for _ in range(30))

        def found(parts):
            out = {}
            for start, end in parts:
                lattice = personal.Lattice(text[start:end])
                probable = lattice.probabilities(weights)
                for s in lattice.best(weights):
                    a, b = lattice.span(s)
                    out[start + a, start + b, s[2]] = round(probable[s], 6)
            return out

        assert found(personal.separate_parts(text)) == found(personal.stretches(text))


def test_the_chance_of_a_word_is_exact_at_every_size():
    for a, n, share in ((3, 5, 0.1), (40, 399, 0.04), (41, 401, 0.04), (30, 900, 0.01), (7, 7, 0.3)):
        p = Fraction(share)
        exact = float(sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(a, n + 1)))
        assert isclose(toxicity._chance_of_more(a, n, share), exact, rel_tol=1e-6)


def test_rules_learn_one_row_of_a_repeated_id(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 3, f"some words number {i} " * 5) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "cover", lambda rows, most: seen.extend(rows) or [])
    quality.learned_rules(docs, labels)
    assert len(seen) <= 3


def test_an_edited_slot_map_moves_few_documents(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    first = {r.doc_id: r.shard for r in sharding.sharded(docs, 3, str(tmp_path)).collect()}
    second = sharding.sharded(docs, 4, str(tmp_path), version=2).collect()
    filled = [0] * 4
    for r in second:
        assert r.size == r.doc_id % 50 + 1
        filled[r.shard] += r.size
    moved = [r for r in second if first[r.doc_id] != r.shard]
    # Nearly all of them go to the new shard, and about a quarter of all documents.
    assert sum(r.shard == 3 for r in moved) > 0.95 * len(moved) and len(moved) < 1200
    assert max(filled) - min(filled) < 100
    assert {r.virtual_slot: r.shard for r in sharding.load_map(spark, str(tmp_path), 1).collect()} != {}
