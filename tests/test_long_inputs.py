"""Long documents, long chains and awkward texts; all values are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from callrecon.functions import documents as D
from callrecon.functions.numbers import to_int
from callrecon.functions.text import unwrap_list_literal
from callrecon.operators import graph
from callrecon.sources.publish import publish, read_lines, read_published, write_delimited


def parsed(spark, text):
    rows = spark.createDataFrame([(text,)], "t string")
    doc = rows.select(D.parse_document(F.col("t")).alias("d"))
    return doc.select(F.to_json("d")).first()[0]


def test_a_megabyte_of_python_literals_parses(spark):
    item = "{'name': 'phone', 'verified': True, 'update_to': None}"
    text = "{'verification': [" + ", ".join([item] * 20_000) + "]}"
    assert len(text) > 1_000_000
    rows = spark.createDataFrame([(text,)], "t string").select(D.parse_document(F.col("t")).alias("d"))
    assert rows.select(F.size(D.checklist_items(F.col("d")))).first()[0] == 20_000


@pytest.mark.parametrize("rest", ["]", "] junk {", ", 1", "} ", '] "'])
def test_text_after_a_document_makes_it_unreadable(spark, rest):
    assert parsed(spark, '{"a": 1}') == '{"a":1}'
    assert parsed(spark, '{"a": 1}' + rest) is None


def test_words_inside_strings_stay(spark):
    assert parsed(spark, "{'a': 'True None', 'Trueish': False}") == '{"Trueish":false,"a":"True None"}'


def test_a_long_chain_in_the_worst_order_is_one_cluster(spark, monkeypatch):
    nodes = [f"{n:05}" for n in range(1000)]
    random.Random(5).shuffle(nodes)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src string, dst string")
    rounds = []
    state = graph._state
    monkeypatch.setattr(graph, "_state", lambda df: rounds.append(1) or state(df))
    out = graph.connected_components(links.select(F.col("src").alias("node")), links)
    assert [tuple(r) for r in out.groupBy("cluster", "size").count().collect()] == [("00000", 1000, 1000)]
    assert len(rounds) <= 14


def test_publishing_an_earlier_table_again_makes_it_current(spark, tmp_path):
    target = str(tmp_path / "table")
    for key, value in (("a", 1), ("b", 2), ("a", 1)):
        publish(spark.createDataFrame([(value,)], "v int"), target, key)
    assert read_published(spark, target).first()["v"] == 1


def test_a_carriage_return_in_the_first_value_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([("one\rtwo", "x"), ("three", None)], "a string, b string").coalesce(1)
    path = write_delimited(rows, str(tmp_path / "lines"))
    assert sorted(r["line"] for r in read_lines(spark, path, ["a", "b"]).collect()) == ['"one\rtwo"\tx', "three\t\\N"]


def test_whole_numbers_keep_their_digits(spark):
    texts = {"9007199254740993.0": 9007199254740993, "2.00000000000000000001": None, "2.0": 2, "-3": -3, "2e1": 20, "2.5": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_int("t").alias("n"))
    assert {r["t"]: r["n"] for r in rows.collect()} == texts


def test_a_list_literal_before_a_line_break_is_no_list_literal(spark):
    rows = spark.createDataFrame([("['x']",), ("['x']\n",)], "t string")
    assert [r[0] for r in rows.select(unwrap_list_literal("t")).collect()] == ["x", "['x']\n"]
