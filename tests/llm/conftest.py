"""Documents with every oddity at once; all texts, keys and numbers are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(("ba", "do", "ki", "mu", "re", "sol")) for _ in range(r.randint(1, 4))) for _ in range(words))


def rows() -> list[tuple]:
    texts = [None, "", " \n\t", "one", "É é. End", prose(1, 60_000)] + [prose(n, 30 + n % 50) for n in range(2, 60)]
    copies = [prose(7, 37)] * 5 + [prose(500, 200), prose(500, 200) + " more", prose(500, 199)]
    made = [(n, t, "en", (None, "a", "b", "c")[n % 4], None, "x", "y") for n, t in enumerate(texts + copies)]
    return made + [made[8], made[8], (None, prose(9, 40), None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls everywhere, blank and very long texts, copies, repeated rows and columns named like the operators' own."""
    return spark.createDataFrame(rows(), SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
