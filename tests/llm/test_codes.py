"""Byte-level tokens and vector codes against plain versions of the same rules."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from callrecon.llm import bytepairs, vectorcodes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

#: Made up to hold every kind of white space, split characters, special strings and long runs.
TEXTS = [
    None, "", " ", "\n\n\n x", "It's they'll 'tis", "a  b   c \t\r\n d\x1c\x1d e\x85f\xa0g h  ", "<|endoftext|> <|x|>", "日本語。テキスト 한국어",
    "🙂🙂 👩‍👩‍👧 é é ½²", "x" * 20_000, " " * 5_000 + "y", "12345 1,234.5e-6", "end.\nNext\n\nNext  ", "\x00\x01\x7f", "don't.Stop 'S 'LL",
]


@pytest.fixture(scope="module")
def plain():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_a_plain_encoder_and_decode_to_the_text(spark, documents, plain):
    own = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs = own.unionByName(documents.select("doc_id", "text"))
    ids = docs.select("text", bytepairs.encode(F.col("text"), RANKS).alias("ids"))
    rows = ids.select("text", "ids", bytepairs.decode(F.col("ids"), RANKS).alias("back"), bytepairs.offsets(F.col("text"), F.col("ids"), RANKS).alias("at"))
    found = rows.collect()
    assert len(found) == docs.count()
    for text, tokens, back, at in found:
        text = text or ""
        assert tokens == plain.encode_ordinary(text)
        assert bytes(back) == text.encode()
        done = 0
        for token, (start, end) in zip(tokens, at):
            size = len(plain.decode_single_token_bytes(token))
            # The characters that hold the token's first and last byte.
            assert len(text[:start].encode()) <= done < len(text[: start + 1].encode())
            assert len(text[: end - 1].encode()) < done + size <= len(text[:end].encode())
            done += size


def test_no_texts_give_no_tokens(no_documents):
    assert no_documents.select(bytepairs.encode(F.col("text"), RANKS)).count() == 0


def test_the_tree_finds_what_comparing_every_entry_finds():
    random = np.random.default_rng(5)
    for entries, width, spread in ((1, 3, 9), (9, 2, 3), (64, 4, 200), (300, 2, 12), (64, 6, 2), (40, 3, 1)):
        book = random.integers(-spread, spread, (entries, width))
        parts = random.integers(-spread - 2, spread + 2, (700, width))
        entry, distance = vectorcodes.nearest(vectorcodes.tree(book), book, parts)
        every = vectorcodes.squared(parts, book)
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_codes(rows: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.floor(rows * 256).astype(int).reshape(len(rows), 16, -1)
    books = parts[:64].swapaxes(0, 1).copy()
    for last in range(rounds + 1):
        every = ((parts.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = every.argmin(axis=2)
        if last < rounds:
            for i, k in np.ndindex(books.shape[:2]):
                if (codes[i] == k).any():
                    books[i, k] = parts[codes[i] == k, i].sum(axis=0) // (codes[i] == k).sum()
    return books, codes, every.min(axis=2).sum(axis=0)


def test_vector_codes_equal_a_plain_version(spark):
    random = np.random.default_rng(6)
    good = np.round(random.normal(0, 0.3, (300, 32)), 2)
    good[200:230] = good[7]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(good)]
    odd = [(900, None), (901, []), (902, [0.5] * 31 + [None]), (903, [0.5] * 31 + [float("nan")]), (904, [float("inf")] * 32), (905, [0.1] * 16), (906, [1e30] * 32)]
    table = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], "vec_id long, embedding array<double>, label int, error string").repartition(5)
    vectors = vectorcodes.usable(table).select("vec_id", "label", "embedding")
    books = vectorcodes.learned_codebooks(vectors)
    expected, codes, errors = plain_codes(good, vectorcodes.ROUNDS)
    assert (books == expected).all()
    by_label: dict = {}
    for i, error in enumerate(errors.tolist()):
        by_label[i % 3 or None] = by_label.get(i % 3 or None, 0) + error
    found = vectorcodes.summed_over(vectorcodes.coded(vectors, books), "error", "label", "label_error").collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == [
        (i, "".join(f"{c:02x}" for c in codes[:, i]), errors[i], by_label[i % 3 or None]) for i in range(300)
    ]


def test_no_vectors_and_few_vectors_are_coded(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, [0.25] * 16), (1, [0.25] * 16), (None, [0.5] * 16)]):
        vectors = vectorcodes.usable(spark.createDataFrame(rows, schema))
        found = vectorcodes.coded(vectors, vectorcodes.learned_codebooks(vectors)).collect()
        assert [r.error for r in found] == [0] * len(rows)
