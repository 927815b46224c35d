"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized, closed with an end id and cut into pieces only where
they are longer than a sequence.  Pieces are packed by best-two-fit: a
sequence is filled greedily with the longest pieces that fit; then its
smallest piece is given back if two unpacked pieces together fill the
widened gap more tightly.

Pieces are dealt by a hash into groups of a few thousand, each packed in one
task.  Groups grow in number, not in size, with the data, and each wastes at
most its last sequences.

Defined results: a null text is an empty document (one piece holding the end
id alone); repeated rows are packed once each; an empty table gives an empty
result.  Input columns other than the key and the text are ignored.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 8192
#: Words whose ids a Python worker remembers before it starts afresh.
CACHED_WORDS = 600_000
LONGEST_CACHED_WORD = 48
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 2000
MARK = "~"
SIGNS_IN_A_ROW = re.compile(r"[^\w \n\t][.,]|_[.,]")
#: Letters whose lower case depends on their place or is two characters.
CASE_DEPENDS = re.compile("[\u03a3\u0130]")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: the key, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (over little-endian unsigned
    32-bit ids), the ``ids`` themselves unless ``with_ids`` is off, and where it
    lies: ``sequence_id`` and ``offset``.
    """
    docs = docs.select(F.col(key), F.col(text).alias("text"))
    size = docs.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")
    ).first()
    groups = 1 + int(size["n"] + size["bytes"] / (4 * max_tokens)) // GROUP_PIECES
    pieces = tokenized_pieces(docs, tokenizer_file, max_tokens, end_id, key, with_ids)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32", "repeat"), F.lit(groups))).drop("repeat")

    def packed(table: pa.Table) -> pa.Table:
        group = table["pack_group"][0].as_py()
        table = table.drop_columns("pack_group")
        # A fixed order gives the same sequences when a lost task runs again.
        table = table.take(pa.compute.sort_indices(table, [(c, "ascending") for c in ("length", "ids_crc32", key, "piece")]))
        sequence, offset = best_two_fit(table["length"].to_numpy(), max_tokens)
        return table.append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))

    out = T.StructType([*pieces.drop("repeat").schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy("pack_group").applyInArrow(packed, out)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int, key: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """The pieces of each (key, text) row, before packing; ``repeat`` numbers equal pieces of a task, so that a hash can spread them."""
    schema = T.StructType(
        [
            docs.schema[key],
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
            T.StructField("repeat", T.LongType()),
            *[T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids,
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        seen: Counter[tuple] = Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                encoded = [ids + end for ids in token_bytes(tokenizer_file, rows.column(1).to_pylist())]
                owner, piece, ids = [], [], []
                for i, whole in enumerate(encoded):
                    for n, at in enumerate(range(0, len(whole), 4 * max_tokens)):
                        owner.append(i)
                        piece.append(n)
                        ids.append(whole[at : at + 4 * max_tokens])
                length = np.array([len(x) // 4 for x in ids], np.int64)
                keys, crc, repeat = rows.column(0).to_pylist(), [zlib.crc32(x) for x in ids], []
                for same in zip([keys[i] for i in owner], piece, crc):
                    repeat.append(seen[same])
                    seen[same] += 1
                columns = [
                    rows.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(np.array(piece, np.int64) * max_tokens),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                    pa.array(repeat, pa.int64()),
                ]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(key, "text").mapInArrow(cut, schema)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple:
    """The tokenizer, the same without its steps before the vocabulary, and the words known so far."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    bare = Tokenizer.from_file(path)
    bare.normalizer = normalizers.Sequence([])
    bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return Tokenizer.from_file(path), bare, {"": b""}


def encoded_words(tokenizer, bare, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.

    Words of lower-case letters alone have nothing to normalize or take apart;
    they are encoded many at a time with a mark between them.
    """
    (mark,) = tokenizer.encode(MARK, add_special_tokens=False).ids
    plain = [w for w in words if w.isalpha() and w.islower() and is_normalized("NFC", w)]
    for first in range(0, len(plain), WORDS_AT_ONCE):
        part = plain[first : first + WORDS_AT_ONCE]
        marked = [x for w in part for x in (w, MARK)]
        ids = np.array(bare.encode_batch_fast([marked], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(ids == mark)).tolist()
        whole = ids.tobytes()
        yield from zip(part, [whole[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)])
    others = list(set(words).difference(plain))
    for word, encoding in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        yield word, array("I", encoding.ids).tobytes()


def token_bytes(tokenizer_file: str, texts: list[str | None]) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers.

    The tokenizer must be one of lower-case words: it treats words between blanks
    independently, gives blanks no ids of their own, and takes letters, digits
    and signs apart.  Then each distinct word is encoded once and looked up
    afterwards.
    """
    tokenizer, bare, known = _tokenizer(tokenizer_file)
    if len(known) > CACHED_WORDS:
        known.clear()
        known[""] = b""
    words = [separate_words(t or "") for t in texts]
    new = list(set().union(*words).difference(known))
    passing: dict[str, bytes] = {}
    for word, ids in encoded_words(tokenizer, bare, new):
        (known if len(word) <= LONGEST_CACHED_WORD else passing)[word] = ids
    if passing:
        return [b"".join([known[w] if w in known else passing[w] for w in ws]) for ws in words]
    return [b"".join(map(known.__getitem__, ws)) for ws in words]


def separate_words(text: str) -> list[str]:
    """A text cut at blanks, in lower case and with points and commas apart where that leaves its ids alone.

    Then a word is the same word at a sentence's start and end.  A point stays
    with its word if other signs precede it, as signs in a row get ids together.
    """
    lower = text.lower()
    plain = text.isascii() or not CASE_DEPENDS.search(text) and is_normalized("NFC", text) and is_normalized("NFC", lower)
    if plain and not SIGNS_IN_A_ROW.search(lower):
        text = lower.replace(".", " .").replace(",", " ,")
    return text.replace("\n", " ").split(" ")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset there of each piece.

    Which lengths are left is kept as the bits of one integer, so the longest
    piece that fits a gap, or two that fill it together, is a few bit
    operations away.  ``mirrored`` holds the same bits counted from the other
    end: shifted, it lines each length up with its partner for a given sum.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    left = sum(1 << n for n, own in enumerate(waiting) if own)
    mirrored = sum(1 << (capacity - n) for n, own in enumerate(waiting) if own)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal left, mirrored
        i = waiting[n].pop()
        if not waiting[n]:
            left ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return i

    def put_back(n: int, i: int) -> None:
        nonlocal left, mirrored
        waiting[n].append(i)
        left |= 1 << n
        mirrored |= 1 << (capacity - n)

    def two_filling(most: int, more_than: int) -> tuple[int, int] | None:
        for total in range(most, more_than, -1):
            pairs = left & (mirrored >> (capacity - total))
            if pairs and total % 2 == 0 and pairs >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                pairs ^= 1 << (total // 2)
            if pairs:
                longer = pairs.bit_length() - 1
                return longer, total - longer
        return None

    number = 0
    while left:
        inside: list[tuple[int, int]] = []
        gap = capacity
        while fitting := left & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            inside.append((n, take(n)))
            gap -= n
        if gap and len(inside) > 1:
            smallest = inside[-1]
            if two := two_filling(gap + smallest[0], smallest[0]):
                put_back(*inside.pop())
                inside += [(n, take(n)) for n in two]
        at = 0
        for n, i in inside:
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset
