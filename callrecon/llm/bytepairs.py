"""Byte-level byte-pair encoding and decoding of whole texts.

A vocabulary is a file of ranks: each line holds a token's bytes in base64 and
its id, and lower ids merge first.  The tokenizers library does the merging.
It knows characters, not bytes, so each byte is written as one visible
character; decoding reads the characters of the tokens back as bytes.  A
character may be split over several tokens: decoding joins their bytes first,
and offsets name the whole character for each of them.

Texts are cut before white space that follows another sign, where no match of
the split pattern can continue.  Each distinct stretch is encoded once and
looked up afterwards.

Defined results: a null or empty text has no tokens; special tokens are never
read or written, so their strings are ordinary text; equal texts get equal ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stretches whose ids a Python worker remembers before it starts afresh.
CACHED_STRETCHES = 600_000
LONGEST_CACHED_STRETCH = 48
TEXTS_AT_ONCE = 1024
STRETCHES_AT_ONCE = 200

#: White space and what follows it.  Python counts the four separators \x1c to \x1f as white space, the split pattern does not.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Stretches that mean the same after a line feed.
SIMPLE = re.compile(r"[ \n]?[\S\x1c-\x1f]+")
CUT = "\0"
LETTERS = r"0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{2af}"
OTHER_SPACE = r"\t\r\f\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Texts that may not be cut before every blank and around every point and comma before it (in the syntax of Arrow's functions).
UNEVEN = rf"\x00|[{OTHER_SPACE}]|[ \n][ \n]|[ \n]\z|(?:\A|[^{LETTERS}])[.,](?:[ \n]|\z)"


def encode(text: Column, ranks_file: str, pattern: str = PATTERN) -> Column:
    """The ids of each text, as array<int>.

    ``ranks_file`` must be readable on every executor.  ``pattern`` may be any
    split pattern that puts white space only at the start of a match.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [encoded(ranks_file, pattern, texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def offsets(text: Column, ids: Column, ranks_file: str) -> Column:
    """(start, end) in characters of each token of a text, as array<struct<start: int, end: int>>."""

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def spans(texts: pa.Array, tokens: pa.Array) -> pa.Array:
        sizes = np.array([len(b) for b in _vocabulary(ranks_file)])
        found = [token_offsets(t or "", sizes[np.array(i or [], np.int64)]) for t, i in zip(texts.to_pylist(), tokens.to_pylist())]
        starts, ends = (np.concatenate([np.zeros(0, np.int32), *[f[k] for f in found]]) for k in (0, 1))
        return pa.ListArray.from_arrays(_ends([len(f[0]) for f in found]), pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], ["start", "end"]))

    return spans(text, ids)


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that the ids stand for; ids of a whole text give its UTF-8 bytes."""

    @F.arrow_udf("binary")
    def joined(tokens: pa.Array) -> pa.Array:
        table = _vocabulary(ranks_file)
        starts, data = np.cumsum([0, *map(len, table)]), np.frombuffer(b"".join(table), np.uint8)
        return pa.array([_bytes(row.values.to_numpy(), starts, data) if row.is_valid else b"" for row in tokens], pa.binary())

    return joined(ids)


def _bytes(ids: np.ndarray, starts: np.ndarray, data: np.ndarray) -> bytes:
    """The stretches of ``data`` that the ids name, one after another."""
    sizes = starts[ids + 1] - starts[ids]
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts[ids] - before, sizes) + np.arange(sizes.sum())].tobytes()


def token_offsets(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end characters of consecutive tokens of so many bytes."""
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32)
    ends = np.cumsum(sizes)
    return character[ends - sizes] - 1, character[ends - 1]


def encoded(ranks_file: str, pattern: str, texts: pa.Array) -> pa.Array:
    """The ids of each text, as lists."""
    tokenizer, sizes, known = _tokenizer(ranks_file, pattern)
    if len(known) > CACHED_STRETCHES:
        known.clear()
    stretches = cut(texts.fill_null(""))
    each = stretches.values.dictionary_encode()
    distinct = each.dictionary.to_pylist()
    passing: dict[str, bytes] = {"": b""}
    for stretch, ids in _encoded(tokenizer, sizes, [s for s in distinct if s and s not in known]):
        (known if len(stretch) <= LONGEST_CACHED_STRETCH else passing)[stretch] = ids
    found = [known[s] if s in known else passing[s] for s in distinct]
    lengths = np.array([len(ids) // 4 for ids in found], np.int64)
    ids = pa.ListArray.from_arrays(_ends(lengths), np.frombuffer(b"".join(found), "<i4")).take(each.indices)
    # The ids of a text are those from its first stretch to its last.
    return pa.ListArray.from_arrays(ids.offsets.take(stretches.offsets), ids.values)


def cut(texts: pa.Array) -> pa.Array:
    """Each text as a list of stretches that are encoded independently; some may be empty."""
    uneven = pc.match_substring_regex(texts, UNEVEN)
    marked = pc.if_else(uneven, "", texts)
    for mark in ("\n", " "):
        marked = pc.replace_substring(marked, mark, CUT + mark)
    marked = pc.binary_join_element_wise(marked, "", CUT)
    for mark in (".", ","):
        marked = pc.replace_substring(marked, mark + CUT, CUT + mark + CUT)
    even = pc.split_pattern(marked, CUT)
    if not pc.any(uneven).as_py():
        return even
    others = pa.array([STRETCH.findall(t) for t in texts.filter(uneven).to_pylist()], even.type)
    order = np.arange(len(texts))
    order[uneven.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(others))
    return pa.concat_arrays([even, others]).take(pa.array(order))


def _encoded(tokenizer, sizes: np.ndarray, stretches: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each stretch with its ids as 32-bit integers.

    One call for many costs far less than a call for each.  A line feed keeps
    them apart; as it is a token of its own there, byte counts tell whose each token is.
    """
    simple = [s for s in stretches if len(s) <= LONGEST_CACHED_STRETCH and SIMPLE.fullmatch(s)]
    for first in range(0, len(simple), STRETCHES_AT_ONCE):
        part = simple[first : first + STRETCHES_AT_ONCE]
        ids = np.array(tokenizer.encode_batch_fast(["\n".join(part)], add_special_tokens=False)[0].ids, "<i4")
        ends = np.cumsum([len(s.encode()) + 1 for s in part]) - 1
        last = np.searchsorted(np.cumsum(sizes[ids]), ends) + 1
        whole = ids.tobytes()
        yield from zip(part, [whole[4 * a : 4 * b] for a, b in zip([0, *(last + 1).tolist()], last.tolist())])
    for stretch in set(stretches).difference(simple):
        yield stretch, np.array(tokenizer.encode_batch_fast([stretch], add_special_tokens=False)[0].ids, "<i4").tobytes()


def byte_characters() -> dict[int, str]:
    """A visible character for each byte: its own where Latin-1 has one, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: str, pattern: str) -> tuple:
    """The tokenizer, the bytes in each token, and the stretches known so far."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    written = {token: token.decode("latin-1").translate(characters) for token in ranks}
    # Any two tokens merge that together are a token, those of the lowest rank first.
    merges = [
        (written[token[:i]], written[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({written[t]: rank for t, rank in ranks.items()}, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tokenizer, sizes, {}


@lru_cache(maxsize=2)
def _vocabulary(ranks_file: str) -> list[bytes]:
    """The bytes of each id, read back from the characters that its token is written in."""
    tokenizer, sizes, _ = _tokenizer(ranks_file, PATTERN)
    back = {ord(c): b for b, c in byte_characters().items()}
    return [(tokenizer.id_to_token(i) or "").translate(back).encode("latin-1") for i in range(len(sizes))]


def _ends(lengths: Sequence[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())

