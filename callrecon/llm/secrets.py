"""Find credentials in texts and confirm encoded ones by their structure.

Fixed patterns report assignments to names like ``token``, access key ids and
long hexadecimal strings.  Beyond them, any run of base64 or hexadecimal signs
may hide a key.  Such a candidate is decoded and reported only if what it
decodes to is built like one: a private key whose nested lengths add up, an
OpenSSH private key, or a signed token whose header names its algorithm.
Random-looking text and public keys are left alone.

A key may go on over lines, indented or quoted ones too, and over line breaks
written out as in JSON strings.  It ends where its own lengths say, whatever
follows it.

Defined results: a null text is empty and has no spans; very long texts are
scanned whole, in time proportional to their length; repeated rows are scanned
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.llm.spans import Span, in_order, spans_column

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: After a run's first sign: nothing encoded stands before it, or it follows a written-out line break or a key's opening line.
FIRST = r"(?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nrt].)|(?<=-----.))"
#: Runs that can be the start of a private key: a base64 sequence tag, or an OpenSSH key.
SEQUENCE_KEY = re.compile("M" + FIRST + "[A-Za-z0-9+/_-]{7}")
OPENSSH_KEY = re.compile("b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/_-]{15}")
#: Runs that can be a signed token: a JSON object and two more parts.
TOKEN = re.compile("e" + FIRST + "[yw][A-Za-z0-9+/_-]{15,}(?:=|\\r?\\n[A-Za-z0-9+/]+)*(?:\\.[A-Za-z0-9_-]+){0,2}")
#: Signs in a row, up to a key's closing line; and what lies between two such runs: line breaks, or a slash's escape.
SIGNS = re.compile(r"(?:[A-Za-z0-9+/_]|-(?!----))+")
JOINT = re.compile(r"""(?:["'\x20\t]*(?:\\*\r?\n|\\+[nr]|\\+(?=/)))+["'\x20\t]*""")
PADDING = re.compile("=*")
OPENSSH = b"openssh-key-v1\0"
HEX_SEQUENCE = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{30,}")
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
#: More than any form of private key has side by side; an RSA key of many primes has ten.
MOST_ELEMENTS = 16
REPLACEMENT = "[secret]"

#: Reads a number of bytes from a place on.
Read = Callable[[int, int], bytes]


def find_secrets(text: str) -> list[Span]:
    """All spans, in order; those of the fixed patterns always stay."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end(), True) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)]
    end, signs = 0, None
    for start in sorted(m.start() for pattern in (SEQUENCE_KEY, OPENSSH_KEY) for m in pattern.finditer(text)):
        if start < end:
            continue
        # Candidates inside the same lines share what was read of them.
        if signs is None or start >= signs.end:
            signs = EncodedLines(text, start)
        if key_end := private_key_end(signs, start):
            end = key_end
            found.append(("private_key", start, end, False))
    found += [("signed_token", m.start(), m.end(), False) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    for m in HEX_SEQUENCE.finditer(text):
        if len(m[0]) % 2 == 0 and is_private_key(partial(part_of, bytes.fromhex(m[0])), len(m[0]) // 2):
            found.append(("private_key", m.start(), m.end(), False))
    return in_order(found, KINDS)


class EncodedLines:
    """The base64 signs from ``start`` on, over as many lines as follow each other."""

    def __init__(self, text: str, start: int) -> None:
        self.text = text
        #: Where each run of signs starts in the text, and how many signs precede it.
        self.starts, self.before = [], []
        runs, held = [], 0
        m = SIGNS.match(text, start)
        while m:
            self.starts.append(m.start())
            self.before.append(held)
            runs.append(m[0])
            held += len(m[0])
            self.end = m.end()
            joint = JOINT.match(text, m.end())
            m = joint and SIGNS.match(text, joint.end())
        self.signs = "".join(runs)

    def place(self, at: int) -> int:
        """The number of signs before position ``at`` of the text."""
        run = bisect_right(self.starts, at) - 1
        return self.before[run] + at - self.starts[run]

    def end_after(self, signs: int) -> int:
        """The position in the text after so many signs and any padding."""
        run = bisect_left(self.before, signs) - 1
        return PADDING.match(self.text, self.starts[run] + signs - self.before[run]).end()

    def read(self, first: int, at: int, size: int) -> bytes:
        """``size`` bytes, or those there are, from byte ``at`` of what is encoded from sign ``first`` on."""
        group = at // 3
        signs = self.signs[first + 4 * group : first + 4 * -(-(at + size) // 3)]
        data = decoded(signs[: len(signs) - (len(signs) % 4 == 1)]) or b""
        return data[at - 3 * group : at - 3 * group + size]


def private_key_end(lines: EncodedLines, start: int) -> int | None:
    """Where the base64 private key that starts at ``start`` ends; None if there is none.

    Only the heads of a key's elements are decoded, so a false start costs the same in texts of any length.
    """
    first = lines.place(start)
    read, left = partial(lines.read, first), len(lines.signs) - first
    if lines.text[start] == "b":
        # A key that is cut off ends with its signs.
        return lines.end_after(first + min(left, (4 * openssh_length(read, left * 3 // 4) + 2) // 3))
    outer = element(read, 0)
    if not outer or outer[0] != SEQUENCE:
        return None
    # Three bytes are four signs.
    needed = (4 * outer[2] + 2) // 3
    return lines.end_after(first + needed) if needed <= left and is_private_key(read, outer[2]) else None


def decoded(text: str) -> bytes | None:
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def is_signed_token(text: str) -> bool:
    """Three parts, the first a JSON object that names a signing algorithm."""
    parts = text.split(".")
    if len(parts) != 3:
        return False
    try:
        header = json.loads(decoded(parts[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def part_of(data: bytes, at: int, size: int) -> bytes:
    return data[at : at + size]


def element(read: Read, at: int) -> tuple[int, int, int] | None:
    """The tag of the element at ``at``, and where its content starts and should end; None if its length cannot be read."""
    head = read(at, 6)
    if len(head) < 2:
        return None
    tag, length, at = head[0], head[1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or len(head) < 2 + size:
            return None
        length, at = int.from_bytes(head[2 : 2 + size]), at + size
    return tag, at, at + length


def elements(read: Read, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill the bytes from ``at`` to ``end`` exactly; None if their lengths do not add up or no key has so many."""
    found = []
    while at < end:
        part = element(read, at)
        if not part or part[2] > end or len(found) == MOST_ELEMENTS:
            return None
        found.append(part)
        at = part[2]
    return found


def openssh_length(read: Read, most: int) -> int:
    """The bytes of an OpenSSH key by its own lengths: three names, the number of keys, the public keys and the private part."""

    def number(at: int) -> int:
        return int.from_bytes(read(at, 4))

    at = len(OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    left, at = number(at) + 1, at + 4
    while left and at < most:
        left, at = left - 1, at + 4 + number(at)
    return at


def is_private_key(read: Read, length: int) -> bool:
    """One sequence of a small version number and then the key: its numbers, or an algorithm and wrapped octets."""
    outer = elements(read, 0, length)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = elements(read, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    (tag, start, end), (_, key_start, key_end) = inner[:2]
    if tag != INTEGER or end - start != 1 or read(start, 1) not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _, _ in inner[1:]]
    wrapped = tags[:2] == [SEQUENCE, OCTETS] and bool(elements(read, key_start, key_end))
    numbers = len(tags) >= 5 and set(tags) == {INTEGER}
    return wrapped or numbers or (tags[0] == OCTETS and key_end - key_start >= 16)


def secret_spans(text: Column) -> Column:
    return spans_column(text, lambda: find_secrets)


def redact(text: str) -> str:
    """The text with each stretch of overlapping secrets replaced."""
    parts, done = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with secrets in their texts replaced; texts without any are unchanged."""

    @F.arrow_udf("string")
    def clean(texts):
        import pyarrow as pa

        return pa.array([None if (t := x.as_py()) is None else redact(t) for x in texts], pa.string())

    return docs.withColumn(text, clean(text))
