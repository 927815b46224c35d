"""Checklist documents written as JSON or as Python-style literals.

Agents' checklists arrive either as JSON or as the text form of a Python
dict: single-quoted strings, the bare words True / False / None and Python
escapes such as \\xa0 or \\'.  :func:`parse_document` rewrites the text token
by token into JSON and parses it into a VARIANT, all with native
expressions.  Text inside strings is never altered, so "O'Neil" survives.
NULL, '' and truncated or otherwise malformed text parse to NULL.

The item helpers read the parsed value with ``variant_get`` so JSON types
stay visible: the number 0 and the text "0" are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callrecon.functions.numbers import plain_decimal
from callrecon.functions.text import _col

# A complete string literal in either quote style (possessive, so a long
# string is consumed without backtracking).
_STRING = r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""

# Backslash escapes preceded by an even number of backslashes.
_EVEN = r"(?<!\\)((?:\\\\)*+)"

# JSON reader options: single-quoted strings are accepted, NaN is not, and strings may be as long as a row holds.
_READER_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}

# What the reports read of a document; reading it by name keeps the last value of a repeated key.
_CHECKLIST = "struct<verification: array<struct<name: variant, verified: variant, update_to: variant>>>"

# Python's own escapes as JSON writes them; a backslash before any other sign stands for itself.
_PYTHON_ESCAPES = (
    (r"\\x([0-9A-Fa-f]{2})", r"$1\\u00$2"),
    (r"\\'", r"$1\\u0027"),
    (r"\\([^\"\\/bfnrtux'])", r"$1\\\\$2"),
)

# Python's bare words and their JSON spelling.
_PYTHON_WORDS = (("True", "true"), ("False", "false"), ("None", "null"))


def _bare_word(word: str) -> str:
    """Pattern matching ``word`` outside string literals.

    ``\\G`` chains each match to the end of the previous one.  The prefix
    consumes whole strings, runs of other signs and other whole words, so a
    word inside a string is never a candidate.  It is possessive: it runs as a
    loop, however long the document.
    """
    sought = word + r"(?!\w)"
    return r"(?s)\G((?:" + _STRING[4:] + r"|[^\"'\w]++|(?!" + sought + r")\w++)*+)" + sought


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def python_literal_as_json(c: Column | str) -> Column:
    """Rewrite Python-only syntax so the lenient JSON reader accepts it.

    \\xNN escapes become \\u00NN, a backslash that starts no escape is doubled,
    and the bare words True, False and None outside strings become true, false
    and null.  Text inside strings is
    never altered, and valid JSON passes through unchanged.
    """

    def with_json_escapes(text: Column) -> Column:
        escaped = text
        for escape, instead in _PYTHON_ESCAPES:
            escaped = F.regexp_replace(escaped, _EVEN + escape, instead)
        return F.when(F.instr(text, "\\") > 0, escaped).otherwise(text)

    def with_json_word(word: str, json_word: str) -> Callable[[Column], Column]:
        return lambda t: F.when(F.instr(t, word) > 0, F.regexp_replace(t, _bare_word(word), "$1" + json_word)).otherwise(t)

    out = _once(_col(c), with_json_escapes)
    for word, json_word in _PYTHON_WORDS:
        out = _once(out, with_json_word(word, json_word))
    return out


def parse_document(c: Column | str) -> Column:
    """VARIANT of a JSON or Python-literal document; NULL when unreadable.

    A repeated key keeps its last value.  The VARIANT reader refuses such
    documents, so they are read a second time, by the names that a checklist
    has, and hold those alone.
    """

    def read(text: Column) -> Column:
        again = F.when(_complete(text, "string").isNotNull(), F.to_json(F.from_json(text, _CHECKLIST, _READER_OPTIONS)))
        return F.coalesce(_complete(text, "variant"), F.try_parse_json(again))

    return _once(python_literal_as_json(c), read)


def _complete(text: Column, kind: str) -> Column:
    """The value of a JSON text that holds nothing else, NULL otherwise.

    The reader stops after the first value and ignores what follows, so the
    text is parsed as the first element of an array that ends with the text's
    own hash.  Trailing text, even a closing bracket, keeps the hash from its
    place.
    """
    seal = F.md5(text.cast("binary"))
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), f"array<{kind}>", _READER_OPTIONS)
    # Written so the parse is referenced once: a CASE WHEN would evaluate it
    # again in its branch.
    last = (lambda a: F.try_variant_get(a[1], "$", "string")) if kind == "variant" else (lambda a: a[1])
    single = F.filter(F.array(wrapped), lambda a: (F.size(a) == 2) & (last(a) == seal))
    return F.get(F.get(single, 0), 0)


def checklist_items(doc: Column) -> Column:
    """The document's ``verification`` list as array<variant>, NULL if not a list."""
    return F.try_variant_get(doc, "$.verification", "array<variant>")


def field(item: Column, key: str) -> Column:
    """Field ``key`` of an item as VARIANT; SQL NULL when absent or not an object."""
    return F.try_variant_get(item, f"$.{key}", "variant")


_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def described(v: Column) -> Column:
    """struct(v, kind, json) of a VARIANT value, computed once for the text rules.

    ``kind`` is the value's type name ('STRING', 'BOOLEAN', 'VOID' for JSON
    null, 'BIGINT', 'OBJECT<…>', …) and ``json`` its compact JSON text.
    """
    return F.struct(v.alias("v"), F.schema_of_variant(v).alias("kind"), F.to_json(v).alias("json"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def as_text(d: Column) -> Column:
    """Strings as they are, JSON null or absent as NULL, anything else as compact JSON."""
    return F.when(d["kind"] == "STRING", F.variant_get(d["v"], "$", "string")).when(
        d["kind"] != "VOID", d["json"]
    )


def as_boolean(d: Column) -> Column:
    """Boolean value; NULL when null, absent or not a boolean."""
    return F.when(d["kind"] == "BOOLEAN", d["json"] == "true")


def _is_one_string(d: Column) -> Column:
    return (d["kind"] == "ARRAY<STRING>") & F.try_variant_get(d["v"], "$[1]", "variant").isNull()


def python_text(d: Column) -> Column:
    """Text the value prints as in Python: True / False, numbers in decimal.

    A one-string list gives that string; JSON null or absent gives NULL;
    other containers give compact JSON.
    """
    kind = d["kind"]
    return (
        F.when(kind == "STRING", F.variant_get(d["v"], "$", "string"))
        .when(kind == "BOOLEAN", F.when(d["json"] == "true", "True").otherwise("False"))
        .when(_is_number(kind), plain_decimal(F.variant_get(d["v"], "$", "string")))
        .when(_is_one_string(d), F.variant_get(d["v"], "$[0]", "string"))
        .when(kind != "VOID", d["json"])
    )


def is_falsy(d: Column) -> Column:
    """Python truthiness test: null, '', 0, false, [] and {} are falsy."""
    kind = d["kind"]
    return F.coalesce(
        (kind == "VOID")
        | d["json"].isin('""', "false", "[]", "{}")
        | (_is_number(kind) & (F.variant_get(d["v"], "$", "double") == 0)),
        F.lit(True),
    )


def updated_to_text(d: Column) -> Column:
    """Checklist correction text: falsy values and the text 'blank' give NULL."""
    text = python_text(d)
    return F.when(~is_falsy(d) & ~((d["kind"] == "STRING") & (text == "blank")), text)
