"""Text rules for phones, names, statuses, countries and serial numbers."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Python's str.strip set, which is
# wider than the spaces F.trim removes).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner runs stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def digits_only(c: Column | str) -> Column:
    """Keep only digit characters; NULL or digit-free text gives ''.

    No country-code logic: '0712…' stays '0712…' and a trailing '.0' keeps
    its 0.  Idempotent.
    """
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"(?U)\D", "")


def strip_leading_plus(c: Column | str) -> Column:
    """Remove one leading '+'; everything else is unchanged."""
    return F.regexp_replace(_col(c), r"^\+", "")


def split_name(c: Column | str) -> tuple[Column, Column]:
    """Split at the first space character, without trimming.

    Returns (first, last); without a space ``last`` is NULL, and a NULL name
    gives two NULLs.  ' Ann' gives ('', 'Ann'), 'A  B' gives ('A', ' B').
    """
    parts = F.split(_col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed first and last name joined by a space; never NULL."""
    joined = F.concat_ws(
        " ",
        strip(F.coalesce(_col(first), F.lit(""))),
        strip(F.coalesce(_col(last), F.lit(""))),
    )
    return strip(joined)


def blank_if_null(c: Column | str) -> Column:
    """NULL becomes '', then both ends are trimmed."""
    return strip(F.coalesce(_col(c), F.lit("")))


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A literal map expression built from a Python dict."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` pass unchanged."""
    c = _col(c)
    return F.coalesce(F.try_element_at(literal_map(mapping), c), c)


def standardize(c: Column | str, vocabulary: Mapping[str, str]) -> Column:
    """Trim, upper-case and map through ``vocabulary``; anything else is NULL."""
    return F.try_element_at(literal_map(vocabulary), F.upper(strip(_col(c))))


def standard_country(c: Column | str, recodes: Mapping[str, str], vocabulary: Mapping[str, str]) -> Column:
    """Country rule: case-sensitive recodes first, then the vocabulary."""
    return standardize(recode(c, recodes), vocabulary)


def normalize_status(c: Column | str, recodes: Mapping[str, str]) -> Column:
    """Upper-case, NULL to '', trim, then whole-value recodes; never NULL."""
    return recode(blank_if_null(F.upper(_col(c))), recodes)


def clean_id_text(c: Column | str) -> Column:
    """NULL becomes '' and a final '.0' is removed."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"\.0$", "")


def prefix_before(c: Column | str, sep: str = "-") -> Column:
    """Trimmed text before the first ``sep``; unchanged when there is none."""
    c = _col(c)
    return F.when(F.instr(c, sep) > 0, strip(F.substring_index(c, sep, 1))).otherwise(c)


def recorded_serial(c: Column | str) -> Column:
    """Recorded serial: NULL to '', trim, then cut a suffix after a hyphen.

    Case is kept: 'ab12-KE' gives 'ab12', '-X' gives ''.  Never NULL.
    """
    return prefix_before(blank_if_null(c), "-")


def contains_any(c: Column | str, keywords: Iterable[str]) -> Column:
    c = _col(c)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | (F.instr(c, k) > 0)
    return cond


def blank_if_contains(c: Column | str, keywords: Iterable[str]) -> Column:
    """'' when the text holds any keyword as a substring, else unchanged."""
    c = _col(c)
    return F.when(contains_any(c, keywords), F.lit("")).otherwise(c)


def clean_serial(c: Column | str, keywords: Iterable[str]) -> Column:
    """Turn free-text call-centre serials into space-separated A-Z0-9 tokens.

    Steps: NULL gives ''; upper-case and trim; '' when a blocked keyword
    occurs anywhere; ',', '&', '/' and the letters AND become spaces; the
    word SN and the colons or spaces after it are deleted; anything outside
    A-Z, 0-9 and space becomes a space; blank runs collapse and the ends are
    trimmed.  The result holds only A-Z, 0-9 and single inner spaces.
    """
    c = _col(c)
    v = strip(F.upper(c))
    v = blank_if_contains(v, keywords)
    v = F.regexp_replace(v, r"[,&/]|AND", " ")
    v = F.regexp_replace(v, r"(?U)\bSN\b[: ]*", "")
    v = F.regexp_replace(v, r"[^A-Z0-9 ]", " ")
    v = F.regexp_replace(v, r" +", " ")
    v = strip(v)
    return F.when(c.isNull(), F.lit("")).otherwise(v)


def sheet_serial(c: Column | str, keywords: Iterable[str]) -> Column:
    """Call-centre serial as the sheet stores it: blank-filled, trimmed, cleaned."""
    return clean_serial(F.upper(blank_if_null(c)), keywords)


def nullify_token(c: Column | str, token: str = "blank") -> Column:
    """A cell equal to ``token`` (exactly) becomes NULL."""
    return F.nullif(_col(c), F.lit(token))


# A whole cell of the form ['…'] (greedy inner text, no line break).
_LIST_LITERAL = r"^\['(.*)'\]\z"


def unwrap_list_literal(c: Column | str) -> Column:
    """"['x']" gives 'x'; greedy, so "['a', 'b']" gives "a', 'b"."""
    c = _col(c)
    return F.when(c.rlike(_LIST_LITERAL), F.regexp_extract(c, _LIST_LITERAL, 1)).otherwise(c)


def clean_answer(c: Column | str) -> Column:
    """Stored answer cleanup: exact 'blank' to NULL, then unwrap list literals."""
    return unwrap_list_literal(nullify_token(c, "blank"))


# A string in single or double quotes, which a backslash may escape inside; and a list of such strings.
_QUOTED = r"""(?s:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_QUOTED_LIST = rf"(?U)^\s*+\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?+\]\s*+\z"


def answer_options(c: Column | str) -> Column:
    """The distinct choices in a stored answer, trimmed and in lower case.

    "['Wood', 'Charcoal']" holds two; any text that is no list of quoted strings
    is one.  Blank choices and the placeholder 'blank' are none, and so is NULL.
    """
    c = _col(c)
    quoted = F.transform(F.regexp_extract_all(c, F.lit(_QUOTED), F.lit(0)), lambda q: F.substring(q, F.lit(2), F.length(q) - 2))
    listed = F.transform(quoted, lambda q: F.regexp_replace(q, r"""\\(['"\\])""", "$1"))
    options = F.transform(F.when(c.rlike(_QUOTED_LIST), listed).otherwise(F.array(c)), lambda o: F.lower(strip(o)))
    return F.array_distinct(F.filter(options, lambda o: ~o.isin("", "blank")))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_answer_sql(name: str) -> str:
    """:func:`clean_answer` of column ``name`` as SQL text.

    Used to clean many columns in one projection: each column costs one
    expression parse instead of one remote call per function.
    """
    c = "`" + name.replace("`", "``") + "`"
    pattern = _sql_string(_LIST_LITERAL)
    return (
        f"CASE WHEN {c} = 'blank' THEN NULL "
        f"WHEN {c} RLIKE {pattern} THEN regexp_extract({c}, {pattern}, 1) "
        f"ELSE {c} END AS {c}"
    )


def column_name_expr(c: Column | str) -> Column:
    """Safe column name from free text, as a Spark expression.

    Lower-case, each space character to '_', then delete every character that
    is neither a letter, a digit, '_' nor white space.  No trimming or
    collapsing; accented letters stay, accents standing alone go.
    """
    v = F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))
    return F.regexp_replace(v, r"(?U)[^\p{L}\p{N}_\s]", "")


_NAME_DROP = re.compile(r"[^\w\s]")


def column_name(text: str) -> str:
    """Python twin of :func:`column_name_expr`, for names known on the driver."""
    return _NAME_DROP.sub("", text.lower().replace(" ", "_"))


_NON_ASCII_NAME = re.compile(r"[^a-z0-9_]")


def ascii_column_name(text: str) -> str:
    """:func:`column_name` with accents folded to base letters.

    The result holds only a-z, 0-9 and '_', so it is safe in any SQL DDL:
    'Combien de repas préparez-vous par jour ?' gives
    'combien_de_repas_preparezvous_par_jour_'.
    """
    name = column_name(text)
    folded = unicodedata.normalize("NFKD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    return _NON_ASCII_NAME.sub("", folded.lower())


def phone_shape(c: Column | str) -> Column:
    """Shape class of a stored phone text, nothing trimmed first.

    'null', 'empty', 'no_digits', 'plus_digits' ('+' then only digits),
    'digits' (only digits, not starting with 0), 'local' (only digits,
    starting with 0) or 'other'.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(~c.rlike(r"(?U)\d"), "no_digits")
        .when(c.rlike(r"^\+[0-9]+\z"), "plus_digits")
        .when(c.rlike(r"^[1-9][0-9]*\z"), "digits")
        .when(c.rlike(r"^0[0-9]*\z"), "local")
        .otherwise("other")
    )
