"""Long-to-wide pivots and checklist documents flattened into columns.

Both operators widen a table by data-dependent names.  The names are either
given explicitly or discovered with one small distinct-values job; only the
names, which the result's schema holds anyway, reach the driver, never
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.functions import documents as D
from callrecon.functions.text import column_name
from callrecon.operators.columns import in_enough_tasks
from callrecon.sources.lake import reliable_checkpoint


class DuplicateEntryError(ValueError):
    """A (key, name) pair holds more than one value under the "error" policy."""


def collect_names(values: DataFrame) -> list:
    """The distinct values of a one-column DataFrame: names of the result's columns."""
    return [r[0] for r in values.distinct().collect()]


def widen(
    df: DataFrame,
    key: str,
    name: str,
    value: str,
    names: Sequence[str],
    order_by: str | None = None,
    on_duplicate: str = "error",
) -> DataFrame:
    """One row per ``key``, one column per entry of ``names`` (in that order).

    A missing (key, name) pair is NULL.  A repeated pair raises under
    ``on_duplicate="error"``; under ``"latest"`` the value of the row with the
    greatest ``order_by`` wins, even when that value is NULL.

    Runs as two aggregations: per (key, name), partially aggregated before
    its shuffle, then the pivot per key over the reduced rows.
    """
    if on_duplicate not in ("error", "latest"):
        raise ValueError("on_duplicate must be 'error' or 'latest'")
    if on_duplicate == "latest" and order_by is None:
        raise ValueError("on_duplicate='latest' needs order_by")
    pairs = df.groupBy(key, name).agg(
        (F.max_by(F.col(value), F.col(order_by)) if order_by else F.first(value)).alias("__v"),
        F.count(F.lit(1)).alias("__n"),
    )
    if on_duplicate == "error":
        msg = F.concat(F.lit("repeated entry for key "), F.col(key).cast("string"), F.lit(" and name "), F.col(name).cast("string"))
        pairs = pairs.withColumn("__v", F.when(F.col("__n") > 1, F.raise_error(msg).cast("string")).otherwise(F.col("__v")))
    wide = pairs.groupBy(key).pivot(name, list(names)).agg(F.first("__v"))
    return wide.select(key, *[F.col(f"`{n}`") for n in names])


# -- checklist documents ----------------------------------------------------
#
# Array lambdas are evaluated without code generation, so the per-item work
# is staged: the document is parsed once, each item's fields are described
# once (type name and JSON text), and the text rules then read those
# descriptions instead of re-inspecting the VARIANT values.

ITEMS = "__items"


def with_checklist_items(df: DataFrame, column: str, out: str = ITEMS) -> DataFrame:
    """Add ``out``: the checklist items of document ``column``, NULL when unreadable.

    Each item is a struct of ``name`` (text), ``complete`` (name, verified
    and update_to all present), ``verified`` (boolean), ``verified_status``
    ('True' / 'False' / NULL, as Python prints it), ``update_to`` (compact
    text) and ``updated_to`` (the correction text, NULL when falsy or
    'blank').
    """
    doc = df.withColumn(out, D.checklist_items(D.parse_document(F.col(column))))
    fields = doc.withColumn(
        out,
        F.transform(
            F.col(out),
            lambda x: F.struct(
                D.described(D.field(x, "name")).alias("n"),
                D.described(D.field(x, "verified")).alias("v"),
                D.described(D.field(x, "update_to")).alias("u"),
            ),
        ),
    )
    return fields.withColumn(
        out,
        F.transform(
            F.col(out),
            lambda s: F.struct(
                D.as_text(s["n"]).alias("name"),
                (s["n"]["v"].isNotNull() & s["v"]["v"].isNotNull() & s["u"]["v"].isNotNull()).alias("complete"),
                D.as_boolean(s["v"]).alias("verified"),
                D.python_text(s["v"]).alias("verified_status"),
                D.as_text(s["u"]).alias("update_to"),
                D.updated_to_text(s["u"]).alias("updated_to"),
            ),
        ),
    )


def usable(items: Column) -> Column:
    """True when the list exists and every item is complete."""
    return F.coalesce(items.isNotNull() & F.forall(items, lambda x: x["complete"]), F.lit(False))


def last_item(items: Column, name: str) -> Column:
    """The last item called ``name`` (a repeated name keeps its last item)."""
    return F.try_element_at(F.filter(items, lambda x: x["name"] == F.lit(name)), F.lit(-1))


def distinct_items(items: Column) -> Column:
    """Items with repeated names reduced to the last one, in list order."""
    return F.filter(
        items,
        lambda x, i: ~F.exists(F.slice(items, i + 2, F.greatest(F.size(items), F.lit(1))), lambda y: y["name"] == x["name"]),
    )


def checklist_column(item_name: str, part: str) -> str:
    """Column name of one checklist value, cleaned to a safe identifier."""
    return column_name(f"checklist_{item_name}_{part}")


def usable_items(df: DataFrame, column: str, out: str = ITEMS) -> DataFrame:
    """``df`` with ``out`` holding the items of usable documents only (else NULL)."""
    staged = with_checklist_items(df, column, out)
    return staged.withColumn(out, F.when(usable(F.col(out)), F.col(out)))


def stored_items(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """``key`` and the items of each usable document, parsed once and stored.

    Names, columns and rates are all read from it, so no later step parses again
    or carries the documents along.
    """
    needed = F.transform(F.col(ITEMS), lambda x: F.struct(*[x[c].alias(c) for c in ("name", "verified_status", "updated_to")]))
    return reliable_checkpoint(usable_items(in_enough_tasks(df.select(key, column)), column).select(key, needed.alias(ITEMS)))


def checklist_names(items: DataFrame, required: Sequence[str] = (), preferred: Sequence[str] = ()) -> list[str]:
    """Item names found in ``stored_items``, ordered for reporting.

    ``required`` names always come first; ``preferred`` names follow when
    found, then any other found names in sorted order.
    """
    found = {n for n in collect_names(items.select(F.explode(F.col(ITEMS)["name"]))) if n is not None}
    ordered = list(required)
    ordered += [n for n in preferred if n in found and n not in ordered]
    ordered += sorted(n for n in found if n not in ordered)
    return ordered


def checklist_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Two text columns per checklist item name in place of the items.

    ``checklist_<name>_verified_status`` reads 'True', 'False' or NULL;
    ``checklist_<name>_updated_to`` is the correction text, NULL for falsy
    values (null, '', 0, false, [], {}) and for the text 'blank', and a
    one-string list gives that string.  Column names clashing after cleaning are
    an error.
    """
    keep = [c for c in df.columns if c != ITEMS]
    out_names = [checklist_column(n, part) for n in names for part in ("verified_status", "updated_to")]
    clashes = sorted({c for c in out_names if out_names.count(c) > 1 or c in keep})
    if clashes:
        raise ValueError(f"checklist column names clash: {clashes}")
    picked = df.select(*keep, *[last_item(F.col(ITEMS), n).alias(f"__it{i}") for i, n in enumerate(names)])
    cols = []
    for i, n in enumerate(names):
        cols.append(F.col(f"__it{i}")["verified_status"].alias(checklist_column(n, "verified_status")))
        cols.append(F.col(f"__it{i}")["updated_to"].alias(checklist_column(n, "updated_to")))
    return picked.select(*keep, *cols)


def flatten_checklist(df: DataFrame, column: str, names: Sequence[str], drop: bool = True) -> DataFrame:
    """``checklist_values`` of the documents in ``column``, which is dropped.

    Values exist only when the document parses, ``verification`` is a list and
    every item has name, verified and update_to.
    """
    staged = usable_items(df, column)
    return checklist_values(staged.drop(column) if drop else staged, names)


def checklist_rows(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """One row per element of each readable document's verification list.

    Columns: ``key``, ``position`` (1-based), ``name``, ``verified``
    (boolean, NULL when null, absent or not boolean) and ``update_to``
    (strings as they are, NULL when null or absent, other values as compact
    JSON).
    """
    staged = with_checklist_items(df.select(key, column), column)
    exploded = staged.select(F.col(key), F.posexplode_outer(F.col(ITEMS)).alias("__pos", "__item")).filter(
        F.col("__pos").isNotNull()
    )
    x = F.col("__item")
    return exploded.select(
        F.col(key),
        (F.col("__pos") + 1).cast("int").alias("position"),
        x["name"].alias("name"),
        x["verified"].alias("verified"),
        x["update_to"].alias("update_to"),
    )
