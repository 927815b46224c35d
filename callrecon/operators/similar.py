"""Texts one typing error apart, found without comparing all pairs.

Two texts of equal length differ in one character if they are equal without the
character at some place; a text that misses one character equals the longer one
without it.  So every text is listed under each of its forms with one character
left out, and texts meet by equal forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct (left, right) of two one-column tables where inserting, deleting or replacing exactly one character turns one text into the other.

    A form is shared by no more texts than there are characters to fill the gap,
    so no form becomes a hot key however many texts there are.
    """
    a = _forms(left, "left", longer="whole", shorter="short")
    b = _forms(right, "right", longer="short", shorter="whole")
    return a.join(b, ["kind", "form"]).where(F.col("left") != F.col("right")).select("left", "right").distinct()


def _forms(texts: DataFrame, name: str, longer: str, shorter: str) -> DataFrame:
    """Each distinct text with its forms: without the character at a place, and as the longer or shorter of two.

    The two sides name the last kinds crosswise, so that a whole text meets only shortened ones.
    """
    text = F.col(name)
    places = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(i.cast("string").alias("kind"), _without(text, i).alias("form")))
    shortened = F.transform(F.array_distinct(F.transform(places, lambda p: p["form"])), lambda f: F.struct(F.lit(longer).alias("kind"), f.alias("form")))
    whole = F.array(F.struct(F.lit(shorter).alias("kind"), text.alias("form")))
    distinct = texts.toDF(name).where(F.length(name) > 0).distinct()
    return distinct.select(name, F.inline(F.concat(places, shortened, whole)))


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))
