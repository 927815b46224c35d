"""Quality rules learned as a decision list over text statistics.

Sequential covering: from labelled documents a rule grows condition by
condition, each a threshold on one statistic, until it covers no good
document; it is then pruned against labelled documents held back from
growing.  The documents it covers are set aside and the next rule is grown.
The list becomes one Spark conditional expression, tried in order, so anyone
can read why a document was rejected.

Statistics are plain column expressions over whole texts.  Rules are learned
on the driver from at most ``most_labelled`` labelled documents.

Defined results: a null or blank text has no words and fails the base rules;
an empty table gives an empty result;
labels without a document, or null, are ignored; without labelled documents
only the base rules decide; repeated rows are judged alike.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.llm.words import GAP, WORD
from callrecon.sources.lake import reliable_checkpoint

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MOST_LABELLED = 20_000
#: Thresholds tried per statistic, and what stops a list or a rule from growing.
THRESHOLDS = 24
MOST_RULES = 16
MOST_CONDITIONS = 4
LEAST_PRECISION = 0.8

#: Statistics that rules may test; none grows with the text's length.
RATIOS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return row[self.statistic] > self.threshold if self.above else row[self.statistic] <= self.threshold

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text and the ratios rules may test.

    Each step is a projection of its own, as arrays used twice must be built once.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    known = docs.withColumns({"__words": F.array_remove(F.split(t, GAP + "+"), ""), "__lines": lines}).withColumns(
        {
            "n_words": F.size("__words").cast("bigint"),
            "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_capitals": F.regexp_count(t, F.lit(r"\p{Lu}")).cast("bigint"),
            "n_lines": F.size("__lines").cast("bigint"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
            "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
        }
    )
    counted = _repeated_window_words(known.drop("__words", "__lines"), "__hashes", "n_repeat_words")
    return counted.withColumns({name: F.expr(ratio) for name, ratio in RATIOS.items()})


def _repeated_window_words(df: DataFrame, hashes: str, name: str) -> DataFrame:
    """``name``: words inside a window of five that occurs at least twice in the text."""
    two = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("__two", two)
    four = F.zip_with("__two", F.slice("__two", 3, F.greatest(F.size("__two"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    five = F.zip_with(four, F.slice(hashes, WINDOW_WORDS, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("__all", five)
    # Where the arrays run out, pairs hold nulls; those are no windows.
    df = df.withColumn("__windows", F.slice("__all", 1, F.greatest(F.size("__all") - (WINDOW_WORDS - 1), F.lit(0)))).drop("__all", "__two")
    # Only texts that repeat a window have any to sort; equal windows then lie side by side.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.when(repeats, F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("__placed", placed)
    following = F.slice("__placed", 2, F.size("__placed"))
    df = df.withColumn("__next", F.zip_with("__placed", following, lambda a, b: F.coalesce(a.h == b.h, F.lit(False))))
    previous = F.concat(F.array(F.lit(False)), F.slice("__next", 1, F.size("__next") - 1))
    starts = F.zip_with("__placed", F.zip_with("__next", previous, lambda a, b: a | b), lambda w, twice: F.when(twice, w.i))
    df = df.withColumn("__starts", F.sort_array(F.array_compact(starts)))
    # A window adds the words up to the next one's start, five at most.
    added = F.zip_with(
        "__starts",
        F.slice("__starts", 2, F.size("__starts")),
        lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    words = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return df.withColumn(name, F.coalesce(words, F.lit(0)).cast("bigint")).drop("__windows", "__placed", "__next", "__starts", hashes)


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def judged(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and ``kept``; ``labels`` holds the key and ``quality`` (1 good, 0 bad)."""
    rules = learned_rules(docs, labels, key, most_labelled)
    # A filter on the verdict would be pushed below the statistics and repeat them many times over;
    # Spark leaves it in place above a column that depends on the row's position.
    in_place = F.monotonically_increasing_id() >= 0
    judged = text_statistics(docs).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", in_place & ~F.col("base_failed") & ~rejected(rules))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    # Kept aside as one value, the documents' columns may have any names.
    whole = docs.select(F.struct("*").alias("__document"), key, "text")
    return judged(whole, labels, key, most_labelled).where("kept").select("__document.*")


def rejected(rules: Sequence[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, [c.column() for c in rule]), F.lit(True))
    return verdict.otherwise(F.lit(False)) if rules else F.lit(False)


def learned_rules(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_labelled: int = MOST_LABELLED, most_rules: int = MOST_RULES
) -> list[Rule]:
    """At most ``most_rules`` rules covering labelled bad documents, from a fixed sample of at most ``most_labelled`` labels.

    Of rows that repeat an id, the one with the least statistics is learned from.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("__of"), "quality")
    sample = usable.groupBy("__of").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("__of"), "__of").limit(most_labelled)
    labelled = text_statistics(docs.select(key, "text").join(F.broadcast(sample), F.col(key) == F.col("__of")))
    # Stored first: Spark would otherwise copy the statistics' long expressions into the steps that follow.
    judged = reliable_checkpoint(labelled.select("__of", "quality", base_failed().alias("failed"), *RATIOS)).where("not failed")
    one_each = judged.groupBy("__of").agg(F.min(F.struct(*[c for c in judged.columns if c != "__of"])).alias("row"))
    rows = [r.asDict() for r in one_each.select("__of", "row.*").collect()]
    rows.sort(key=lambda r: (r["__of"], *(r[name] for name in RATIOS)))
    return cover(rows, most_rules)


def cover(rows: list[dict], most_rules: int = MOST_RULES) -> list[Rule]:
    """Sequential covering of the rows with ``quality`` 0; every third row is held back for pruning."""
    growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < most_rules and any(not r["quality"] for r in growing):
        rule = _pruned(_grown(growing), pruning)
        bad, all_covered = _covered(rule, growing + pruning)
        if not rule or not all_covered or bad < LEAST_PRECISION * all_covered:
            break
        rules.append(rule)
        growing, pruning = ([r for r in part if not _holds(rule, r)] for part in (growing, pruning))
    return rules


def _holds(rule: Rule, row: dict) -> bool:
    return all(c.holds(row) for c in rule)


def _covered(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    covered = [r["quality"] for r in rows if _holds(rule, r)]
    return covered.count(0), len(covered)


def _grown(rows: list[dict]) -> Rule:
    """Conditions added one by one, each the one that gains most information on bad rows."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and rows and any(r["quality"] for r in rows):
        prior = log2(sum(not r["quality"] for r in rows) / len(rows))
        best, gain = None, 1e-9
        for name in RATIOS:
            ordered = sorted((r[name], r["quality"]) for r in rows)
            bad_until = list(accumulate((not q for _, q in ordered), initial=0))
            bad = bad_until[-1]
            for value in _thresholds(ordered):
                n = bisect_right(ordered, (value, 2))
                for above, covered, hit in ((True, len(rows) - n, bad - bad_until[n]), (False, n, bad_until[n])):
                    if hit and covered < len(rows) and hit * (log2(hit / covered) - prior) > gain:
                        best, gain = Condition(name, above, value), hit * (log2(hit / covered) - prior)
        if best is None:
            break
        rule, rows = (*rule, best), [r for r in rows if best.holds(r)]
    return rule


def _thresholds(ordered: list[tuple]) -> list[float]:
    """Midpoints between neighbouring values around evenly spaced ranks of good and of bad rows."""
    found = set()
    for quality in (0, 1):
        own = [v for v, q in ordered if q == quality]
        for i in range(THRESHOLDS + 1):
            value = own[min(len(own) - 1, i * len(own) // THRESHOLDS)] if own else 0.0
            for at in (bisect_left(ordered, (value,)), bisect_right(ordered, (value, 2))):
                if 0 < at < len(ordered):
                    found.add((ordered[at - 1][0] + ordered[at][0]) / 2)
    return sorted(found)


def _pruned(rule: Rule, rows: list[dict]) -> Rule:
    """The rule cut after the condition where it tells bad from good held-back rows best."""

    def worth(length: int) -> float:
        bad, covered = _covered(rule[:length], rows)
        return (2 * bad - covered) / covered if covered else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule
