"""Find personal data with fixed patterns and a semi-Markov random field.

Fixed patterns report e-mail addresses, network addresses, card and phone
numbers in their usual forms.  Other forms (a phone number without its country
code, a card number with dots) are found by a semi-Markov conditional random
field: it scores whole candidate segments by features of the whole span, such
as its shape, its number of digits and whether its check digit is right, and
dynamic programming over segments of bounded length chooses boundaries and
kinds together.

The field only looks at stretches around digits and ``@``.  It learns from a
fixed sample of at most ``most_stretches`` stretches of the data, labelled by
the fixed patterns; each also teaches through copies with a part left out or
written otherwise, and through broken copies that are no personal data.  What
the data itself holds in such another form has no label: it may well be
personal data that the fixed patterns miss.  Half of the sample is kept for
stretches with personal data, in equal shares for each kind, however rare.

Defined results: a null text is empty and has no spans; very long texts are
scanned whole; without any stretch to learn from nothing is added; repeated
rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callrecon.llm.spans import Span, in_order, spans_column
from callrecon.sources.lake import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")
MOST_STRETCHES = 2000
LONGEST_TAUGHT = 160
MOST_ATOMS = 24
EPOCHS = 8
LEAST_PROBABILITY = 0.9

LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TRIGGER = re.compile(r"[0-9@]")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\S")

Weights = dict[str, float]
#: First and last atom (exclusive) and kind of a segment.
Segment = tuple[int, int, str]


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(number: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(number))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and without overlaps within a kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        # The leftmost match starts where the run of signs before the @ does, or where the last match ended.
        start = at
        while start > free and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append(("email", start, m.end(), True))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        found += [("ip", *m.span(), True) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
        found += [("card", *m.span(), True) for m in CARD.finditer(text) if 12 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
        found += [("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return in_order(found, KINDS)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of words, one blank apart, that hold a digit or an ``@``."""
    m = TRIGGER.search(text)
    while m:
        start = end = m.start()
        while start and not text[start - 1].isspace():
            start -= 1
        while True:
            while end < len(text) and not text[end].isspace():
                end += 1
            following = end + 1
            while following < len(text) and not text[following].isspace():
                following += 1
            if not TRIGGER.search(text, end + 1, following):
                break
            end = following
        yield start, end
        m = TRIGGER.search(text, end)


def segment_features(text: str) -> tuple[str, ...]:
    """Features of a whole candidate segment, none of them about single atoms."""
    number = digits(text)
    shape = re.sub(r"[^\W\d_]+", "w", re.sub(r"[0-9]", "0", text))
    groups = re.findall(r"[0-9]+", text)
    return (
        "any",
        f"shape {shape}" if "@" not in text else f"address {text.count('@')} {bool(DOMAIN.search(text))}",
        f"digits {len(number)}" if "@" not in text else "digits any",
        f"groups {len(groups)}" if "@" not in text else "groups any",
        f"signs {''.join(sorted(set(re.sub(r'[^\W_]', '', text))))}",
        f"check {len(number) >= 12 and passes_luhn(number)}",
        f"octets {bool(IP.fullmatch(text)) and all(int(g[-4:]) <= 255 and len(g) < 4 for g in groups)}",
    )


def candidates(text: str, atoms: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Segments that can be personal data at all: an address, or a number without letters."""
    for i, (start, _) in enumerate(atoms):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        count, letters, at = 0, False, False
        for j in range(i, min(len(atoms), i + MOST_ATOMS)):
            a, b = atoms[j]
            count += (b - a) * text[a].isdigit()
            letters |= text[a].isalpha()
            at |= text[a] == "@"
            if text[a].isalnum() and (at and j > i + 1 or not letters and 7 <= count <= 19):
                yield i, j + 1


def separate_parts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches cut wherever no candidate segment crosses, which leaves the best segments and their probabilities alone."""
    for start, end in stretches(text):
        atoms = [(start + m.start(), start + m.end()) for m in ATOM.finditer(text[start:end])]
        first = reach = 0
        for i, j in candidates(text, atoms):
            if i >= reach > 0:
                yield atoms[first][0], atoms[reach - 1][1]
            if i >= reach:
                first = i
            reach = max(reach, j)
        if reach:
            yield atoms[first][0], atoms[reach - 1][1]


class Lattice:
    """The candidate segments of one stretch; atoms outside a segment are segments of their own with score 0."""

    def __init__(self, text: str):
        self.text = text
        self.atoms = [m.span() for m in ATOM.finditer(text)]
        self.segments = []
        same: dict = {}  # segments are many, different features few
        for i, j in candidates(text, self.atoms):
            features = segment_features(text[self.atoms[i][0] : self.atoms[j - 1][1]])
            self.segments.append((i, j, same.setdefault(features, features)))

    def probabilities(self, weights: Weights) -> dict[Segment, float]:
        """The marginal probability of each segment with each kind, by forward and backward sums."""
        n = len(self.atoms)
        scored = [(i, j, kind, sum(weights.get(f"{kind} {f}", 0.0) for f in features)) for i, j, features in self.segments for kind in KINDS]
        ending, starting = defaultdict(list), defaultdict(list)
        for s in scored:
            ending[s[1]].append(s)
            starting[s[0]].append(s)
        before, after = [0.0] * (n + 1), [0.0] * (n + 1)
        for at in range(1, n + 1):
            before[at] = _log_sum([before[at - 1], *(before[i] + score for i, _, _, score in ending[at])])
        for at in range(n - 1, -1, -1):
            after[at] = _log_sum([after[at + 1], *(after[j] + score for _, j, _, score in starting[at])])
        return {(i, j, kind): exp(before[i] + score + after[j] - before[n]) for i, j, kind, score in scored}

    def best(self, weights: Weights) -> list[Segment]:
        """The most probable segmentation, found left to right."""
        ending = defaultdict(list)
        for i, j, features in self.segments:
            ending[j].append((i, features))
        best: list[tuple[float, Segment | None]] = [(0.0, None)]
        for at in range(1, len(self.atoms) + 1):
            choice = (best[at - 1][0], None)
            for i, features in ending[at]:
                for kind in KINDS:
                    score = best[i][0] + sum(weights.get(f"{kind} {f}", 0.0) for f in features)
                    if score > choice[0]:
                        choice = (score, (i, at, kind))
            best.append(choice)
        found, at = [], len(self.atoms)
        while at:
            segment = best[at][1]
            if segment:
                found.append(segment)
            at = segment[0] if segment else at - 1
        return found[::-1]

    def span(self, segment: Segment) -> tuple[int, int]:
        return self.atoms[segment[0]][0], self.atoms[segment[1] - 1][1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


def lessons(stretch: str) -> Iterator[tuple[str, set[tuple[str, int, int]]]]:
    """A stretch with the spans in it, and its copies in other and in broken forms."""
    taken, gold = 0, set()
    for kind, start, end, _ in sorted(base_spans(stretch), key=lambda s: (s[1], -s[2])):
        if start >= taken:
            gold.add((kind, start, end))
            taken = end
    yield stretch, gold
    for kind, start, end in gold:
        span = stretch[start:end]
        if kind == "phone" and (m := re.match(r"\+[0-9]{1,3}[ .-]?(?=[(0-9])", span)) and len(digits(span[m.end() :])) >= 10:
            short = span[m.end() :]
            yield short, {("phone", 0, len(short))}
            yield short[: len(short) // 2 + 1], set()
        if kind == "card":
            number = digits(span)
            dotted = ".".join(re.findall(".{1,4}", number))
            yield dotted, {("card", 0, len(dotted))}
            broken = number[:-1] + str((int(number[-1]) + 1) % 10)
            yield broken, set()
            yield broken[:10], set()
            yield ".".join(re.findall(".{1,4}", broken)), set()
        if kind == "ip":
            yield "999." + span.split(".", 1)[1], set()


def form(text: str) -> tuple[int, ...]:
    """What a number keeps under other signs: the lengths of its groups of digits, and whether a long one's check digit is right."""
    number = digits(text)
    return (*map(len, re.findall(r"[0-9]+", text)), len(number) >= 12 and passes_luhn(number))


def unlabelled(lattice: Lattice, gold: set[tuple[str, int, int]], forms: set[tuple[int, ...]]) -> set[tuple[int, int]]:
    """Segments that may be personal data in one of the other ``forms``, and those that overlap them."""
    places = {(i, j): lattice.span((i, j, "")) for i, j, _ in lattice.segments}
    free = [(i, j) for (i, j), (a, b) in places.items() if all(b <= x or a >= y for _, x, y in gold)]
    possible = [(i, j) for i, j in free if form(lattice.text[slice(*places[i, j])]) in forms]
    return {(i, j) for i, j in places if any(i < y and j > x for x, y in possible)} if possible else set()


def learned_weights(examples: list[str]) -> Weights:
    """Weights that make the labelled segments probable, by gradient steps on one stretch after another."""
    written = [list(lessons(text)) for text in examples]
    forms = {form(copy) for _, *copies in written for copy, gold in copies if gold}
    taught = []
    for own in written:
        for n, (copy, gold) in enumerate(own):
            lattice = Lattice(copy)
            # Copies are labelled in full; only what the data holds can be missing a label.
            unsure = unlabelled(lattice, gold, forms) if n == 0 else set()
            if len(unsure) < len(lattice.segments):
                taught.append((lattice, gold, unsure))
    weights: Weights = defaultdict(float)
    for epoch in range(EPOCHS):
        rate = 0.5 / (1 + epoch)
        for lattice, gold, unsure in taught:
            features = {(i, j): f for i, j, f in lattice.segments}
            for segment, p in lattice.probabilities(weights).items():
                if segment[:2] in unsure:
                    continue
                step = rate * (((segment[2], *lattice.span(segment)) in gold) - p)
                if abs(step) > 1e-4:
                    for f in features[segment[:2]]:
                        weights[f"{segment[2]} {f}"] += step
    return dict(weights)


def find_personal(text: str, weights: Weights) -> list[Span]:
    """The fixed patterns' spans, and segments the field is sure of that overlap none of them."""
    found = base_spans(text)
    added: list[Span] = []
    for start, end in separate_parts(text) if weights else ():
        taken = [(a - start, b - start) for _, a, b, _ in found if a < end and b > start]
        lattice = Lattice(text[start:end])
        if not lattice.segments or _all_taken(lattice, taken):
            continue
        probable = None
        for segment in lattice.best(weights):
            a, b = lattice.span(segment)
            if all(b <= x or a >= y for x, y in taken):
                probable = probable or lattice.probabilities(weights)
                if probable[segment] >= LEAST_PROBABILITY:
                    added.append((segment[2], start + a, start + b, False))
    return in_order(found + added, KINDS) if added else found


def _all_taken(lattice: Lattice, taken: list[tuple[int, int]]) -> bool:
    """Whether every candidate overlaps a span found already."""
    return all(any(lattice.atoms[i][0] < y and lattice.atoms[j - 1][1] > x for x, y in taken) for i, j, _ in lattice.segments)


def sampled_stretches(docs: DataFrame, text: str = "text", most: int = MOST_STRETCHES) -> list[str]:
    """Different stretches of all texts, those with the least hashes among the ones that hold each kind, and among the rest."""
    shares = {kind: most // (2 * len(KINDS)) for kind in KINDS} | {"": most // 2}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, set[tuple[int, str]]] = {kind: set() for kind in shares}
        for batch in batches:
            for stretch in {t[a:b] for t in batch.column(0).to_pylist() if t for a, b in stretches(t) if b - a <= LONGEST_TAUGHT}:
                for kind in {s[0] for s in base_spans(stretch)} or {""}:
                    least[kind].add((zlib.crc32(stretch.encode()), stretch))
            least = {kind: set(sorted(own)[: shares[kind]]) for kind, own in least.items()}
        rows = [(kind, *x) for kind, own in least.items() for x in sorted(own)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("kind", pa.string()), ("hash", pa.int64()), ("stretch", pa.string())])
    every = reliable_checkpoint(docs.select(text).mapInArrow(found, "kind string, hash long, stretch string").distinct())
    chosen = [every.where(F.col("kind") == kind).orderBy("hash", "stretch").limit(share) for kind, share in shares.items()]
    return sorted({r["stretch"] for own in chosen for r in own.collect()}, key=lambda s: (zlib.crc32(s.encode()), s))


def personal_spans(docs: DataFrame, text: str = "text", most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``docs`` with the ``spans`` of personal data in each text; a column of that name is replaced."""
    weights = learned_weights(sampled_stretches(docs, text, most_stretches))
    return docs.withColumn("spans", spans_column(F.col(text), lambda: lambda t: find_personal(t, weights)))
