"""Score texts for toxicity with a linear-chain conditional random field.

The field tags each word as toxic or not.  It learns from documents labelled
as a whole: words that toxic documents hold far more often than others are
tagged in toxic documents, and nothing is tagged in the rest.  Forward and
backward sums give each word's probability of being toxic in its context;
they add up to the document's score, calibrated on the same labels, and the
words above one half give the offending spans.

The field has weights for a limited vocabulary.  Away from those words every
word scores alike and far too low to be tagged, so only the words around them
are run through the field, however long the text.

It learns from at most ``most_labelled`` labelled documents, however often an id
is repeated; near-copies among them count once.  Only their different words and
the surroundings of telling words reach the driver, not their texts.

Defined results: a null or empty text gets the score of a text without toxic
words; labels that are null or not 0 or 1 are ignored; without labels every
score is below one half; repeated rows score alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.sources.lake import reliable_checkpoint

MOST_LABELLED = 4000
MOST_WORDS = 2000
#: A word is tagged if chance alone would make it as common among toxic documents less often than this.
CHANCE = 1e-5
CONTEXT = 4
STEPS = 150
WORD = re.compile(r"[^\W\d_]+")
SCORES = "struct<score: double, spans: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class Field:
    """Weights of the word itself, of the words beside it, and of a tag following another."""

    words: dict[str, int]
    own: np.ndarray
    beside: np.ndarray
    follows: np.ndarray
    calibration: np.ndarray

    def marginals(self, codes: np.ndarray) -> np.ndarray:
        """The probability of being toxic of each word in equally long stretches; code -1 lies past the end of one."""
        return forward_backward(*_scores(codes, self.own, self.beside), self.follows)[0]


def _scores(codes: np.ndarray, own: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score for being toxic, and which entries are words."""
    there = codes >= 0
    padded = np.pad(np.where(there, codes, 0), ((0, 0), (1, 1)))
    return own[padded[:, 1:-1]] + beside[padded[:, :-2]] + beside[padded[:, 2:]], there


def forward_backward(scores: np.ndarray, there: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each word's tag and expected counts of each pair of tags, (stretches, words) and (2, 2)."""
    n, length = scores.shape
    tags = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    tags[~there] = (1.0, 0.0)
    step = np.exp(follows)
    forward, backward = np.empty_like(tags), np.ones_like(tags)
    # Around a stretch nothing is toxic.
    reach = np.tile(step[0], (n, 1))
    for t in range(length):
        forward[:, t] = reach * tags[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        reach = forward[:, t] @ step
    backward[:, -1] = step[:, 0]
    for t in range(length - 2, -1, -1):
        backward[:, t] = (tags[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    both = forward * backward
    marginals = both[:, :, 1] / both.sum(axis=2)
    pairs = forward[:, :-1, :, None] * step * (tags[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return marginals, pairs.sum(axis=(0, 1))


def stretches_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches around words with weights, as places in the text and whose text, padded with -1.

    ``codes`` has a 0 for every word without weights.
    """
    known = np.flatnonzero(codes)
    if not len(known):
        return np.empty((0, 0), int), known
    first = np.concatenate([[True], np.diff(known) > 2 * CONTEXT])
    last = np.concatenate([first[1:], [True]])
    begin, end = np.maximum(known[first] - CONTEXT, 0), np.minimum(known[last] + CONTEXT + 1, len(codes))
    places = begin[:, None] + np.arange((end - begin).max())
    return np.where(places < end[:, None], places, -1), known


def probabilities(field: Field, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words run through the field and their probabilities of being toxic."""
    places, known = stretches_of(codes)
    if not len(known):
        return known, np.empty(0)
    p = field.marginals(np.where(places >= 0, codes[places], -1))
    return places[places >= 0], p[places >= 0]


def summary(p: np.ndarray) -> tuple[float, float, float]:
    """What the document's score is calibrated on: a constant, the surest word, and how many there are."""
    return 1.0, float(p.max(initial=0.0)), float(np.log1p(p.sum()))


def scored(field: Field, text: str) -> tuple[float, list[dict[str, int]]]:
    """A text's score and its toxic spans."""
    lowered = text.lower()
    words = WORD.findall(lowered)
    codes = np.fromiter(map(field.words.get, words, [0] * len(words)), np.int64, len(words)) if not field.words.keys().isdisjoint(words) else np.empty(0, int)
    places, p = probabilities(field, codes)
    toxic = set(places[p >= 0.5].tolist())
    spans: list[dict[str, int]] = []
    if toxic:
        # Lower case may change a text's length; such texts are matched again as written.
        written = lowered if len(lowered) == len(text) else text
        for i, m in enumerate(WORD.finditer(written)):
            if i in toxic:
                if i - 1 in toxic:
                    spans[-1]["end"] = m.end()
                else:
                    spans.append({"start": m.start(), "end": m.end()})
    return float(1 / (1 + np.exp(-np.dot(field.calibration, summary(p))))), spans


def toxicity(text: Column, field: Field) -> Column:
    """``score`` from 0 to 1 and the toxic ``spans`` (start, end in characters) of each text."""
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(SCORES)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([dict(zip(("score", "spans"), scored(field, t.as_py() or ""))) for t in texts], kind)

    return score(text)


def learned_field(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_labelled: int = MOST_LABELLED, most_words: int = MOST_WORDS
) -> Field:
    """A field from ``labels`` (the key and ``toxic``, 0 or 1) and their documents, a fixed sample of them.

    ``most_words`` bounds the words that it knows; the most telling ones are kept.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("__of")).agg(F.max("toxic").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("__of"), "__of").limit(most_labelled)
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), F.col(key) == F.col("__of"))
    texts = reliable_checkpoint(texts.select("__of", "toxic", "text", F.xxhash64("text").alias("__text")).distinct())
    # One text of each id comes first, so an id with many texts does not take the places of others.
    firsts = texts.groupBy(F.col("__of").alias("__id")).agg(F.min("__text").alias("__first"))
    texts = texts.join(F.broadcast(firsts), F.col("__of") == F.col("__id"))
    texts = texts.orderBy(F.col("__text") != F.col("__first"), F.xxhash64("__of", "__text"), "__of", "__text").limit(most_labelled)

    @F.arrow_udf("array<string>")
    def different_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(WORD.findall(t.as_py().lower()))) for t in texts], pa.list_(pa.string()))

    rows = sorted(texts.select("__of", "__text", "toxic", different_words("text").alias("words")).collect(), key=lambda r: r[:2])
    own = [set(r["words"]) for r in rows]
    chosen = different(own)
    toxic = np.array([rows[i]["toxic"] for i in chosen], float)
    words = {w: i + 1 for i, w in enumerate(telling_words([own[i] for i in chosen], toxic, most_words))}

    @F.arrow_udf("array<int>")
    def near_codes(texts: pa.Array) -> pa.Array:
        return pa.array([codes_near_known(t.as_py(), words) for t in texts], pa.list_(pa.int32()))

    codes = {r[:2]: np.array(r["codes"], int) for r in texts.select("__of", "__text", near_codes("text").alias("codes")).collect()}
    return fitted(words, [codes[rows[i][:2]] for i in chosen], toxic)


def codes_near_known(text: str, words: dict[str, int]) -> np.ndarray:
    """The codes of the words that are run through the field; they form the same stretches as in the whole text."""
    codes = np.array([words.get(w, 0) for w in WORD.findall(text.lower())], int)
    places, known = stretches_of(codes)
    return codes[places[places >= 0]] if len(known) else known


def different(texts: list[set[str]], hashes: int = 8) -> list[int]:
    """The places of texts that share less than half of their words with an earlier one kept."""
    seeds = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    kept, by_least = [], defaultdict(list)
    for i, words in enumerate(texts):
        if not words:
            kept.append(i)
            continue
        codes = np.array([zlib.crc32(w.encode()) for w in words], np.uint64)
        mixed = (codes ^ (seeds >> np.uint64(32))) * (seeds | np.uint64(1))
        least = [(n, int(x)) for n, x in enumerate((mixed ^ (mixed >> np.uint64(29))).min(axis=1))]
        alike = Counter(j for x in least for j in by_least[x])
        # Texts that share half of their words agree on about half of the hashes.
        if all(n < hashes // 4 + 1 or 2 * len(words & texts[j]) < len(words | texts[j]) for j, n in alike.items()):
            kept.append(i)
            for x in least:
                by_least[x].append(i)
    return kept


def telling_words(texts: list[set[str]], toxic: np.ndarray, most_words: int = MOST_WORDS) -> list[str]:
    """Words too common among toxic documents for chance, most telling first."""
    inside, everywhere = Counter(), Counter()
    for words, label in zip(texts, toxic):
        everywhere.update(words)
        if label:
            inside.update(words)
    share = toxic.mean() if len(toxic) else 0.0
    found = []
    for word, a in inside.items():
        n = everywhere[word]
        # Most words are no more common than expected; only the others need the exact tail.
        if a >= 3 and a > 2 * share * n:
            chance = _chance_of_more(a, n, share)
            if chance < CHANCE:
                found.append((chance, -a, word))
    return [word for _, _, word in sorted(found)[:most_words]]


def _chance_of_more(a: int, n: int, share: float) -> float:
    """How likely at least ``a`` of ``n`` documents are toxic if each is with probability ``share``; ``a`` must be above the expected number."""
    term = exp(lgamma(n + 1) - lgamma(a + 1) - lgamma(n - a + 1) + a * log(share) + (n - a) * log1p(-share))
    total = 0.0
    # Terms fall from here on; those left out are too small for a float to tell.
    while term > total * 1e-17:
        total += term
        term *= (n - a) / (a + 1) * share / (1 - share)
        a += 1
    return total


def fitted(words: dict[str, int], codes: list[np.ndarray], toxic: np.ndarray) -> Field:
    """Weights by gradient ascent on the likelihood of the tags, then the calibration of document scores."""
    stretches, tags = [], []
    for own, label in zip(codes, toxic):
        for places in stretches_of(own)[0]:
            # Long stretches teach in parts.
            for part in np.array_split(places[places >= 0], 1 + len(places) // 32):
                stretches.append(own[part])
                tags.append((own[part] > 0) * label)
    own, beside, follows = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros((2, 2))
    own[0] = -6.0
    if stretches:
        longest = max(map(len, stretches))
        seen = np.stack([np.pad(s, (0, longest - len(s)), constant_values=-1) for s in stretches])
        truth = np.stack([np.pad(t, (0, longest - len(t))) for t in tags]).astype(float)
        own, beside, follows = _ascent(seen, truth, own, beside, follows)
    field = Field(words, own, beside, follows, np.zeros(3))
    x = np.array([summary(probabilities(field, c)[1]) for c in codes]).reshape(-1, 3)
    return Field(words, own, beside, follows, calibrated(x, toxic))


def _ascent(seen: np.ndarray, truth: np.ndarray, own: np.ndarray, beside: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, ...]:
    there = seen >= 0
    codes = np.where(there, seen, 0)
    left, right = np.pad(codes, ((0, 0), (1, 0)))[:, :-1], np.pad(codes, ((0, 0), (0, 1)))[:, 1:]
    t = truth.astype(int)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (t[:, :-1].ravel(), t[:, 1:].ravel()), 1)
    weights = [own.copy(), beside.copy(), follows.copy()]
    speed = [np.zeros_like(w) for w in weights]
    for _ in range(STEPS):
        p, expected = forward_backward(*_scores(seen, weights[0], weights[1]), weights[2])
        off = np.where(there, truth - p, 0.0).ravel()
        count = lambda at: np.bincount(at.ravel(), off, len(own))
        slopes = [count(codes), count(left) + count(right), pairs - expected]
        slopes[1][0] = 0.0
        for i, slope in enumerate(slopes):
            slope = slope - 0.1 * weights[i]
            # Steps shrink where slopes have been steep, so rare and common words learn alike.
            speed[i] += slope**2
            weights[i] += 0.5 * slope / np.sqrt(speed[i] + 1e-9)
    return tuple(weights)


def calibrated(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of the summaries, by Newton steps with a small penalty."""
    weights = np.zeros(x.shape[1])
    if not len(toxic):
        # Without labels nothing is called toxic.
        weights[0] = -1.0
        return weights
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (toxic - p) - 0.05 * weights)
    return weights


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: every fifth, by the hash of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0
