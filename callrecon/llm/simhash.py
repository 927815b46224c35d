"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Fingerprints that differ in few bits link their texts, and linked
texts form groups.

Links are found by joining binary tries of fingerprints with themselves: node
pairs are traversed together from the root, their differing bits accumulate,
and a pair is dropped once it exceeds the distance.  To spread that over a
cluster, the 64 bits are cut into blocks, two more than may differ, so any
linked pair agrees on some two blocks; each fingerprint joins one trie per
choice of two blocks, whose nodes above the remaining bits must agree.  Inside
a trie, pairs of nodes already known to be one group are dropped too, so
thousands of mutual near-copies cost no more than their number of members,
and a trie reports one link per member, not one per pair.

Equal fingerprints are one trie leaf, however many texts have them.

Defined results: a null or blank text has fingerprint zero and links like any
other; a text shorter than a shingle is one shingle; repeated rows share a
group; a null key never names a group unless all keys in it are null; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callrecon.operators.graph import connected_components
from callrecon.sources.lake import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Trie node pairs looked at in one step, and leaves joined in one go unless one trie has more.
PAIRS_AT_ONCE = 1 << 16
LEAVES_AT_ONCE = 1 << 17


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key, ``fingerprint`` (signed 64-bit) and ``component_id``, the least key of the group, of each row."""
    prints = reliable_checkpoint(docs.select(key, fingerprints(docs[text], shingle_words).alias("fingerprint")))
    return _grouped(prints, key, max_distance).select(key, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One document of each group, the one with the least key, with all its columns.

    Texts are shuffled once, by a hash of key and text that also merges repeated rows.
    """
    row = {"__row": F.xxhash64(docs[key], docs[text]), "__row2": F.xxhash64(docs[text], docs[key])}
    prints = reliable_checkpoint(
        docs.select(key, fingerprints(docs[text], shingle_words).alias("fingerprint"), *[c.alias(n) for n, c in row.items()])
    )
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), "__row", "__row2")).alias("first")
    kept = _grouped(prints, key, max_distance).groupBy("group").agg(first).select("first.__row", "first.__row2")
    return docs.withColumns(row).dropDuplicates([*row]).join(kept, [*row], "left_semi").select(*[docs[c] for c in docs.columns])


def _grouped(prints: DataFrame, key: str, max_distance: int) -> DataFrame:
    """``prints`` with ``group``, one fingerprint for all of a group, and ``component_id``."""
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min(key).alias("least")))
    links = reliable_checkpoint(trie_links(distinct.select("fingerprint"), max_distance))
    groups = connected_components(links.select(F.col("a").alias("node")), links, src="a", dst="b").select("node", "cluster")
    # Only fingerprints with a link take part in the joins that name groups.
    linked = groups.join(distinct, groups["node"] == distinct["fingerprint"]).select("fingerprint", F.col("cluster").alias("group"), "least")
    least = linked.groupBy("group").agg(F.min("least").alias("component_id"))
    named = linked.select("fingerprint", "group").join(least, "group").select("fingerprint", "group", "component_id")
    both = distinct.join(named.withColumnRenamed("fingerprint", "of"), F.col("fingerprint") == F.col("of"), "left").select(
        F.col("fingerprint").alias("of"),
        F.coalesce("group", "fingerprint").alias("group"),
        F.when(F.col("of").isNull(), F.col("least")).otherwise(F.col("component_id")).alias("component_id"),
    )
    # Stored first, so that this is a plain join of two tables, in which Spark splits a fingerprint that very many rows have.
    return prints.join(reliable_checkpoint(both), F.col("fingerprint") == F.col("of")).drop("of")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint(t, shingle_words) for t in texts]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def fingerprint(text: pa.BinaryScalar, shingle_words: int) -> int:
    # Bytes lower only A-Z and split only at ASCII white space.
    words = (text.as_py() or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def trie_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_distance`` bits, directly or through others."""
    blocks = max_distance + 2
    ends = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << ends[i + 1]) - (1 << ends[i]) for i in range(blocks)]
    agreeing = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in agreeing]
    tries = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("trie", "agreed")
    leaves = distinct.select("fingerprint", tries)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, starts in _whole_tries(batches):
            root = joined_leaves(prints, starts, max_distance)
            of = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (of, root[of])], ["a", "b"])

    by_trie = leaves.repartition("trie", "agreed").sortWithinPartitions("trie", "agreed")
    return by_trie.mapInArrow(links, "a long, b long").distinct()


def _whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves in trie order, many tries at a time but none in parts, and where each trie starts and the last ends."""
    kept: list[np.ndarray] = []

    def ready(rows: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        prints = rows[0].view(np.uint64)
        return prints[np.lexsort((prints, number))], borders

    for batch in batches:
        kept.append(np.array([batch.column(i).to_numpy().astype(np.int64) for i in range(3)]))
        if sum(x.shape[1] for x in kept) < LEAVES_AT_ONCE:
            continue
        rows = np.concatenate(kept, axis=1)
        borders = np.concatenate([[0], np.flatnonzero((np.diff(rows[1:], axis=1) != 0).any(axis=0)) + 1])
        kept = [rows[:, borders[-1] :]]
        if len(borders) > 1:
            yield ready(rows[:, : borders[-1]], borders)
    if kept:
        rows = np.concatenate(kept, axis=1)
        inner = np.flatnonzero((np.diff(rows[1:], axis=1) != 0).any(axis=0)) + 1
        yield ready(rows, np.concatenate([[0], inner, [rows.shape[1]]]))


def joined_leaves(prints: np.ndarray, starts: np.ndarray, max_distance: int) -> np.ndarray:
    """For each leaf, one leaf that stands for all those linked with it.

    ``prints`` holds the leaves of several tries in order, ``starts`` where each
    begins and the last ends.  A node is a range of leaves; a pair of nodes
    holds either one node twice or two nodes without common leaves.
    """
    root = np.arange(len(prints))
    wide = np.diff(starts) > 1
    # Tries of one leaf have no pairs; leave them out of the bit counts.
    inside = np.repeat(wide, np.diff(starts))
    leaves = np.flatnonzero(inside)
    if not len(leaves):
        return root
    own = prints[leaves]
    sizes = np.diff(starts)[wide]
    lo = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    #: How many leaves before each have the bit; gives the place where a node splits.
    ones = np.zeros((64, len(own) + 1), np.int32)
    for bit in range(64):
        np.cumsum((own >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])
    group = np.arange(len(own))
    changes = np.arange(len(own))
    waiting = [(63, np.stack([lo, lo + sizes, lo, lo + sizes, np.zeros_like(lo)]))]
    while waiting:
        bit, pairs = waiting.pop()
        a, a_end, b, b_end, differ = pairs
        one_group = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (group[a] == group[b])
        single = (a_end - a == 1) & (b_end - b == 1)
        near = single & ~one_group
        near[near] = np.bitwise_count(own[a[near]] ^ own[b[near]]) <= max_distance
        if near.any():
            group = _merged(group, group[a[near]], group[b[near]])
            changes = np.concatenate([[0], np.cumsum(np.diff(group) != 0)])
        a, a_end, b, b_end, differ = pairs[:, ~one_group & ~single]
        if not len(a):
            continue
        a_mid = a_end - (ones[bit, a_end] - ones[bit, a])
        b_mid = b_end - (ones[bit, b_end] - ones[bit, b])
        same = a == b
        crossed = ~same
        children = np.concatenate(
            [
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, crossed],
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = children
        alive = (a < a_end) & (b < b_end) & (differ <= max_distance) & ~((a == b) & (a_end - a == 1))
        children = children[:, alive]
        # The last slice, with the nodes paired with themselves, is taken next: near leaves merge before far ones are compared.
        waiting += [(bit - 1, children[:, i : i + PAIRS_AT_ONCE]) for i in range(0, children.shape[1], PAIRS_AT_ONCE)]
    root[leaves] = leaves[group]
    return root


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after merging the groups ``a`` with the groups ``b``, each named by its least leaf."""
    parent = np.arange(len(group))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in np.unique(np.stack([a, b]), axis=1).T.tolist():
        x, y = top(x), top(y)
        parent[max(x, y)] = min(x, y)
    while (above := parent[parent]).tolist() != parent.tolist():
        parent = above
    return parent[group]
