"""Operators on documents against plain renditions; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callrecon.llm import mixing, packing, quality, sharding, simhash
from callrecon.llm.reports import tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"


def test_pieces_hold_each_documents_ids_and_fill_sequences(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack_documents(documents, tokenizer_file(), max_tokens=512).collect()
    got = Counter()
    for (doc, _), group in _by(pieces, lambda p: (p.doc_id, 0)).items():
        got[doc, tuple(sorted((p.piece, tuple(p.ids)) for p in group))] += 1
    expected = defaultdict(list)
    for r in documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        expected[r.doc_id] += [(n, tuple(ids[at : at + 512])) for n, at in enumerate(range(0, len(ids), 512))]
    assert got == Counter((doc, tuple(sorted(own))) for doc, own in expected.items())
    sequences = _by(pieces, lambda p: p.sequence_id)
    for inside in sequences.values():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert (p.offset, p.start) == (at, 512 * p.piece)
            at += p.length
        assert at <= 512
    assert len(sequences) <= sum(p.length for p in pieces) / 512 * 1.02 + 1


def _by(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    # Greedy filling puts 6 and 3 together and leaves a gap of 1; 2 and 2 fill it.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]].tolist()) == [0, 6, 8]


def test_words_keep_their_ids_when_taken_apart():
    from tokenizers import Tokenizer

    texts = ["It's 3.5, no.. End.", "Σίσυφος ΟΔΟΣ. İ", "é a b.", "<|endoftext|> x~y ~", "\x1c. _.", "ﬁn, ÉTÉ."]
    ids = [np.frombuffer(b, "<u4").tolist() for b in packing.token_bytes(tokenizer_file(), texts)]
    assert ids == [e.ids for e in Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)]


def test_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(n, "w " * (5 + n % 7), "abcd"[n % 4] if n % 9 else None) for n in range(4000)], "doc_id long, text string, source string")
    mix = mixing.mixed(docs).collect()
    assert Counter(map(tuple, mixing.mixed(docs).collect())) == Counter(map(tuple, mix))
    for own in _by(mix, lambda r: r.source).values():
        assert abs(sum(r.taken for r in own) - own[0].target) < 25
        assert own[0].source_size == sum(r.size for r in own)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert mixing.mixed_rows(docs).count() == sum(r.copies for r in mix)


def test_the_mix_ends_at_the_same_place_however_few_rows_are_sorted(spark, monkeypatch):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 7 as int)) as text", "concat('s', id % 3) as source")
    whole = Counter(map(tuple, mixing.mixed(docs).collect()))
    monkeypatch.setattr(mixing, "SORTED_AT_ONCE", 1)
    monkeypatch.setattr(mixing, "RANGE_BITS", 3)
    assert Counter(map(tuple, mixing.mixed(docs).collect())) == whole


def test_targets_stop_at_twice_a_source_and_the_rest_is_shared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 400), ("c", 290), (None, 300)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.target_sizes(sizes).collect()}
    # 1500 words by weights 5, 2, 1, 5: a takes 20, then 1480 go by 2, 1, 5; the last takes 600, b and c share 880 by 2 and 1.
    assert got == pytest.approx({"a": 20, None: 600, "b": 880 * 2 / 3, "c": 880 / 3})


def test_text_statistics_match_a_plain_count(documents):
    texts = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    extra = texts.sparkSession.createDataFrame([(900, "a b c d e f a b c d e f a b\nx\nx\n \nx #|"), (901, "a " * 12)], "doc_id long, text string")
    for r in quality.text_statistics(texts.select("doc_id", "text").union(extra)).collect():
        words = re.findall(WORD, r.text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(WORD, x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id


def test_rules_learn_what_marks_bad_documents(spark, documents):
    good = [(n, " ".join(f"w{n}x{i}" for i in range(40)), 1) for n in range(60)]
    bad = [(n, " ".join(f"w{n}x{i}###" for i in range(40)), 0) for n in range(60, 120)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    (rule,) = quality.learned_rules(labelled, labelled.select("doc_id", "quality"))
    assert [c.statistic for c in rule] == ["symbol_share"]
    kept = quality.good_documents(labelled, labelled.select("doc_id", "quality")).collect()
    assert {r.doc_id for r in kept} == set(range(60))
    labels = spark.createDataFrame([(3, 1), (None, 0), (8, None)], "doc_id long, quality int")
    odd = quality.good_documents(documents, labels)
    assert odd.columns == documents.columns and {r.n_words for r in odd.collect()} <= {"x", None}


def test_shards_are_even_and_rebalancing_moves_little(documents, spark, tmp_path):
    first = sharding.sharded(documents, 4, str(tmp_path)).collect()
    assert len(first) == documents.count()
    for own in _by(first, lambda r: r.shard).values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = {s: 100 + s % 7 for s in range(1000)}
    before = sharding.balanced_map(sizes, 9, slots=1000)
    after = sharding.balanced_map(sizes, 10, before, slots=1000)
    assert 80 <= sum(before[s] != after[s] for s in sizes) <= 120
    filled = Counter()
    for s, shard in after.items():
        filled[shard] += sizes[s]
    assert max(filled.values()) - min(filled.values()) < 110
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        sharding.save_map(spark, str(tmp_path), 1, before)


def test_repeats_of_one_row_are_spread(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(7, "the same row")] * 800 + [(n, f"row {n}") for n in range(100, 300)], "doc_id long, text string")
    shards = Counter()
    for r in sharding.sharded(docs, 4, str(tmp_path)).collect():
        shards[r.shard] += r.size
    assert max(shards.values()) < 1.1 * min(shards.values())
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    groups = Counter(r.sequence_id >> 32 for r in packing.pack_documents(docs, tokenizer_file()).collect())
    assert sum(groups.values()) == 1000 and max(groups.values()) < 300


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(documents):
    docs = documents.collect()
    prints = [plain_fingerprint(r.text) for r in docs]
    least = defaultdict(list)
    groups = plain_groups(prints)
    for r, g in zip(docs, groups):
        least[g].append(r.doc_id)
    smallest = {g: min((i for i in ids if i is not None), default=None) for g, ids in least.items()}
    expected = Counter((r.doc_id, p, smallest[g]) for r, p, g in zip(docs, prints, groups))
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(documents).collect()) == expected
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(smallest.values())


def test_tries_join_chains_and_dense_groups(rng=np.random.default_rng(4)):
    centre = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for c in centre for _ in range(40)]
    prints = np.unique(np.array(near, np.uint64))
    root = simhash.joined_leaves(prints, np.array([0, len(prints)]), 4).tolist()
    plain = plain_groups([int(p) for p in prints])
    assert len(set(zip(root, plain))) == len(set(root)) == len(set(plain))


def test_empty_tables_give_empty_results(no_documents, spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert packing.pack_documents(no_documents, tokenizer_file()).count() == 0
    assert mixing.mixed(no_documents).count() == mixing.mixed_rows(no_documents).count() == 0
    assert quality.good_documents(no_documents, labels).count() == 0
    assert sharding.sharded(no_documents, 4, os.path.join(str(tmp_path), "m")).count() == 0
    assert simhash.near_duplicate_groups(no_documents).count() == simhash.drop_near_duplicates(no_documents).count() == 0


def test_odd_documents_are_mixed_whole(documents):
    mix = mixing.mixed(documents).collect()
    assert len(mix) == documents.count() and all(r.taken == 0 for r in mix if r["size"] == 0)
    assert mixing.mixed_rows(documents).columns == documents.columns
    assert mixing.mixed_rows(documents).agg(F.count("*")).first()[0] == sum(r.copies for r in mix)
