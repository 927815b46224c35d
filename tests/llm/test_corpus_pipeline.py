"""Source mixing and the whole corpus pipeline against plain Python; all texts and the credential are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from callrecon.llm import mixing
from callrecon.llm.reports import tokenizer_file
from tests.llm.conftest import SCHEMA, prose

CREDENTIAL = "token = 'made0up1value2"


def plain_copies(rows):
    """How often the mix takes each (key, source, words, place): all queues merged by virtual finish time up to the budget."""
    sizes = Counter()
    for _, source, words, _ in rows:
        sizes[source] += words
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    targets, left = {}, 1.5 * sum(sizes.values())
    while len(targets) < len(sources):
        open_sources = [s for s in sources if s not in targets]
        level = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if 2 * sizes[s] <= level * weights[s]]
        targets |= {s: 2 * sizes[s] for s in full} or {s: level * weights[s] for s in open_sources}
        left -= sum(2 * sizes[s] for s in full)
    sent, finish = Counter(), defaultdict(list)
    for key, source, words, _ in sorted(rows, key=lambda r: r[3]):
        sent[source] += words
        for turn in range(2) if words else ():
            finish[(turn * sizes[source] + sent[source]) / targets[source]].append((key, words))
    copies, spent = Counter(), 0
    for _, sendings in sorted(finish.items()):
        spent += sum(words for _, words in sendings)
        if spent > 1.5 * sum(sizes.values()):
            break
        copies.update(key for key, _ in sendings)
    return copies


def places(docs):
    return {r.doc_id: r.place for r in docs.select("doc_id", mixing.queue_place().alias("place")).collect()}


def test_the_mix_equals_a_plain_merged_queue(spark):
    made = [(n, prose(n, n % 90), ("a", "b", "c", "d", None)[min(n % 17, 4)]) for n in range(900)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    place = places(docs)
    expected = plain_copies([(n, source, len(text.split()), place[n]) for n, text, source in made])
    assert Counter({r.doc_id: r.copies for r in mixing.mixed(docs).collect()}) == expected


def fingerprint(text):
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_the_pipeline_equals_its_stages_done_plainly(spark, tmp_path):
    texts = {n: prose(n, 40 + n) for n in range(120)}
    texts |= {n: texts[n - 200] for n in range(205, 215)} | {n: texts[119] + " End." * (n - 300) for n in range(300, 303)}
    texts[50] += f" {CREDENTIAL}' and more"
    texts[118] = prose(118, 9000)
    good = dict(texts)
    texts |= {n: re.sub(" ", " #$ ", prose(n, 60)) for n in range(400, 440)} | {n: prose(n, 5) for n in range(500, 505)} | {600: None, 601: ""}
    source = lambda n: ("a", "b", None)[n % 3]
    rows = [(n, t, "en", source(n), len(t or ""), "x", "y") for n, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(n, int(n in good)) for n in texts if n % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    prints, group = {n: fingerprint(t) for n, t in good.items()}, {}
    for n in sorted(good):
        near = {group[m] for m in group if (prints[n] ^ prints[m]).bit_count() <= 4}
        group[n] = min({n} | near)
        group.update({m: group[n] for m, g in group.items() if g in near})
    kept = {n: good[n].replace(CREDENTIAL, "[secret]") for n in set(group.values())}
    assert len(kept) <= 120 and "[secret]" in kept[50]
    place = places(spark.createDataFrame(list(kept.items()), "doc_id long, text string"))
    copies = plain_copies([(n, source(n), len(t.split()), place[n]) for n, t in kept.items()])
    encoder = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for n, times in copies.items():
        ids = [*encoder.encode(kept[n], add_special_tokens=False).ids, 1]
        expected.update({(n, i // 4096, tuple(ids[i : i + 4096])): times for i in range(0, len(ids), 4096)})

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.piece, tuple(r.ids)) for r in packed) == expected
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
