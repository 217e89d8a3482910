"""Exact copies, near-duplicates and repeated passages against brute force, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, repeats, simhash
from ledgerlake.llm.suffix_automaton import SuffixAutomaton

DOCS = "doc_id long, text string, source string, kept_key string"


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "s", "mine") for i, t in enumerate(texts)], DOCS)


def test_largest_id_stays_and_only_ascii_case_is_ignored(spark):
    found = exact_dedup.deduplicate(frame(spark, ["Ab É", "aB É", "ab é", None, "", "x", "X", "x"])).collect()
    assert {(r.doc_id, r.keep_id, r.copies, r.kept) for r in found} == {
        (0, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True),
        (5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True),
    }


def test_index_remembers_earlier_loads(spark, scratch):
    first = exact_dedup.deduplicate(frame(spark, ["a", "b"]), f"{scratch}/index", buckets=4)
    assert first.where("kept").count() == 2
    again = exact_dedup.deduplicate(frame(spark, ["b", "c", "C"], start=10), f"{scratch}/index", buckets=4).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in again} == {(10, 1, False), (11, 12, False), (12, 12, True)}


def test_stages_keep_columns_and_handle_odd_rows(spark):
    rows = [(1, "a", None, "x"), (1, "a", None, "x"), (None, None, "s", None), (None, "b c d e", "s", None), (2, "A", "s", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = exact_dedup.keep_one_of_each_text(spark, docs)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == ["", "A", "b c d e"]
    near = simhash.keep_one_of_each_group(spark, docs)
    assert near.columns == docs.columns and near.where("doc_id is null").count() == 2 and near.where("doc_id = 1").count() == 1
    for stage in (exact_dedup.keep_one_of_each_text, simhash.keep_one_of_each_group):
        assert stage(spark, docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "One two  three\tfour five one TWO three four é"
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == want
    assert simhash.fingerprint(" \n", 4) == simhash.fingerprint(None, 4) == 0


@pytest.mark.parametrize("most_bits", [2, 4])
def test_links_equal_brute_force(spark, most_bits):
    rng = random.Random(most_bits)
    centres = [rng.getrandbits(64) for _ in range(40)]
    marks = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for c in centres for _ in range(8)}
    marks = np.array(sorted(marks), np.uint64)
    nodes = spark.createDataFrame(list(enumerate(marks.view(np.int64).tolist())), "id long, fingerprint long")
    roots = {r.a: r.b for r in simhash.components(simhash.near_links(nodes, most_bits, len(marks))).collect()}
    want = np.arange(len(marks))
    near = np.bitwise_count(marks[:, None] ^ marks) <= most_bits
    while (new := np.where(near, want, len(marks)).min(axis=1)).tolist() != want.tolist():
        want = new
    assert [roots.get(i, i) for i in range(len(marks))] == want.tolist()


def test_components_follow_long_chains(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    found = {r.a: r.b for r in simhash.components(links).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {501: 500}


def test_automaton_matches_equal_brute_force():
    rng = random.Random(3)
    sequences = [[rng.randint(0, 2) for _ in range(rng.randint(1, 25))] for _ in range(12)]
    automaton, before = SuffixAutomaton(), []
    for s in sequences:
        got = list(automaton.matches(s))
        for i in range(len(s)):
            earlier = {tuple(t[a:b]) for t in before + [s[:i]] for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
            assert got[i] == max([n for n in range(1, i + 2) if tuple(s[i + 1 - n : i + 1]) in earlier], default=0)
        before.append(s)


@pytest.mark.parametrize("most", [0, 8, repeats.BUSY])
def test_repeats_equal_brute_force(spark, most):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(30)]
    texts = [None, "", "short text", "a b c d e " * 9, "x " * 25]
    for _ in range(30):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 60))]
        at = rng.randint(0, len(words))
        texts.append(" ".join(words[:at] + passage[rng.randint(0, 12) :] + words[at:]))
    texts += texts[5:12]
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeats.remove_repeats(frame(spark, texts), most=most).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert got[i] == (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))


def test_edges_of_a_common_passage_are_spread(spark):
    """Every text has the passage with other words around it."""
    around = lambda i, side: " ".join(f"{side}{i}w{k}" for k in range(25))
    passage = " ".join(f"p{k}" for k in range(30))
    docs = frame(spark, [f"{around(i, 'a')} {passage} {around(i, 'b')}" for i in range(400)]).select("doc_id", "text")
    anchors = repeats.stored(repeats.repeated_anchors(docs, 20, 16))
    sent = repeats.routed(docs, anchors, 20, 16, most=100).where("shard >= 0")
    places = [r.n for r in sent.groupBy("shard").agg((F.sum(F.length("ids")) / 8).alias("n")).collect()]
    assert sum(places) > 400 and max(places) < 0.2 * sum(places)


def test_exact_duplicates_digest(spark, data_dir):
    rows = exact_dedup.exact_duplicates(spark, f"{data_dir}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    assert len(rows) == len(texts)
    for r in rows:
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode().translate(lower)).hexdigest()
