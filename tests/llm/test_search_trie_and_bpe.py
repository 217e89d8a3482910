"""Ranked search, the prefix trie and the tokenization automaton against brute force, on rows made up for the tests."""

import glob
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, interval_search, lexical_search, prefix_trie
from ledgerlake.llm.scratch import rows_one_by_one
from ledgerlake.llm.tokens import encoder, tokenizer_file

DOCS = "doc_id long, text string, ids string, terms string, score string"
TURNS = "conv_id long, turn int, role string, text string, turns string, mark string, key string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(texts, items, k):
    docs = [(i, Counter(words(t))) for i, t in enumerate(texts) if words(t)]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if c[t])
            scored += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("documents_a_shard", [7, 4096])
def test_ranking_equals_brute_force(spark, scratch, monkeypatch, documents_a_shard):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", documents_a_shard)
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    rng = random.Random(4)
    vocabulary = ["der", "Ä", "ä", "x1", "RARE", "été", "中文", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(90)] + [None, "", "--", "one w1 w1"] + ["w2 copy"] * 40
    items = [(1, "W1, w2; w2!"), (2, "copy"), (3, "nowhere"), (4, " ".join(vocabulary) * 2), (5, None), (6, ""), (1, "W1, w2; w2!")]
    lexical_search.write_index(documents(spark, texts), f"{scratch}/index")
    queries = spark.createDataFrame([*items, (None, "w1")], "item_id long, text string")
    got = lexical_search.search(spark.read.parquet(f"{scratch}/index"), queries, k=12)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(texts, items[:6], 12))


def test_a_task_holds_one_shard_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 5)
    lexical_search.write_index(documents(spark, ["a b"] * 40).coalesce(1), f"{scratch}/index")
    (file,) = glob.glob(f"{scratch}/index/*.parquet")
    footer = pq.read_metadata(file)
    assert [footer.row_group(i).num_rows for i in range(footer.num_row_groups)] == [1] * 8

    def rows(batches):
        yield from (pa.RecordBatch.from_pydict({"n": [len(batch)]}) for batch in batches)

    with rows_one_by_one(spark):
        assert {r.n for r in spark.read.parquet(file).mapInArrow(rows, "n long").collect()} == {1}


def test_search_of_nothing(spark, scratch):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    lexical_search.write_index(documents(spark, ["a"]).limit(0), f"{scratch}/none")
    lexical_search.write_index(documents(spark, ["a"]), f"{scratch}/one")
    none, one = (spark.read.schema(lexical_search.SHARD).parquet(f"{scratch}/{name}") for name in ("none", "one"))
    assert lexical_search.search(none, queries).count() == lexical_search.search(one, queries.limit(0)).count() == 0


def test_intervals_in_slices_find_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    held = rng.random((40, 500)) < 0.2
    terms, places = np.nonzero(held)
    impacts = rng.integers(0, 9, len(terms))
    total = np.bincount(places, impacts, minlength=500).astype(int)
    for cells in (interval_search.CELLS, 40 * 33):
        monkeypatch.setattr(interval_search, "CELLS", cells)
        place, score = interval_search.best_documents(terms, places, impacts, 500, 10, 1)
        assert (total[place] == score).all() and len(set(place)) == len(place)
        assert set(np.flatnonzero(total >= np.sort(total)[-10])) <= set(place)


def trie(conversations):
    members, ends, inner = defaultdict(list), defaultdict(list), set()
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
        inner |= {turns[:d] for d in range(len(turns))}
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in inner
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1]) if p else 0
    digest = lambda p: hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()
    return {
        (own[0], len(p), members[p[:-1]][0] if p else None, len(own), children[p], leaves[p], saved[p], digest(p))
        for p, own in members.items()
    }


@pytest.mark.parametrize("stretch", [5, 1_000_000])
def test_trie_equals_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "TOGETHER", 8)
    rng = random.Random(stretch)
    # Made-up chat turns for the test: few texts, so that many conversations begin alike.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bé", "", None]), "x", "x", "x") for c in range(80) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "same", "x", "x", "x") for c in range(100, 150) for t in (None, 1, 2)]
    rows += [(200, 3, "user", text, "x", "x", "x") for text in ("later", "early", "early")] + [(None, 1, "user", "lost", "x", "x", "x")]
    turns = defaultdict(list)
    for c, t, role, text, *_ in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    del turns[None]
    own = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, TURNS))
    assert {tuple(r) for r in prefix_trie.prefix_trie(sequences).collect()} == trie(own)


def test_trie_of_nothing_and_of_conversations_without_turns(spark):
    sequences = prefix_trie.turn_sequences(spark.createDataFrame([(7, 1, "user", "a", "x", "x", "x")], TURNS))
    assert prefix_trie.prefix_trie(sequences.limit(0)).count() == 0
    none = sequences.withColumn("turns", F.slice("turns", 1, 0))
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(none).collect()] == [(7, 0, None, 1, 0, 1, 0)]


# Texts made up for the test, some deliberately odd.
TEXTS = [
    None, "", " ", "Hello  world, it's 12\n\n", "a<|endoftext|> b  <|endoftext|>", "<|endoftext", "\x01 ab  c\x01d", "\x1c a\x1d İ\x85 　　y",
    "=" * 700, "ab" * 300, " " * 90, "日本語のテキスト𝔘🙂", "they'LL they'll",
]


def test_automaton_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choices("aabeinrst  'lé\n.1=", k=rng.randint(1, 60))) for _ in range(3000)]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, texts), path), path).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")
    assert bpe.encode(documents(spark, texts).limit(0), path).count() == 0


def test_any_ids_decode_as_in_the_library():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(7)
    library = Tokenizer.from_file(path)
    ids = [[rng.randrange(50257) for _ in range(rng.randrange(9))] for _ in range(3000)]
    assert bpe.encoder(path).decode(pa.array(ids, pa.list_(pa.int32()))) == [library.decode(i, skip_special_tokens=False) for i in ids]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_texts_are_themselves(name):
    import pyarrow as pa
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(name))
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"])
    got = [np.frombuffer(ids, np.uint32).tolist() for ids in encoder(tokenizer_file(name)).encode(batch)]
    assert got == [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
