"""Scores on held-out labels, personal data, token tables, packing, mixing and vector search.

All names, addresses and numbers below are made up for the tests.
"""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import mixing, packing, pii, quality, rans, token_files, tokens, toxicity, vector_search


@pytest.mark.parametrize("job, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_scores_agree_with_held_out_labels(spark, data_dir, job, label):
    root = f"{data_dir}/sf0.01"
    found = job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert found["score"].between(0, 1).all()
    assert (found["predicted"] == found[label]).mean() >= 0.93


def test_toxic_rows_go_without_an_id_too(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = toxicity.keep_clean(spark, docs.unionByName(nameless), root)
    with_id, all_rows = kept.agg(F.count("doc_id"), F.count("*")).first()
    assert kept.columns == docs.columns and 0 < with_id < docs.count() and all_rows == 2 * with_id


ODD_TEXTS = [
    None, "", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255", "é😀 a@b.de 4111 1111 1111 1111-", "9" * 30_000,
    "+1 (234) 567-8901 +12", "a@b.co@c.org", "x" * 50_000 + "@", "4111-1111-1111-1111 4111-1111-1111-1112", "u@a.b. +49 30 1234567. ",
]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (c > "4") for i, c in enumerate(reversed(digits))) % 10 == 0


def test_entities_equal_plain_patterns(spark):
    digits = lambda v: re.sub("[^0-9]", "", v)
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in pii.entities(docs).collect():
        found = [(k, m.start(), m.end()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, ODD_TEXTS[r.doc_id] or "") if ok(m[0])]
        assert [(x.kind, x.start, x.end) for x in r.spans] == found


def test_disclosing_word_is_removed_and_entity_generalised(spark):
    texts = [f"{a} Quillon wrote to q@mail.example about {b}" for a, b in (("Once", "rent"), ("Then", "tax"), ("Later", "pay"))]
    texts += [f"nothing to see in number {i}" for i in range(40)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert "Quillon" not in clean[0].text and "[EMAIL]" in clean[0].text
    assert [r.text for r in clean[3:]] == texts[3:]


def test_disclosing_word_is_removed_from_all_texts(spark):
    """Beside the address in two documents, far from it in four, and in one without it."""
    far = " and so on" * 10
    texts = [f"{a} Quillon wrote to Quillon@mail.example{far} Quillon" for a in ("Once", "Then")]
    texts += [f"Number {i} Quillon{far} Quillon@mail.example{far}" for i in range(4)] + ["Here is Quillon again"]
    texts += [f"nothing to see in number {i}" for i in range(60)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert not [r.text for r in clean if "Quillon" in r.text]
    assert all("[EMAIL]" in r.text for r in clean[:6])


@pytest.mark.parametrize("name", ["Lee", "王芳", "Q"])
def test_short_names_disclose_too(spark, name):
    texts = [f"{a} {name} wrote to q@mail.example about {b}" for a, b in (("Once", "rent"), ("Then", "tax"), ("Later", "pay"))]
    texts += [f"nothing to see in number {i}" for i in range(40)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert not [r.text for r in clean if name in r.text]
    assert [r.text for r in clean[3:]] == texts[3:]


@pytest.mark.parametrize("text", ["Quillon <q@mail.example> {}", "{} q@mail.example, Quillon"])
def test_first_and_last_word_disclose_too(spark, text):
    texts = [text.format(x) for x in ("rent", "tax", "pay")] + [f"nothing to see in number {i}" for i in range(40)]
    clean = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert not [r.text for r in clean if "Quillon" in r.text]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    """Random strings of characters that tokenizers cut at or normalise, and whole sentences."""
    encoder, rng = tokens.TextEncoder(tokens.tokenizer_file(name)), random.Random(4)
    signs = [*"aAtTsSlLrRevE''' \n\n\t\r\x0b\x0c\xa0\u3000\x85\x1c\x00\x01\u0301éİſ1½٣.,_-中한ǅक", "  ", "\n\n", "👩\u200d👧", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)]
    texts += ["I'm DON'T 12 345,6.\n\nOh, (no).", "One line.\n\nAnother  one \n", "", None]
    found = encoder.encode(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))
    library = Tokenizer.from_file(tokens.tokenizer_file(name))
    wanted = library.encode_batch([text or "" for text in texts], add_special_tokens=False)
    for text, ids, want in zip(texts, found, wanted, strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == want.ids, text


@pytest.mark.parametrize("n", [0, 1, 255, 100_003])
def test_coded_tokens_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = rans.Frequencies(np.bincount(ids, minlength=50_257))
    assert np.array_equal(rans.decode(rans.encode(ids, table), n, table), ids)


def test_token_table_round_trips_in_order(spark, scratch):
    docs = spark.createDataFrame([(5, "five words are in here"), (1, None), (3, "three"), (9, "")], "doc_id long, text string")
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(docs, f"{scratch}/tokens", path, end_id=0)
    got, start = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), 0
    for r, text in zip(got, ["", "three", "five words are in here", ""], strict=True):
        ids = tokens.encoder(path).library.encode(text, add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, np.uint32).tolist()) == (start, ids)
        start += len(ids)


def test_packing_places_every_token_once(spark):
    texts = [None, "", "word " * 9000] + [f"w{i} " * (7 * i % 900) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.pack(docs, tokens.tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=1024).toPandas()
    assert (found["ids"].map(zlib.crc32) == found["ids_crc32"]).all()
    assert (found.groupby("doc_id")["length"].sum() == found.groupby("doc_id")["doc_tokens"].first()).all()
    sequences = found.sort_values("offset").groupby("sequence_id")
    assert (sequences["length"].cumsum() - found["length"] == found["offset"]).all()
    filled = sequences["length"].sum()
    assert filled.max() <= 1024 and filled.mean() > 0.93 * 1024


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    documents, pieces = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = pieces.groupBy("source").agg(F.sum("length").alias("taken"))
    each = {r.source: r for r in documents.select("source", "source_size", "target").distinct().collect()}
    assert sum(r.target for r in each.values()) == pytest.approx(1.5 * sum(r.source_size for r in each.values()))
    for r in taken.collect():
        assert r.taken == pytest.approx(each[r.source].target, abs=256) and each[r.source].target <= 2 * each[r.source].source_size
    assert pieces.groupBy("doc_id", "turn").agg(F.sum("length").alias("n")).join(documents, "doc_id").where("n > size").isEmpty()


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(900, 8)) + 3 * rng.integers(0, 4, (900, 1))).round(1)
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(1000, None), (1100, [float("nan")] * 8), (1200, [None] + [1.0] * 7)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0)
    scores = (whole := np.floor(x * 1024).astype(np.int64)) @ whole.T
    want = []
    for q in range(0, 900, 100):
        best = [i for i in np.lexsort((np.arange(900), -scores[q])) if i != q][:10]
        want += [(q, k + 1, int(i), int(scores[q, i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def test_pipeline_runs_end_to_end(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty() and not packed.isEmpty()
