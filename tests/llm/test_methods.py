"""The mix, the digest index, the chain and the ridge scores against plain calculations, and odd tables."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, mixing, pii, quality, toxicity, vector_search
from ledgerlake.llm.cover_tree import CoverTree, no_matches, search
from ledgerlake.llm.crf import Chain

CLASHES = ["taken", "turn", "words", "kept_key", "of_doc", "whole", "first", "doc", "key", "digest", "spans", "row"]


def clashing(spark, texts):
    """Documents whose other columns have the names of columns that the operators make."""
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHES)
    return spark.createDataFrame([(i, t, "s", *CLASHES) for i, t in enumerate(texts)], schema)


@pytest.mark.parametrize("stage", [mixing.mixed_documents, exact_dedup.keep_one_of_each_text, lambda _, docs: pii.sanitise(docs)])
def test_columns_of_any_name_pass_unchanged(spark, stage):
    docs = clashing(spark, ["one two three", None, "", " four  five ", "one two three"])
    got = stage(spark, docs)
    assert got.columns == docs.columns
    assert {tuple(r[c] for c in CLASHES) for r in got.collect()} == {tuple(CLASHES)}
    assert stage(spark, docs.limit(0)).count() == 0


def test_indexes_are_permuted_and_spread(spark):
    for n in (1, 2, 7, 1000, 1_000_003):
        found = spark.range(n).select("id", mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("to"))
        moved = found.agg(F.count_distinct("to"), F.min("to"), F.max("to"), F.corr("id", "to")).first()
        assert moved[:3] == (n, 0, n - 1)
        assert n < 1000 or abs(moved[3]) < 0.15


@pytest.mark.parametrize("slots", [500_001, 1_000_000])
def test_every_shard_has_all_sources(spark, slots):
    sources = spark.createDataFrame([(1, 10**6, slots // 2), (2, 10**6, slots // 3), (3, 10**6, slots - slots // 2 - slots // 3)], "src int, n_blocks long, n_slots long")
    drawn = mixing.slots(sources, 128, 42, 8192)
    per = drawn.groupBy("shard").agg(*[F.count_if(F.col("src") == i) for i in (1, 2, 3)]).collect()
    shares = np.array([r[1:] for r in per]) / np.array([r[1:] for r in per]).sum(axis=1, keepdims=True)
    assert len(per) == -(-slots // 8192) and np.abs(shares - [1 / 2, 1 / 3, 1 / 6]).max() < 0.04


def test_targets_equal_a_plain_loop(spark):
    sizes = {"a": 1000, "b": 50, "c": 400, "d": 0, "e": 700, None: 90}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2]))
    want, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            want |= share
            break
        want |= {s: 2 * sizes[s] for s in over}
        free, left = free - over, left - sum(2 * sizes[s] for s in over)
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), (3, 1, 2), 1.5, 2)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(want)


def test_later_loads_leave_the_index_where_it_lies(spark, scratch):
    exact_dedup.deduplicate(clashing(spark, ["a", "b"]), f"{scratch}/index", buckets=8)
    index = exact_dedup.open_index(spark, f"{scratch}/index", buckets=8)
    groups = spark.createDataFrame([(bytearray(b"x"),)], "digest binary")
    plan = exact_dedup.known_texts(groups, spark.table(index))._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE {index}")
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    chain = Chain(3)
    chain.emission, chain.move, chain.start = rng.normal(size=3), rng.normal(size=(2, 2)), rng.normal(size=2)
    x, first = rng.normal(size=(11, 3)), np.isin(np.arange(11), (0, 1, 7))
    want = np.zeros(11)
    for start, stop in ((0, 1), (1, 7), (7, 11)):
        total = 0
        for states in itertools.product((0, 1), repeat=stop - start):
            weight = chain.start[states[0]] + sum(chain.move[a, b] for a, b in zip(states, states[1:])) + x[start:stop] @ chain.emission @ states
            total += np.exp(weight)
            want[start:stop] += np.exp(weight) * np.array(states)
        want[start:stop] /= total
    assert chain.marginals(x, first) == pytest.approx(want)


def test_ridge_weights_equal_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    stats, labels = rng.normal(size=(300, 5)), rng.integers(0, 2, 300)
    rows = spark.createDataFrame([(s, int(y)) for s, y in zip(stats.tolist(), labels)], "stats array<double>, label int").repartition(7)
    cosines = quality.Cosines(stats.mean(axis=0), stats.std(axis=0))
    import pyarrow as pa

    z = cosines(pa.array(stats.tolist()))
    want = np.linalg.lstsq(np.vstack((z, np.sqrt(quality.RIDGE) * np.eye(z.shape[1]))), np.append(labels, np.zeros(z.shape[1])), rcond=None)[0]
    assert z @ quality.ridge_weights(rows, cosines) == pytest.approx(z @ want, abs=1e-6)


@pytest.mark.parametrize("score", [toxicity.tag, quality.score])
def test_scores_of_odd_tables(spark, score):
    docs = clashing(spark, [None, "", "some words here", "some words here"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in score(docs, labels).collect()] == [0.5] * 4
    assert score(docs.limit(0), labels).count() == 0


def test_equal_vectors_are_compared_in_parts(monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.cover_tree.PRODUCTS", 2048)
    same, other = np.ones((700, 4)), np.vstack((np.ones((900, 4)), 2 * np.ones((1, 4))))
    best = no_matches(700, 3)
    search(CoverTree(same), CoverTree(other), np.arange(700) + 5000, np.arange(901), best)
    assert (best[0] == [900, 0, 1]).all() and (best[1] == [8, 4, 4]).all()


def test_vectors_in_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 3)
    x = np.random.default_rng(5).integers(-9, 9, (400, 6))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate((x / 1.0).tolist())], "vec_id long, embedding array<double>")
    found = vector_search.top_k(rows.repartition(9), F.col("id") % 40 == 0, k=5, scale=1)
    scores, want = x @ x.T, []
    for q in range(0, 400, 40):
        best = [i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[q, i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    assert vector_search.top_k(rows.limit(0), F.col("id") % 40 == 0).count() == 0
