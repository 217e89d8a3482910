"""Toxic spans and document scores from a conditional random field over words.

Document labels are turned into token labels first: in a toxic document, the words that occur
in many different contexts of toxic documents and in few of clean ones are toxic tokens. The
chain learns from these tokens, its marginals mark the spans, and a logistic curve over a
document's marginals gives its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labels import fold, training_labels
from ledgerlake.llm.scratch import slices, stored

LETTERS = re.compile(r"[^\W\d_]+")
#: Labelled documents that evidence is counted in, and those that the chain learns from.
SAMPLE, CHAIN_SAMPLE = 10_000, 600
#: Evidence (log odds) from which a word of a toxic document is labelled toxic; the share of the strongest
#: evidence that is enough where few labels leave all of it weak; standard errors held back from evidence.
TOXIC_EVIDENCE, TOXIC_SHARE, CERTAINTY = 2.5, 0.75, 1.3


def word_evidence(sample: DataFrame) -> dict[str, float]:
    """Log odds of toxic against clean documents for words that lean towards toxic ones.

    A document counts for a word if it is the first with the word after some other word, so that
    copies of one text count once. The odds are a lower bound: few documents are weak evidence.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = sample.select("labelled_id", "label", words.alias("w")).select(
        "labelled_id", "label", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("p"))).alias("x")
    )
    first = pairs.where("x.w is not null").groupBy("x.w", "x.p").agg(F.min(F.struct("labelled_id", "label")).alias("doc"))
    per = first.select("w", "doc.*").distinct().groupBy("w").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    total = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / clean) - F.log(F.lit((total[0] or 0) + 0.5) / ((total[1] or 0) + 0.5))
    strong = per.withColumn("odds", odds - CERTAINTY * F.sqrt(1 / toxic + 1 / clean)).where("odds > 1")
    return {r["w"]: r["odds"] for r in strong.collect()}


def features(texts: list[str | None], evidence: dict[str, float]):
    """Features of all words of all texts, which words are first, and the number of words of each text."""
    import numpy as np

    words = [[w.lower() for w in LETTERS.findall(t or "")] for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    own = np.fromiter((x for w in words for x in map(evidence.get, w, repeat(0.0))), np.float64, counts.sum())
    first = np.zeros(len(own) + 1, bool)
    first[np.cumsum(counts) - counts] = True
    first = first[:-1]
    last = np.append(first[1:], True)[: len(own)]
    before = np.where(first, 0, np.roll(own, 1))
    after = np.where(last, 0, np.roll(own, -1))
    return np.column_stack((np.ones(len(own)), own, before, after)), first, counts


def document_features(marks, counts):
    """Per document 1, the expected number of toxic words (logarithm) and the surest toxic word."""
    import numpy as np

    full = np.flatnonzero(counts)
    at = (np.cumsum(counts) - counts)[full]
    out = np.zeros((len(counts), 3))
    out[:, 0] = 1
    if len(full):
        out[full, 1] = np.log1p(np.add.reduceat(marks, at))
        out[full, 2] = np.maximum.reduceat(marks, at)
    return out


def probability(marks, counts, weights):
    """Per document, how likely it is toxic."""
    import numpy as np

    return 1 / (1 + np.exp(-np.clip(document_features(marks, counts) @ weights, -30, 30)))


def logistic(x, y, rounds: int = 25, ridge: float = 0.1):
    """Weights of a ridge-penalised logistic regression by Newton steps."""
    import numpy as np

    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = SAMPLE, most_in_chain: int = CHAIN_SAMPLE):
    """Word evidence, chain and document weights, learned from a bounded sample of labelled documents."""
    import numpy as np

    from ledgerlake.llm.crf import Chain

    chosen = training_labels(labels, "toxic").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_documents)
    sample = stored(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"]).select("labelled_id", "text", "label"))
    evidence = word_evidence(sample)
    few = []
    for label in (0, 1):
        few += sample.where(F.col("label") == label).orderBy(F.xxhash64("labelled_id")).limit(most_in_chain // 2).collect()
    y = np.array([r["label"] for r in few], np.int64)
    x, first, counts = features([r["text"] for r in few], evidence)
    enough = min(TOXIC_EVIDENCE, TOXIC_SHARE * max(evidence.values(), default=0))
    states = ((x[:, 1] > enough) & (np.repeat(y, counts) == 1)).astype(np.int64)
    chain = Chain(x.shape[1]).fit(x, first, states)
    scored = sample.select("label", "text").mapInArrow(_summaries(evidence, chain), "label int, expected double, surest double").toPandas()
    inputs = np.column_stack((np.ones(len(scored)), scored["expected"], scored["surest"]))
    return evidence, chain, logistic(inputs, scored["label"].to_numpy())


def _summaries(evidence, chain):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in (part for whole in batches for part in slices(whole)):
            x, first, counts = features(batch["text"].to_pylist(), evidence)
            summary = document_features(chain.marginals(x, first), counts)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(summary[:, 1]), pa.array(summary[:, 2])], ["label", "expected", "surest"])

    return run


def tag(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, spans`` for every row of ``docs``.

    ``score`` is the probability that the document is toxic; ``spans`` are the start and end
    (exclusive) in code points of its words that are more likely toxic than not. Null, empty and
    wordless texts get the base score of a text without toxic words and no spans. Repeated rows
    are scored alike. Without usable labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        evidence, chain, weights = model.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch["text"].to_pylist()
            x, first, counts = features(texts, evidence)
            marks = chain.marginals(x, first)
            score = probability(marks, counts, weights)
            ends = np.cumsum(counts)
            toxic = marks > 0.5
            spans = []
            for text, end, n in zip(texts, ends, counts):
                own = toxic[end - n : end]
                found = zip(own, LETTERS.finditer(text)) if own.any() else ()
                spans.append([{"start": m.start(), "end": m.end()} for hit, m in found if hit])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>"
    )


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score under 0.5 for toxicity, columns unchanged; each row goes by its own text."""
    model = spark.sparkContext.broadcast(fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        evidence, chain, weights = model.value
        for batch in (part for whole in batches for part in slices(whole)):
            x, first, counts = features(batch["text"].to_pylist(), evidence)
            yield batch.filter(pa.array(probability(chain.marginals(x, first), counts, weights) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its toxicity score and the spans that account for it."""
    found = tag(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
