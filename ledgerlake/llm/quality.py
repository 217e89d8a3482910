"""Document quality from random Fourier features, ridge regression and isotonic calibration.

Random cosines of a document's statistics approximate a Gaussian kernel, so ridge regression on
them is kernel regression whose normal equations are sums over partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labels import fold, training_labels
from ledgerlake.llm.scratch import stored

#: Kinds of bytes whose shares are statistics.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r", b".,;:", b"!?", b"#$%&*+=@^_~", b"|<>[]{}()/\\")
N_STATISTICS = len(BYTE_KINDS) + 6
N_COSINES, RIDGE, LEVELS, SUMS = 300, 1.0, 1000, 32


def statistics(text: str | None) -> list[float]:
    """Shares of kinds of bytes, and how long, varied and repetitive the words and lines are; all 0 without words."""
    import numpy as np

    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen, lines = Counter(words), data.split(b"\n")
    return [
        *(float(bytes_seen[list(kind)].sum()) / len(data) for kind in BYTE_KINDS),
        float(np.log1p(len(words))),
        float(np.log(len(data) / len(words))),
        len(seen) / len(words) ** 0.8,
        max(seen.values()) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = pa.array([statistics(x.as_py()) for x in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, stats array<double>")


class Cosines:
    """Random Fourier features of standardised statistics, and a constant."""

    def __init__(self, mean, spread, seed: int = 42):
        import numpy as np

        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.waves = draw.normal(size=(len(mean), N_COSINES)) / np.sqrt(len(mean))
        self.shift = draw.uniform(0, 2 * np.pi, N_COSINES)

    def __call__(self, column):
        import numpy as np

        stats = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(self.mean))
        scaled = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.waves + self.shift) * np.sqrt(2 / N_COSINES)
        return np.column_stack((waves, np.ones(len(stats))))


def ridge_weights(rows: DataFrame, cosines: Cosines):
    """Solve the normal equations, summed within partitions, then in a few tasks, then here."""
    import numpy as np

    n = N_COSINES + 1

    def part(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros((n, n + 1))
        for batch in batches:
            z = cosines(batch["stats"])
            total += z.T @ np.column_stack((z, batch["label"].to_numpy()))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def add(table):
        import pyarrow as pa

        total = sum(np.frombuffer(x.as_py()) for x in table["sums"])
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = rows.select("stats", "label").mapInArrow(part, "sums binary")
    sums = parts.groupBy((F.spark_partition_id() % SUMS).alias("to")).applyInArrow(lambda t: add(t), "sums binary").collect()
    total = sum((np.frombuffer(r["sums"]) for r in sums), np.zeros(n * (n + 1))).reshape(n, n + 1)
    return np.linalg.solve(total[:, :n] + RIDGE * np.eye(n), total[:, n])


def calibrate(scores: DataFrame):
    """Boundaries and values of the rising step function from ridge score to probability."""
    level = F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * LEVELS) / LEVELS
    levels = scores.groupBy(level.alias("level")).agg(F.avg("label").cast("double").alias("rate"), F.count("*").cast("double").alias("n"))
    if levels.isEmpty():
        return [0.0], [0.5]
    model = IsotonicRegression(featuresCol="at", labelCol="rate", weightCol="n").fit(levels.withColumn("at", array_to_vector(F.array("level"))))
    return model.boundaries.toArray(), model.predictions.toArray()


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the document is of good quality.

    Learns from the labelled rows outside fold 0; the last fold only calibrates. Null, empty and
    wordless texts share one score. Repeated rows are scored alike. Without usable labels every
    score is 0.5.
    """
    import numpy as np

    stats = stored(document_statistics(docs))
    known = training_labels(labels, "quality")
    known = stored(stats.join(known, stats["doc_id"] == known["labelled_id"]).select("stats", "label", "fold"))
    moments = known.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    mean, spread = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    cosines = Cosines(mean, np.maximum(spread, 1e-3))
    weights = ridge_weights(known.where("fold < 4"), cosines)

    def raw(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(cosines(batch["stats"]) @ weights)], [batch.schema.names[0], "raw"])

    at, values = calibrate(known.where("fold = 4").select("label", "stats").mapInArrow(raw, "label int, raw double"))

    def final(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in raw(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.interp(batch["raw"], at, values))], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(final, "doc_id long, score double")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its quality score and whether to keep it (a score of 0.3 or more)."""
    found = score(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
