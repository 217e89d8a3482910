"""Mixing sources to target weights by drawing fixed-length blocks of words.

Each source is one long stream of words cut into blocks. A source's share of the mix is a
number of slots. Every slot draws its output shard, so that the source counts of a shard are a
multinomial draw, while each source keeps its overall target. A slot names a block through its
source's pseudorandom index permutation, and blocks are joined by index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored
from ledgerlake.llm.words import WORD, word_count

#: Rounds of the index permutations.
ROUNDS = 24
#: Rows that one task turns into slots, and documents in one group of the running word count.
CHUNK, GROUP = 65_536, 20_000


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """``index`` under a pseudorandom permutation of 0 .. n-1 chosen by ``seed``.

    A round pairs each index with the one that adds up to the round's key modulo n, and a coin
    that both share decides whether they change places.
    """

    def swap_or_not(x: Column, number: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, number), n) - x, n)
        return F.when(F.xxhash64(seed, number, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.pmod(index, n).cast("long"), swap_or_not)


def source_targets(sizes: DataFrame, weights: Sequence[float], ratio: float, cap: float) -> DataFrame:
    """``source, source_size, target`` per source.

    Sources in code-point order, null last, take ``weights`` in turn and share ``ratio`` times
    all words by weight. No target exceeds ``cap`` times its source; the rest is shared again
    among the others by weight. In order of cap per weight, the sources up to some point are
    capped and the others get one level times their weight, so running sums find it.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    per = per.withColumn("weight", F.get(table, (order % len(weights)).cast("int")))
    per = per.withColumn("most", F.col("source_size") * F.lit(float(cap)))
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everyone) * ratio - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("level", left / weight_left)
    uncapped = F.col("level") * F.col("weight") <= F.col("most")
    level = F.min(F.when(uncapped, F.struct(F.col("most") / F.col("weight"), "level"))).over(everyone)["level"]
    share = F.coalesce(level * F.col("weight"), F.col("most"))
    return per.select("source", "source_size", F.least("most", share).alias("target"))


def slots(sources: DataFrame, block: int, seed: int, per_shard: int) -> DataFrame:
    """``src, index, turn, shard`` for every place in the mix.

    ``turn`` counts how often the source's blocks have all been used before this slot.
    """
    shards = F.ceil(F.sum("n_slots").over(Window.partitionBy(F.lit(0))) / per_shard)
    chunks = (
        sources.where("n_slots > 0")
        .withColumn("shards", shards)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / CHUNK))))
    )
    last = F.least((F.col("chunk") + 1) * CHUNK, "n_slots") - 1
    return (
        # A large source is many chunks; spread them before each becomes its slots.
        chunks.repartition("src", "chunk")
        .withColumn("slot", F.explode(F.sequence(F.col("chunk") * CHUNK, last)))
        .select(
            "src",
            permuted(F.col("slot"), F.col("n_blocks"), F.xxhash64("src", F.lit(seed))).alias("index"),
            F.floor(F.col("slot") / F.col("n_blocks")).alias("turn"),
            F.pmod(F.xxhash64("src", "slot", F.lit(~seed)), F.col("shards")).alias("shard"),
        )
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    ratio: float = 1.5,
    cap: int = 2,
    block: int = 128,
    per_shard: int = 8192,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``ratio`` times the corpus and return documents and their pieces in it.

    Documents: ``doc_id, source, size, source_size, target``, with sizes in words. Pieces:
    ``doc_id, source, size, turn, shard, first, length``: words ``first`` up to ``first + length`` of
    the document, of which each ``turn`` takes any word once at most. Shards have about ``per_shard`` blocks. Rows sharing ``doc_id`` and
    ``source`` are one document; a null text or one without words has size 0 and no pieces. An
    empty table gives empty results.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = source_targets(sizes, weights, ratio, cap)
    n_blocks = F.ceil(F.col("source_size") / block)
    turns = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    part = F.round((F.col("target") - turns * F.col("source_size")) / block)
    targets = stored(
        targets.withColumns(
            {
                "src": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())),
                "n_blocks": n_blocks,
                "n_slots": F.when(F.col("source_size") > 0, turns * n_blocks + F.least(part, n_blocks))
                .otherwise(0)
                .cast("long"),
            }
        )
    )
    joined = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Where a document starts in its source's stream: running sums inside small groups, on top of
    # running sums over the groups, so that no task has to order a whole source.
    n_groups = 1 + sizes.count() // GROUP
    joined = joined.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)))
    groups = joined.groupBy("src", "part").agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(Window.partitionBy("src").orderBy("part")) - F.col("words")
    inside = F.sum("size").over(Window.partitionBy("src", "part").orderBy("doc_id")) - F.col("size")
    placed = joined.withColumn("inside", inside).join(groups.select("src", "part", ahead.alias("ahead")), ["src", "part"])
    placed = placed.withColumn("start", F.col("ahead") + F.col("inside"))
    blocks = (
        placed.where("size > 0")
        .withColumn(
            "index",
            F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))),
        )
        .withColumn("first", F.greatest(F.col("index") * block - F.col("start"), F.lit(0)))
        .withColumn("length", F.least((F.col("index") + 1) * block - F.col("start"), "size") - F.col("first"))
    )
    drawn = slots(targets.select("src", "n_blocks", "n_slots"), block, seed, per_shard)
    # Slots come of a few rows, so their size is underestimated; unhinted they would be broadcast.
    pieces = blocks.join(drawn.hint("merge"), ["src", "index"]).select(
        "doc_id", "source", "size", "turn", "shard", "first", "length"
    )
    return joined.select("doc_id", "source", "size", "source_size", "target"), pieces


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str | None = None) -> DataFrame:
    """The mix as documents: one row per document and turn, holding the words which that turn takes.

    Columns as given; white space between words is kept, and ``n_chars``, if there, is counted
    anew. A turn that takes all words has the text as it is, as every first turn has wherever its
    source's target reaches the source's size. Only other texts, however long, are split, once each.
    """
    _, pieces = mix(docs)
    taken = pieces.groupBy("doc_id", "source", "turn").agg(
        F.sort_array(F.collect_list(F.struct("first", "length"))).alias("taken"), (F.sum("length") == F.first("size")).alias("whole")
    )
    rows = docs.select(F.struct("*").alias("doc"))
    on = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source"))
    words = F.regexp_extract_all("doc.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))

    def joined(words: Column) -> Column:
        cut = lambda x: F.array_join(F.slice(words, (x["first"] + 1).cast("int"), x["length"].cast("int")), "")
        return F.array_join(F.transform("taken", cut), "")

    # As the one element of an array, the words are a value of their own and not found again for each piece.
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(F.get(F.transform(F.array(words), joined), F.lit(0)))
    mixed = rows.join(taken, on).select(F.col("doc").withField("text", text).alias("doc"))
    if "n_chars" in docs.columns:
        n_chars = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        mixed = mixed.select(F.col("doc").withField("n_chars", n_chars).alias("doc"))
    return mixed.select("doc.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its source's target and how many of its words the mix takes."""
    documents, pieces = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = pieces.groupBy(F.col("doc_id").alias("of_doc"), F.col("source").alias("of_source")).agg(F.sum("length").alias("taken"))
    on = documents["doc_id"].eqNullSafe(F.col("of_doc")) & documents["source"].eqNullSafe(F.col("of_source"))
    return documents.join(taken, on, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
