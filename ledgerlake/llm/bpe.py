"""Byte-pair encoding and decoding of whole texts with a tokenization automaton."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe_automaton import TokenAutomaton, spelt
from ledgerlake.llm.scratch import slices
from ledgerlake.llm.tokens import BLANK, CUT, ENDING, TextEncoder, tokenizer_file, whole_texts

#: The words of a text, for the few texts that are encoded on their own; the last of several blanks goes with what follows.
PART = rf"{ENDING}| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"


class AutomatonEncoder(TextEncoder):
    """Encodes and decodes texts with the merges of a byte-level tokenizer file compiled into an automaton."""

    # Fewer than elsewhere, as a task that also decodes has two workers.
    remembered = 400_000

    def __init__(self, path: str):
        import pyarrow as pa
        import regex

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.model = model["model"]
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.keeps_blanks = True
        self.whole = whole_texts([CUT, *self.special])
        self.words = regex.compile(PART)
        self.apart = regex.compile(f"({whole_texts(list(self.special))})") if self.special else None
        self.known: dict[str, bytes] = {}
        labels = spelt(self.model["vocab"]) | {i: string.encode() for string, i in self.special.items()}
        self.labels = pa.array([labels.get(i, b"") for i in range(max(labels) + 1)], pa.large_binary())

    @cached_property
    def automaton(self) -> TokenAutomaton:
        """Compiled when first needed, as decoding needs only the labels."""
        merges = (m if isinstance(m, list) else m.split(" ") for m in self.model["merges"])
        return TokenAutomaton(self.model["vocab"], merges)

    def _ids(self, text: str):
        import numpy as np

        ids: list[int] = []
        for stretch in self.apart.split(text) if self.apart else [text]:
            if stretch in self.special:
                ids.append(self.special[stretch])
            else:
                ids += (i for word in self.automaton.encode([w.encode() for w in self.words.findall(stretch)]) for i in word)
        return np.array(ids, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        parts = sorted(parts)
        words = self.automaton.encode([part.encode() for part in parts])
        self.known.update((part, array("I", ids).tobytes()) for part, ids in zip(parts, words))

    def decode(self, ids) -> list[str]:
        """The texts that lists of ids spell, in an Arrow column; bytes that are no UTF-8 become U+FFFD."""
        joined = self.labels.take(ids.flatten())
        places = memoryview(joined.buffers()[1]).cast("q")
        data = memoryview(joined.buffers()[2] or b"")
        ends = [places[n - ids.offsets[0].as_py()] for n in ids.offsets.to_pylist()]
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


@cache
def encoder(path: str) -> AutomatonEncoder:
    """The worker's automaton for a tokenizer file; it outlives a task."""
    return AutomatonEncoder(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` of every row's whole text, as the tokenizer at ``path`` encodes it.

    Nothing is cut off, filled up or added. Null and empty texts have no ids; repeated rows and
    rows without ``doc_id`` are encoded like any other; other columns are left out. Texts are worked
    on in slices, a very long one by itself. An empty table gives an empty result.
    """

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        own = encoder(path)
        for batch in (part for whole in batches for part in slices(whole)):
            ids = list(own.encode(batch))
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` with the text that every row's ``ids`` spell, special tokens included.

    Null ids are read as none.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        own = encoder(path)
        for batch in (part for whole in batches for part in slices(whole, "ids")):
            texts = pa.array(own.decode(batch["ids"].fill_null([])), pa.string())
            yield batch.append_column("text", texts)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    both = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), path), path)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
