"""Personal data and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each distinct
value is a protected entity. A word near an entity discloses it as far as knowing the word
lowers the entity's information content: pointwise mutual information over documents, divided
by the information content. Words that disclose too much are removed from all documents, entities
are generalised to their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored

#: The patterns match what their plain forms below match. Possessive repeats keep long runs of digits
#: off the stack, and a start inside a run is tried only where an earlier match ended.
#: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+       ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#: card [0-9]([\x20-]?[0-9])+                                     phone \+[0-9][\x20().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every match of a pattern contains. Texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term")
#: A part of an IP address, at most 255.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters beside an entity whose words may disclose it, and a word there or anywhere.
NEAR, TERM = 60, r"\p{L}++"
#: Share of an entity's information content above which a word discloses it, and documents with different surroundings needed to tell.
THRESHOLD, CONTEXTS = 0.8, 2
RUN = 100
SPAN = "struct<start: int, end: int, value: string>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Every match as ``hit``, with the text since the match before as ``gap``."""
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    return F.filter(zipped, lambda x: x["hit"].isNotNull())


def places(found: str) -> Column:
    """Start, end (exclusive) and value in code points of each of the matches in column ``found``.

    Appending to an array copies it, so places are summed up within runs of matches, then over runs.
    """

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        own = F.array(F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value")))
        return F.struct(end.alias("at"), F.concat(so_far["found"], own).alias("found"))

    def shift(so_far: Column, run: Column) -> Column:
        at = so_far["at"]
        moved = F.transform(
            run["found"],
            lambda x: F.struct((x["start"] + at).alias("start"), (x["end"] + at).alias("end"), x["value"].alias("value")),
        )
        return F.struct((at + run["at"]).alias("at"), F.concat(so_far["found"], F.array(moved)).alias("found"))

    begin = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    starts = F.sequence(F.lit(0), (F.size(found) / RUN).cast("int"))
    runs = F.transform(starts, lambda i: F.aggregate(F.slice(found, i * RUN + 1, F.lit(RUN)), begin(SPAN), add))
    return F.aggregate(runs, begin(f"array<{SPAN}>"), shift, lambda x: F.flatten(x["found"]))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def entities(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, spans``: each row's entities by kind and place, with the text on both sides.

    The text beside an entity has one character more than is near, to tell if a word ends there.
    ``row`` numbers the rows anew each time that the plan runs, so store the result before using it twice.
    """
    text = F.coalesce("text", F.lit(""))
    own = ["row", "doc_id", "text"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    none = F.array().cast("array<struct<gap: string, hit: string>>")

    def search(kind: str, pattern: str) -> Column:
        # Few texts have a match, so most are read once, or not at all.
        any_match = F.col("text").contains(SIGNS[kind]) & F.col("text").rlike(pattern)
        return F.when(any_match, matches(F.col("text"), pattern)).otherwise(none)

    found = rows.select(*own, *[search(k, p).alias(k) for k, p in PATTERNS.items()])
    # With a space at both ends, the first and last word of a text have a character on either side, too.
    found = found.select(*own, F.concat(F.lit(" "), "text", F.lit(" ")).alias("spaced"), *[places(k).alias(k) for k in PATTERNS])

    def span(kind: int, x: Column) -> Column:
        before = F.greatest(x["start"] - NEAR, F.lit(0))
        return F.struct(
            F.lit(kind).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            F.substring("spaced", before + 1, x["start"] - before + 1).alias("before"),
            F.substring("spaced", x["end"] + 2, F.lit(NEAR + 1)).alias("after"),
        )

    def valid(kind: str) -> Column:
        matches = F.filter(kind, lambda x: is_valid(kind, x["value"]))
        return F.transform(matches, lambda x: span(KINDS.index(kind), x))

    return found.select(*own, F.concat(*map(valid, PATTERNS)).alias("spans"))


def nearby_terms(found: DataFrame) -> DataFrame:
    """``row, value, context, term`` for every whole word beside an entity."""
    each = found.select("row", F.explode("spans").alias("x")).select("row", "x.*")
    words = lambda side, pattern: F.regexp_extract_all(side, F.lit(pattern), F.lit(0))
    beside = F.concat(words("before", rf"(?<=\P{{L}}){TERM}"), words("after", rf"{TERM}(?=\P{{L}})"))
    return each.select("row", "value", F.xxhash64("before", "after").alias("context"), F.explode(F.array_distinct(beside)).alias("term"))


def terms(found: DataFrame) -> DataFrame:
    """``row, term`` for every different word of every text."""
    return found.select("row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))


def disclosing_terms(found: DataFrame, threshold: float) -> DataFrame:
    """``term`` for words that disclose an entity, by how often both occur in all documents."""
    total = found.count()
    # Copies share their surroundings, so a document counts as evidence only if it is the first with them.
    first = nearby_terms(found).groupBy("value", "term", "context").agg(F.min("row").alias("first"))
    pairs = first.groupBy("value", "term").agg(F.count_distinct("first").alias("contexts")).where(F.col("contexts") >= CONTEXTS)
    holders = found.select("row", F.explode(F.array_distinct("spans.value")).alias("value"))
    with_value = holders.groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") < total)
    with_term = terms(found).groupBy("term").agg(F.count("*").alias("with_term"))

    def discloses(together: Column) -> Column:
        shared = F.log(together * float(total) / F.col("with_value") / F.col("with_term"))
        return shared >= threshold * F.log(total / F.col("with_value"))

    # Most pairs would not disclose even if they always occurred together, so only the others are counted.
    known = pairs.select("value", "term").join(with_value, "value").join(with_term, "term")
    likely = stored(known.where(discloses(F.least("with_value", "with_term"))))
    both = terms(found.where(F.size("spans") > 0)).join(likely, "term").join(holders, ["row", "value"])
    counted = both.groupBy("value", "term", "with_value", "with_term").agg(F.count("*").alias("together"))
    return counted.where(discloses(F.col("together"))).select("term").distinct()


def find(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, spans`` for every row: entities and disclosing words as ``kind, start, end``, in this order.

    ``kind`` indexes ``KINDS``; places are code points, ends exclusive. Null and empty texts have no
    spans. A word that discloses an entity is marked wherever it occurs, also inside other entities and
    in documents without the entity. An empty table gives an empty result.
    """
    found = stored(entities(docs))
    telling = stored(disclosing_terms(found, threshold))
    own = stored(terms(found).join(telling, "term").groupBy("row").agg(F.concat_ws("|", F.collect_list("term")).alias("own")))
    # Words are letters only, so they stand for themselves in a pattern.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), "own", F.lit(r")(?!\p{L})"))
    added = found.select("row", "text").join(own, "row").select("row", matches(F.col("text"), pattern).alias("words"))
    place = lambda w: F.struct(F.lit(KINDS.index("term")).alias("kind"), w["start"].alias("start"), w["end"].alias("end"))
    added = added.select("row", F.transform(places("words"), place).alias("terms"))
    base = F.transform("spans", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return found.join(added, "row", "left").select("doc_id", F.concat(base, F.coalesce("terms", none)).alias("spans"))


def sanitise(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with entities replaced by their kind in brackets and disclosing words removed.

    Of overlapping spans the one that starts first names the kind, the longest if several do. Columns
    as given; rows without ``doc_id`` or sharing one are treated like any other.
    """
    names = F.array(*[F.lit("" if k == "term" else f"[{k.upper()}]") for k in KINDS])

    def step(so_far: Column, x: Column) -> Column:
        fresh = x["start"] >= so_far["at"]
        new = F.array(F.substring("doc.text", so_far["at"] + 1, x["start"] - so_far["at"]), F.get(names, x["kind"]))
        parts = F.when(fresh, F.concat(so_far["parts"], new)).otherwise(so_far["parts"])
        return F.struct(F.greatest(so_far["at"], x["end"]).alias("at"), parts.alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring("doc.text", x["at"] + 1, F.length("doc.text")))
    ordered = lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("longest"), x["end"].alias("end"), x["kind"].alias("kind"))
    by_start = F.array_sort(F.transform("spans", ordered))
    # Numbered and stored, so that every row meets its own spans whatever its columns hold.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("doc_id")))
    spans = find(rows.select("doc_id", "doc.text"), threshold).select("doc_id", by_start.alias("spans"))
    cleaned = F.col("doc").withField("text", F.aggregate("spans", begin, step, rest))
    return rows.join(spans, "doc_id").select(cleaned.alias("doc")).select("doc.*")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how much personal data it holds and where, with the words that disclose it."""
    found = find(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda x: x["kind"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
