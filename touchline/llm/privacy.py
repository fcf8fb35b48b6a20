"""Find and sanitise personal data, and terms that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone
numbers. Other words of their texts may reveal an entity even when it is masked.
How strongly they do is estimated from the whole corpus as the pointwise mutual
information of term and entity, relative to the entity's own information:
1 means that the term occurs only with this entity. Terms above one threshold
are generalised, above a higher one removed, wherever any text has them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import materialize

KINDS = ("email", "ip", "card", "phone", "hint", "reveal")  # the last two: terms to generalise, to remove
# Each starts only where a longer match cannot, and never steps back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}++"
SUPPORT = 3  # different texts in which a term must meet an entity
COPY = 0.8  # texts that share so much of their terms count as one
GENERALISE, REMOVE = 0.6, 0.8
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "hint": "[TERM]", "reveal": ""}
SPAN = "struct<start: int, kind: int, end: int, value: string>"


def matches(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All (wanted) matches with their places in characters, from the lengths of the text between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        other = part["value"].isNull() if wanted is None else part["value"].isNull() | ~wanted(part["value"])
        return F.struct(end.alias("at"), F.when(other, done["found"]).otherwise(
            F.concat(F.coalesce(done["found"], F.array().cast(f"array<{SPAN}>")), F.array(span))).alias("found"))
    return F.coalesce(F.aggregate(parts, start, step)["found"], F.array().cast(f"array<{SPAN}>"))


def entities(text: Column) -> Column:
    """Valid entities of a text by start, then kind."""
    def digits(x: Column) -> Column:
        return F.regexp_replace(x["value"], "[^0-9]", "")
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": lambda x: F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(10, 15)}
    signs = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(f"array<{SPAN}>")
    found = [F.when(signs.get(kind, text.rlike("[0-9]")), F.filter(matches(text, pattern, k), valid[kind])).otherwise(none)
             for k, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*found))


def with_entities(documents: DataFrame) -> DataFrame:
    """The frame's columns in ``row``, the text (NULL as empty), its hash and its entities."""
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.select("row", "text", F.xxhash64("text").alias("text_id"), entities(F.col("text")).alias("entities"))


def with_words(found: DataFrame) -> DataFrame:
    """Adds the lower-case words outside entities, in order."""
    blank = F.array(*[F.lit(" ")] * len(KINDS))
    return found.withColumn("words", F.regexp_extract_all(
        F.lower(masked(F.col("text"), F.col("entities"), blank)), F.lit(TERM), F.lit(0)))


def hashed(words: Column) -> Column:
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def entity_terms(documents: DataFrame, total: int) -> DataFrame:
    """(entity, seen, id, term): the terms in texts with an entity that several texts hold.

    Terms too common to disclose the entity, even if all its texts had them, are left out."""
    held = materialize(with_words(with_entities(documents).where(F.size("entities") > 0)).select(
        F.monotonically_increasing_id().alias("id"), hashed(F.col("words")).alias("terms"), F.array_distinct(F.transform(
            "entities", lambda e: F.xxhash64(e["kind"], F.lower(e["value"])))).alias("entities")), "texts-with-entities")
    each = held.select("id", F.explode("entities").alias("entity"))
    often = each.groupBy("entity").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= SUPPORT)
    each = materialize(each.join(often, "entity"), "repeated-entities")
    terms = materialize(held.join(each.select("id").distinct(), "id", "left_semi").select(
        "id", F.explode("terms").alias("term")), "terms-with-entities")

    def most(seen: Column) -> Column:
        return F.pow(F.lit(float(total)), F.lit(1 - GENERALISE)) * F.pow(seen, F.lit(GENERALISE))
    common = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).where(
        F.col("texts") > most(F.lit(float(SUPPORT)))), "common-terms")
    near = terms.join(common, "term", "left").join(each, "id").where(F.coalesce(F.col("texts") <= most(F.col("seen")), F.lit(True)))
    return materialize(near.select("entity", "seen", "id", "term"), "entity-terms")


def supported_pairs(near: DataFrame) -> DataFrame:
    """(entity, seen, term, both): terms that meet an entity in enough texts that are not copies of each other.

    Of an entity's texts, those that share most of their terms count as one
    together. How many there are like a text shows in its less frequent terms."""
    both = near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"))
    alike = near.join(both, ["entity", "term"]).groupBy("entity", "id").agg(
        F.percentile_approx("both", 1 - COPY).alias("alike"))
    return near.join(alike, ["entity", "id"]).groupBy("entity", "seen", "term").agg(
        F.count(F.lit(1)).alias("both"), F.sum(1 / F.col("alike")).alias("support")).where(
        F.col("support") > SUPPORT - 0.5).drop("support")


def terms_in_texts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows of ``terms`` for each text that has them, with its text_id."""
    text = F.coalesce("text", F.lit(""))
    words = hashed(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))
    return documents.select(F.xxhash64(text).alias("text_id"), F.explode(words).alias("term")).join(terms, "term")


def revealing_terms(documents: DataFrame) -> DataFrame:
    """(term, kind) of the terms, as hashes, that disclose an entity."""
    total = max(documents.count(), 2)
    pairs = materialize(supported_pairs(entity_terms(documents, total)), "term-pairs")
    wanted = materialize(pairs.select("term").distinct(), "candidate-terms")
    texts = terms_in_texts(documents, wanted).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    own = F.log(F.greatest(F.lit(float(total)) / F.col("seen"), F.lit(1.001)))
    told = F.log(F.col("both") * float(total) / (F.col("texts") * F.col("seen"))) / own
    kinds = pairs.join(texts, "term").groupBy("term").agg(F.max(told).alias("told")).where(F.col("told") >= GENERALISE)
    return materialize(kinds.select("term", F.when(F.col("told") >= REMOVE, KINDS.index("reveal")).otherwise(
        KINDS.index("hint")).alias("kind")), "revealing-terms")


def term_spans(text: Column, terms: Column, found: Column) -> Column:
    """Every occurrence of ``terms`` in the text outside the entities ``found``."""
    def kind(x: Column) -> Column:
        return F.try_element_at(terms, F.xxhash64(F.lower(x["value"])))
    spans = F.filter(matches(text, TERM, 0, lambda value: F.map_contains_key(terms, F.xxhash64(F.lower(value)))), lambda x: ~F.exists(
        found, lambda e: (x["start"] < e["end"]) & (e["start"] < x["end"])))
    return F.transform(spans, lambda x: F.struct(x["start"], kind(x).alias("kind"), x["end"], x["value"]))


def with_spans(documents: DataFrame) -> DataFrame:
    """Adds to ``with_entities`` all spans to sanitise: entities and the terms that reveal them."""
    texts = documents.select("text")
    terms = materialize(terms_in_texts(texts, revealing_terms(texts)).groupBy(F.col("text_id").alias("of")).agg(
        F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("terms")), "texts-to-clean")
    found = with_entities(documents).join(terms, F.col("text_id") == F.col("of"), "left")
    return found.withColumn("spans", F.when(F.col("terms").isNull(), F.col("entities")).otherwise(F.array_sort(F.concat(
        "entities", term_spans(F.col("text"), F.col("terms"), F.col("entities")))))).drop("of", "terms")


def masked(text: Column, spans: Column, masks: Column | None = None) -> Column:
    """The text with every span replaced by its kind's mask; overlapping spans are covered by the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    mask = F.array(*[F.lit(MASKS[k]) for k in KINDS]) if masks is None else masks

    def step(done: Column, x: Column) -> Column:
        new = x["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.when(new, F.concat(
            done["out"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.get(mask, x["kind"])
        )).otherwise(done["out"]).alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def sanitised(documents: DataFrame) -> DataFrame:
    """The rows with personal data masked in ``text`` (and ``n_chars``, if there, brought up to date).

    NULL texts stay NULL; equal texts are masked alike; other columns pass through."""
    clean = with_spans(documents).withColumn("clean", F.when(F.col("row.text").isNotNull(), masked(
        F.col("text"), F.col("spans"))))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])


def span_list(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def entity_report(documents: DataFrame) -> DataFrame:
    """doc_id, the number of entities of each kind, their places' hash and all places to sanitise, for every row."""
    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return with_spans(documents.select("doc_id", "text")).select(
        "row.doc_id", *map(count, PATTERNS), F.sha2(span_list(F.col("entities")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))


def document_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return entity_report(spark.read.parquet(f"{tables}/documents.parquet"))
