"""Rule-based document filtering with thresholds that adapt to each language and source.

Fixed rules reject texts that are too short or repeat themselves. Beyond them
no cutoff is fixed: the quartiles of each measure come from quantile sketches,
built per language and source and mergeable, so that groups with few documents
lean on the merged sketches of their language. A document is rejected where a
measure lies far outside its group's usual range, whose width comes from the
group too. Longer texts may exceed it by more counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words
LEAST_WORDS, MOST_REPEATED = 10, 20  # words; percent of words in repeated windows
OWN_WEIGHT = 200  # documents with which a source's own quantiles weigh as much as its language's
REACH = 4.0  # interquartile ranges beyond the quartiles that are still usual
NOISE = 0.1  # counts beyond the thresholds that are still usual: one, and this times the root of the size
# Each measure is a count relative to a size.
MEASURES = {"word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
            "duplicate_share": ("n_dup_lines", "n_lines"), "capital_share": ("n_capitals", "word_chars")}


def with_statistics(documents: DataFrame) -> DataFrame:
    """The frame with its columns in ``row`` and the text's counts beside it.

    NULL texts count as empty. Words are separated by ASCII white space."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"))
    words = rows.select(
        "row", F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"))
    hashed = words.select(
        "row", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(WINDOW)]))))
    # Only texts that repeat a window need their windows sorted to find which.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows", "hashes")

    def twin(at: Column) -> Column:
        return F.coalesce(F.get(F.col("ordered"), at)["h"], F.lit(None))
    again = ordered.withColumn("again", F.array_sort(F.transform(F.filter(
        "ordered", lambda x, i: F.coalesce(x["h"] == twin(i + 1), F.lit(False))
        | F.coalesce((i > 0) & (x["h"] == twin(F.greatest(i - 1, F.lit(0)))), F.lit(False))), lambda x: x["i"]))
    ).drop("ordered")
    covered = F.aggregate(F.transform("again", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("again"), i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return again.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("again")


def measures(stats: DataFrame) -> DataFrame:
    """Adds base_failed and the measures that have adaptive thresholds."""
    return stats.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
        **{m: F.col(count) / F.greatest(size, F.lit(1)) for m, (count, size) in MEASURES.items()}})


def thresholds(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of every measure per (lang, source).

    ``measured`` has lang, source and the measures of documents that pass the
    fixed rules. NULL languages and sources are groups of their own. Texts with
    equal measures count once, so that copies do not narrow a group's range."""
    distinct = measured.where("not base_failed").select("lang", "source", *MEASURES).distinct()
    sketches = materialize(distinct.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]), "sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = sketches.join(merged.withColumnRenamed("lang", "language"), F.col("lang").eqNullSafe(F.col("language")))

    def limits(m: str) -> Column:
        own = F.col("n") / (F.col("n") + OWN_WEIGHT)
        low, high = (
            own * F.kll_sketch_get_quantile_double(m, F.lit(q)) + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{m}", F.lit(q))
            for q in (0.25, 0.75))
        reach = REACH * (high - low)
        return F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m)
    return materialize(both.select("lang", "source", *map(limits, MEASURES)), "thresholds")


def judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``kept``: passes the fixed rules and lies within its group's thresholds."""
    limits = limits.select(F.struct("*").alias("limits"))
    same = F.col("row.lang").eqNullSafe(F.col("limits.lang")) & F.col("row.source").eqNullSafe(F.col("limits.source"))
    usual = F.lit(True)
    for m, (count, size) in MEASURES.items():
        low, high = (F.col(f"limits.{m}.{end}") * F.col(size) for end in ("low", "high"))
        slack = 1 + NOISE * F.sqrt(size)
        usual &= F.coalesce(F.col(count).between(low - slack, high + slack), F.lit(True))
    return measured.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & usual).drop("limits")


def filter_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns.

    Texts are measured once and stored with their counts, which thresholds and
    verdict then share."""
    measured = measures(materialize(with_statistics(documents), "statistics"))
    limits = thresholds(measured.select("row.lang", "row.source", "base_failed", *MEASURES))
    return judged(measured, limits).where("kept").select("row.*")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source")
    stats = with_statistics(documents)
    measured = measures(materialize(stats.withColumn("row", F.struct("row.doc_id", "row.lang", "row.source")), "statistics"))
    limits = thresholds(measured.select("row.lang", "row.source", "base_failed", *MEASURES))
    return judged(measured, limits).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "kept")
