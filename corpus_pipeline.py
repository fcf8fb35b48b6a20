"""Prepare a text corpus for language-model training: filter, deduplicate, sanitise and pack documents.

Each stage takes the documents that the one before it wrote and returns the
next table. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.ngram_join import one_per_group
from touchline.llm.packing import pack_documents
from touchline.llm.piece_encoding import model_path
from touchline.llm.privacy import sanitised
from touchline.llm.quality_classifier import fit_network, quality_score
from touchline.llm.quality_rules import filter_documents
from touchline.session import materialize

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def keep_usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return filter_documents(docs)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled corpus, finds good."""
    network = fit_network(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), network, spark) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and terms that reveal it masked."""
    return sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, each piece with its place in a training sequence."""
    return pack_documents(docs, model_path(None, "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_usual),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
