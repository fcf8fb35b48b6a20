"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``. NULL ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int,
                    longest: int = 1 << 16) -> pd.DataFrame:
    """At most ``most`` labelled texts per class (text, label), picked by a hash of the id.

    This bounds what reaches the driver: ``most`` rows a class of at most
    ``longest`` characters; longer texts are not used for fitting."""
    picked = [labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    chosen = picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest)
    found = texts.join(chosen, "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    return found.dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")[["text", "label"]]
