"""Training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, picked by the hash of their id.

    Rows whose label is null or whose id is null are left out; of several labels the largest counts.  Only the picked ids
    are sorted and sent around; the texts stay where they are until then.
    """
    picked = (
        labels.select("doc_id", F.col(target).cast("int").alias("label"))
        .filter("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label")
