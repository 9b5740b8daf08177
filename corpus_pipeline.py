"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, near_duplicates, packing, passages, toxicity
from marquee.llm.labelled import labelled_sample
from marquee.llm.shared import stored

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.3 or more; learns from the folder's labels.

    Labels that know no toxic document, or no other, say nothing: then all documents stay.
    A document without text has no toxic word in it.  Repeated rows have the same score.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(labelled_sample(docs, labels, "toxic", 8000))
    if not model.tells_apart:
        return docs
    return toxicity.score(docs, model, keep=docs.columns, below=TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words, and rows without an id, are in no group and stay, as do
    all rows of one id.
    """
    groups = near_duplicates.near_duplicates(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document has too; the documents stay, also those without text."""
    # Stored, so that the planner knows their size: where they are few, the documents needn't be shuffled to meet them.
    cut = passages.without_passages(docs, stored(passages.repeated_passages(docs)))
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item; without items, all stay."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048; a document without text is its end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
