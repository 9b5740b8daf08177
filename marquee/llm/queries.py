"""Ready-made runs of this package's operators over the corpus tables of a folder.

Each function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    collocations,
    decontamination,
    language_model,
    lengths,
    metric_tree,
    near_duplicates,
    packing,
    quality,
    rules,
    sharding,
    toxicity,
    whitening,
)
from marquee.llm.labelled import labelled_sample

_FINITE = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most 2048 tokens."""
    packed = packing.pack_documents(_documents(spark, folder))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sharded = sharding.assign_shards(docs, shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def token_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens kept at every context limit that some document's length sets."""
    return lengths.context_limits(lengths.length_histogram(_documents(spark, folder)))


def _remainder(folds: int) -> Column:
    """The document's fold, from the checksum of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = _documents(spark, folder)
    held_out = _remainder(10) == 0
    model = language_model.train(docs.filter(~held_out))
    scored = language_model.score(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _scored(spark: SparkSession, folder: str, kind: ModuleType, target: str, threshold: float, sample: int) -> DataFrame:
    """Scores of a classifier that learns from three quarters of the labelled documents."""
    docs = _documents(spark, folder)
    held_out = _remainder(4) == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    model = kind.train(labelled_sample(docs, labels, target, sample))
    scored = kind.score(docs, model, keep=["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; learns from at most 8000 labelled documents."""
    return _scored(spark, folder, toxicity, "toxic", 0.3, 8000)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; learns from at most 8000 labelled documents."""
    return _scored(spark, folder, quality, "quality", 0.7, 8000)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the number of words by which it differs."""
    return decontamination.find_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75% the same."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, components counted in 256ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return metric_tree.top_k(table.filter(_FINITE).select("vec_id", cells.alias("vector")), F.col("vec_id") % 50 == 0)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts of words, symbols and repeats, and whether the quality rules keep it."""
    return rules.apply_rules(rules.measure(_documents(spark, folder)))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    ranked = collocations.best(collocations.collocations(_documents(spark, folder)), 2000)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in 64ths, along the 32 strongest directions of their covariance, each with variance 1."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").filter(_FINITE)
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = whitening.usable(table.select("vec_id", cells.alias("vector")))
    model = whitening.fit(vectors)
    return whitening.whiten(vectors, model, "vec_id").select(
        "vec_id", "component", F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(model.identity_error).alias("identity_error"),
    )
