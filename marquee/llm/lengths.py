"""Exact histogram of encoded document lengths, with totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import default_tokenizer, encoder

_BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Number of documents of each token count: (tokens, documents).

    A null text counts as empty, with 0 tokens.  Tasks count their own rows first,
    so the shuffle carries one row per distinct length and task.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        seen: dict[int, int] = {}
        for batch in batches:
            for block in encode(batch.column(0)):
                for k, n in zip(*map(np.ndarray.tolist, np.unique(np.diff(block.bounds), return_counts=True))):
                    seen[k] = seen.get(k, 0) + n
        yield pa.RecordBatch.from_pydict({"tokens": pa.array(seen.keys(), pa.int64()), "documents": pa.array(seen.values(), pa.int64())})

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "tokens long, documents long")
    return counted.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Suffix sums of the histogram: what each context limit keeps, one row per distinct length.

    For the limit ``tokens``: ``documents`` have exactly that length;
    ``documents_at_least`` and ``tokens_at_least`` sum over documents at least as
    long; ``truncated_total`` is the corpus size when every document is cut to the
    limit; ``share_within`` is the share of documents that fit whole, so the
    smallest limit with a share of q or more is the q-quantile.

    Sums run within blocks of lengths and then over the blocks' totals, so no task
    sorts all lengths.  An empty histogram gives no rows.
    """
    h = histogram.withColumn("block", F.floor(F.col("tokens") / _BLOCK)).withColumn("size", F.col("tokens") * F.col("documents"))
    blocks = h.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("size").alias("s"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("s").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("s").over(Window.partitionBy()).alias("all_tokens"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, 0)
    sums = h.withColumn("d", F.sum("documents").over(inside)).withColumn("s", F.sum("size").over(inside)).join(blocks, "block")
    at_least, size_at_least = F.col("d") + F.col("later_documents"), F.col("s") + F.col("later_tokens")
    return sums.select(
        "tokens",
        "documents",
        at_least.alias("documents_at_least"),
        size_at_least.alias("tokens_at_least"),
        (F.col("all_tokens") - size_at_least + F.col("tokens") * at_least).alias("truncated_total"),
        ((F.col("all_documents") - at_least + F.col("documents")) / F.col("all_documents")).alias("share_within"),
    )


def truncated_total(limit: int) -> Column:
    """Aggregate over a histogram: corpus tokens when each document is cut to any ``limit``."""
    return F.sum(F.least(F.col("tokens"), F.lit(limit)) * F.col("documents"))
