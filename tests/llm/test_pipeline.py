"""Every stage of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, path, labels, items):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_empty_tables(spark, tmp_path):
    _folder(spark, tmp_path, [], [])
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
