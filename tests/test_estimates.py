"""Estimates: bounded error against the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.sketches import frequent_words
from marquee.plans import jobs


def test_genre_estimates_exact_for_small_genres(spark, small_dir):
    exact = dict(map(tuple, jobs.films_per_genre(spark, small_dir).collect()))
    approx = dict(map(tuple, jobs.approx_films_per_genre(spark, small_dir).collect()))
    assert approx.keys() == exact.keys()
    for genre, count in exact.items():
        if count <= 100:
            assert approx[genre] == count
        else:
            assert abs(approx[genre] - count) <= 0.05 * count


def test_film_count_estimate(spark, odd_dir):
    exact = jobs.all_films(spark, odd_dir).count()
    approx = jobs.approx_all_films_count(spark, odd_dir).first()["film_count"]
    assert abs(approx - exact) <= 0.02 * exact


def _check_bounds(exact: dict[str, int], got: list[tuple[str, int]], k: int, error: float):
    total = sum(exact.values())
    for word, estimate in got:
        assert exact[word] <= estimate <= exact[word] + error * total
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[k - 1] if len(ranked) >= k else 0
    present = {w for w, _ in got}
    for word, count in exact.items():
        if count > kth + error * total:
            assert word in present
    assert [e for _, e in got] == sorted((e for _, e in got), reverse=True)


def test_frequent_words_bounds_with_pruning(spark):
    # Made-up texts: a few frequent words and many rare ones, spread over
    # several partitions so that each partition's summary must drop words.
    texts = [" ".join(["alpha"] * 30 + ["beta"] * 20 + ["gamma"] * 10 + [f"rare{i}_{j}" for j in range(40)])
             for i in range(12)]
    df = spark.createDataFrame([(t,) for t in texts], "review_text string").repartition(4)
    exact: dict[str, int] = {}
    for t in texts:
        for w in t.split(" "):
            exact[w] = exact.get(w, 0) + 1
    got = [tuple(r) for r in frequent_words(df, k=5, error=0.05).collect()]
    assert len(got) == 5
    _check_bounds(exact, got, 5, 0.05)
    assert [w for w, _ in got[:3]] == ["alpha", "beta", "gamma"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_corpus_top_words_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    exact = {r["word"]: r["word_count"] for r in jobs.corpus_word_frequency(spark, small_dir).collect()}
    got = [tuple(r) for r in jobs.approx_corpus_top_words(spark, small_dir).collect()]
    assert len(got) == min(100, len(exact))
    _check_bounds(exact, got, 100, 0.001)


def test_frequent_words_handles_empty_input(spark):
    df = spark.createDataFrame([], "review_text string")
    assert frequent_words(df.select(F.col("review_text")), k=3).count() == 0
