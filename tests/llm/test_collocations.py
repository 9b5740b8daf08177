"""Collocations and the word index against plain counts, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import collocations
from marquee.llm.word_index import WordIndex, transform


def test_index_counts_every_phrase():
    r = np.random.default_rng(1)
    for _ in range(60):
        body = r.integers(0, r.integers(2, 6), r.integers(1, 60))
        _, words = np.unique(np.concatenate([[0], body, [0]]), return_inverse=True)
        index = WordIndex(transform(words, 4), transform(words[::-1], 4))
        found = index.single_words()
        for n in range(2, 6):
            found = index.extend(found, left=bool(n % 2))
            runs = [tuple(words[i : i + n].tolist()) for i in range(len(words) - n + 1)]
            assert dict(zip(map(tuple, found.words.tolist()), found.sizes.tolist())) == Counter(x for x in runs if 0 not in x)


def test_an_occurrence_is_sent_once_for_all_phrases_that_grow_from_it(spark):
    docs = spark.createDataFrame([("en", "a b c d e f g")] * 20, "lang string, text string").coalesce(1)
    words = docs.mapInArrow(collocations._count_words, "lang string, phrase string, w0 long, f long").filter("phrase <> ''")
    single = collocations.PhraseFilter(words, 1)
    pairs = collocations.PhraseFilter(collocations._phrases(docs, [single], 2, 1000), 2)
    rows = collocations._phrases(docs, [single, pairs], 5, 1000).collect()
    # Each of the five places at which three words begin, with as many words around them as there are.
    assert [x.f for x in rows] == [20] * 5


def test_rare_pairs_are_not_indexed_for_longer_phrases(spark):
    texts = ["a b c"] * 6 + ["c a", "b a c", "a b", "a b a b", None, ""]
    docs = spark.createDataFrame([("en", x) for x in texts], "lang string, text string").coalesce(1)
    words = docs.mapInArrow(collocations._count_words, "lang string, phrase string, w0 long, f long").filter("phrase <> ''")
    single = collocations.PhraseFilter(words, 1)
    pairs = collocations.PhraseFilter(collocations._phrases(docs, [single], 2, 1000).filter("f >= 6"), 2)
    batches = docs.toArrow().to_batches()
    kept = [sum(np.count_nonzero(x) for x in collocations._shards(iter(batches), known, 1000)) for known in ([single], [single, pairs])]
    assert kept == [6 * 3 + 2 + 3 + 2 + 4, 6 * 3]
    assert [x.f for x in collocations._phrases(docs, [single, pairs], 5, 1000).collect()] == [6]
    none = collocations.PhraseFilter(words.filter("false"), 1)
    assert collocations._phrases(docs, [single, none], 5, 1000).isEmpty()


def _expected(rows, least):
    """Every scored phrase by plain counting."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        often = {k: v for k, v in found.items() if v >= least}
        for phrase, a in often.items():
            inside = (k for k in often if len(k) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(k)} ")
            if len(phrase) > 1 and all(often[k] < a for k in inside):
                n, parts = total[lang], [(often[phrase[:k]], often[phrase[k:]]) for k in range(1, len(phrase))]
                score, cut = min((1000 * a * n // (x * y), k) for k, (x, y) in enumerate(parts))
                yield lang, " ".join(phrase), a, *parts[cut], n, score


@pytest.mark.parametrize("shard_words", [collocations.SHARD_WORDS, 50])
def test_collocations_equal_plain_counts(spark, shard_words):
    r = random.Random(4)
    words = "the The cat a_b é 日本 x's new york, city. of! b\tc d\ne f\x0bg".split(" ")
    rows = [(r.choice(["en", "de", None, "und"]), " ".join(r.choices(words, k=r.choice([0, 1, 9, 60])))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, "  \t "), ("fr", "only one"), ("en", "again and " * 3000)] + [("de", "one two three")] * 8
    docs = spark.createDataFrame([(*x, 1, "y") for x in rows], "lang string, text string, f int, phrase string").repartition(5)
    scored = collocations.collocations(docs, min_count=6, shard_words=shard_words)
    want = sorted(_expected(rows, 6))
    assert sorted(map(tuple, scored.collect())) == want
    ranked = collocations.best(scored, 5).collect()
    for lang in {x[0] for x in want}:
        first = sorted((x for x in want if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:5]
        assert [x.phrase for x in sorted((x for x in ranked if x.lang == lang), key=lambda x: x.rank)] == [x[1] for x in first]


def test_longer_phrases_are_summed_without_copies_of_their_rows(spark, capsys):
    rows = [(1, 2, 3, 0, 0, 4), (1, 2, 3, 4, 0, 3), (1, 2, 3, 4, 5, 3), (1, 2, 3, 6, 0, 1), (7, 8, 9, 0, 0, 2)]
    counted = spark.createDataFrame(rows, "w0 long, w1 long, w2 long, w3 long, w4 long, f long")
    found = collocations._summed(counted, 2, 5, 3, lambda frame: frame)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, 0, 0, 11), (1, 2, 3, 4, 0, 6), (1, 2, 3, 4, 5, 3)]
    found.explain()
    assert "Generate" not in capsys.readouterr().out


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
