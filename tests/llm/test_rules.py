"""Quality rules against plain loops over small texts made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from marquee.llm import rules

PROSE = "The cat sat on the mat and it was warm in the house of the old man.\n"
TEXTS = [
    None, "", " \n\t ", "one", "a a", "a a a", "a a a a a", "a b c a b c\na b c\na b c", "x y z\n\n\nx y z\n  \nx  y z",
    "É ２3 … #*$%&|<> \x0b|\x0c<\r>", PROSE * 9, " ".join(f"The word{n} of house{n}" for n in range(40)),
    " ".join(f"{n}# * and | the" for n in range(40)), "w" * 70_000, "the same " * 20_000,
]


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "clashing") for i, t in enumerate(TEXTS)] + [(None, PROSE * 9, None), (10, PROSE * 9, "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    return rules.apply_rules(rules.measure(docs)).collect()


def test_counts_equal_plain_loops(judged):
    assert len(judged) == len(TEXTS) + 2
    for row in judged:
        text = TEXTS[10 if row.doc_id is None else row.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _counts(text)
        n, *_, repeated = _counts(text)
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)


def test_verdicts_name_the_broken_rules(judged):
    broken = {row.doc_id: set(row.broken) for row in judged if row.doc_id is not None}
    assert all(row.kept == (not row.broken) for row in judged)
    assert broken[11] == set()
    assert broken[12] == {"symbols per word", "mean word length", "repeated words"}
    assert "repeated words" in broken[10] and "repeated lines" in broken[10]
    assert "words" in broken[0] and "words" in broken[13]


def test_own_rules_and_no_python(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b c")], "doc_id long, text string")
    frame = rules.apply_rules(rules.measure(docs), [rules.Rule("short", "n_words", at_most=2)], base=[])
    assert {r.doc_id: r.kept for r in frame.collect()} == {1: True, 2: False}
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert rules.apply_rules(rules.measure(docs.limit(0))).count() == 0
