"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

``measure`` counts words, symbols, repeated lines, repeated word windows and stop
words of every whole text; ``apply_rules`` turns a table of ``Rule`` rows into one
boolean expression each.  Nothing is shuffled and no Python runs over the texts.

A null text counts as an empty one and fails for want of words.  Repeated rows are
judged alike.  Columns of the input other than those in ``keep`` play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 3

# Frequent function words of English, German, French and Spanish; prose in any of them is full of these.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der die ein eine für im ist mit nicht sich sie und von zu "
    "au avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "con del el es las los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``count`` / ``per`` (``count`` alone without ``per``) lies within the limits; None: no limit.

    Both are columns of the measures.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


#: Fail a text whatever the other rules say.
BASE_RULES = [
    Rule("words", "n_words", at_least=50),
    Rule("repeated words", "n_repeat_words", "n_words", at_most=0.5),
]

RULES = [
    Rule("mean word length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols per word", "n_symbols", "n_words", at_most=0.1),
    Rule("stop words", "n_stop_words", "n_words", at_least=0.06),
    Rule("repeated lines", "n_dup_lines", "n_lines", at_most=0.3),
]

#: Sorting plain numbers is fast, so a first pass sorts 33 bits of each window's hash above the window's place.
_PLACE = (1 << 31) - 1


def _window_hash(place: Column) -> Column:
    return F.xxhash64(*[F.col("_words")[place + k] for k in range(WINDOW)])


def _neighbours(ordered: str, equal: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """The places of all entries of a sorted array that are equal to the entry before or after them."""
    pairs = F.greatest(F.size(ordered) - 1, F.lit(0))
    found = F.zip_with(
        F.slice(ordered, 1, pairs), F.slice(ordered, 2, pairs), lambda a, b: F.when(equal(a, b), F.array(place(a), place(b)))
    )
    return F.array_distinct(F.flatten(F.filter(found, lambda p: p.isNotNull())))


def _count(value: Column) -> Column:
    return value.cast("long")


def measure(docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the counts that rules are made of.

    ``n_repeat_words`` counts the words that lie in a window of three words found
    twice or more in the text; ``n_dup_lines`` the lines with a word that equal an
    earlier line.
    """
    kept = F.struct(*keep).alias("_kept")
    text = F.coalesce(F.col("text"), F.lit(""))
    written = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    inner = F.btrim("_text", F.lit(SPACE))
    split = docs.select(kept, text.alias("_text")).select(
        "_kept",
        "_text",
        F.when(inner != "", F.split(inner, _SPACES)).otherwise(F.array().cast("array<string>")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(_WORD)).alias("_lines"),
    )
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    packed = F.transform(starts, lambda _, i: _window_hash(i).bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")))
    alike = _neighbours("_packed", lambda a, b: F.shiftright(a, 31) == F.shiftright(b, 31), lambda a: a.bitwiseAND(_PLACE).cast("int"))
    alike = F.transform(alike, lambda i: F.struct(_window_hash(i).alias("h"), i.alias("i")))
    ordered = split.withColumn("_packed", F.sort_array(packed)).withColumn("_alike", F.sort_array(alike))
    places = F.array_sort(_neighbours("_alike", lambda a, b: a["h"] == b["h"], lambda a: a["i"]))
    # A window at p adds the words that the window before it does not cover.
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        places, start, lambda s, p: F.struct((s["words"] + F.least(F.lit(WINDOW), p - s["last"])).alias("words"), p.alias("last"))
    )
    return ordered.select(
        "_kept.*",
        _count(F.size("_words")).alias("n_words"),
        _count(F.length("_text") - F.length(F.regexp_replace("_text", f"{_WORD}+", ""))).alias("word_chars"),
        _count(F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        _count(F.size("_lines")).alias("n_lines"),
        _count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        _count(covered["words"]).alias("n_repeat_words"),
        _count(F.size(F.filter("_words", lambda w: w.isin(written)))).alias("n_stop_words"),
    )


def _broken(rule: Rule) -> Column:
    value = F.col(rule.count) if rule.per is None else F.try_divide(rule.count, rule.per)
    low = F.lit(False) if rule.at_least is None else value < rule.at_least
    high = F.lit(False) if rule.at_most is None else value > rule.at_most
    return F.coalesce(low | high, F.lit(True))


def _names(rules: Sequence[Rule]) -> Column:
    return F.filter(F.array(*[F.when(_broken(r), F.lit(r.name)) for r in rules]), lambda n: n.isNotNull())


def apply_rules(measured: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken``, the names of all rules that the text breaks.

    ``kept`` is true when no rule is broken.  A rule whose value is undefined counts as broken.
    """
    judged = measured.withColumns({"_base": _names(base), "_other": _names(rules)})
    return judged.select(
        *measured.columns,
        (F.size("_base") > 0).alias("base_failed"),
        (F.size("_base") + F.size("_other") == 0).alias("kept"),
        F.concat("_base", "_other").alias("broken"),
    )
