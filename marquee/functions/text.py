"""Normalization and tokenization of review text, as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.parse import WHITE_SPACE_CLASS

# The 46 stop words dropped before counting review words (a lone hyphen is
# one of them), in code-point order.
STOP_WORDS = (
    "- a an and are as at be but by do film for from has have he her his i in "
    "into is it it's its me movie my not of on one or she so that the they this "
    "to was we where with you"
).split(" ")

# Punctuation deleted from review text before tokenizing; deleted, not
# replaced by a space, so 'end.Start' becomes 'endstart'.
DELETED_PUNCTUATION = ",;:()!?."

# Token splitting: at each single space, or at every run of Unicode white
# space (line breaks and no-break spaces included).
SINGLE_SPACE = "single_space"
ANY_WHITE_SPACE = "any_white_space"


def normalize(text: Column) -> Column:
    """Delete the punctuation characters and lower-case."""
    return F.lower(F.translate(text, DELETED_PUNCTUATION, ""))


def tokens(text: Column, split: str = SINGLE_SPACE) -> Column:
    """Non-empty tokens of ``text`` that are not stop words, in text order."""
    if split == SINGLE_SPACE:
        parts = F.split(text, " ")
    elif split == ANY_WHITE_SPACE:
        parts = F.split(text, f"{WHITE_SPACE_CLASS}+")
    else:
        raise ValueError(f"unknown split {split!r}")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(parts, lambda t: (t != "") & ~F.array_contains(stop, t))
