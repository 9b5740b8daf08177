"""Review text extraction from raw HTML pages.

Spark has no HTML parser, and Spark's regular expressions cannot track
nested ``div`` elements, entities and script content, so this is the one
step that runs in Python: an Arrow UDF over the ``html`` column, which turns
only a few pages of a batch into Python objects at a time.  The scan reads tags, comments and script content by the
tokenizing rules of the HTML standard, in one pass: a tag, comment or quoted
value without an end runs to the end of the page, so no character is read
over and over.  Everything before and after it (choosing pages, normalizing,
tokenizing, counting) is built from Spark SQL functions.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers run this module's functions; ship them by value so that the
# workers need only pyarrow and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVIEW_TAG = "div"
REVIEW_CLASS = "text show-more__control"

PAGES_AT_ONCE = 64

# Markup, in this order: a comment; a declaration, processing instruction or nameless end tag; a start
# or end tag, in which only a value right after '=' is quoted; markup without an end, to the end of the page.
# Repeats give nothing back, so each of them reads its characters once.
_MARKUP = re.compile(
    r"""<!(?=--).*?-->
      | <(?:!(?!--) | \? | /(?![a-zA-Z]))[^>]*+>
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+" | '[^']*+' | [^\s>"'][^\s>]*+ | (?=>)))*+)>
      | <[a-zA-Z/!?].*+""",
    re.S | re.X)

_ATTRIBUTE = re.compile(
    r"""(?P<name>[^\s/=]++)(?:\s*+=\s*+(?:"(?P<double>[^"]*+)" | '(?P<single>[^']*+)' | (?P<bare>[^\s"']\S*+)))?""", re.X)

# Elements whose content is raw text, not markup, and never counts as text.
_RAW_TEXT_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I) for name in ("script", "style")}


def _attribute(attributes: str, wanted: str) -> str | None:
    """The decoded value of the first attribute called ``wanted``."""
    for found in _ATTRIBUTE.finditer(attributes):
        if found["name"].lower() == wanted:
            value = found["double"] or found["single"] or found["bare"] or ""
            return html.unescape(value)
    return None


class Element(NamedTuple):
    """An element that was looked for: its place in the list of kinds, the outer element it lies in, and its text."""

    kind: int
    outer: int | None
    text: str


def find_elements(doc: str, kinds: Sequence[tuple[str, str]]) -> list[Element]:
    """Every element whose (tag, class attribute) is one of ``kinds``, in document order.

    The text of an element is all text inside it with nested tags removed
    and entities decoded, stripped of outer white space; ``<br>`` adds nothing.
    Text inside ``script`` and ``style`` never counts, and markup there is not
    parsed.  An element left open runs to the end of the page.  ``outer`` is the
    index of the innermost element of the first kind around it.
    """
    tags = {tag for tag, _ in kinds}
    texts: list[str] = []       # all text inside elements looked for, in order
    found: list[list] = []      # kind, outer element, and where it begins and ends in ``texts``
    open_elements: dict[str, list[int | None]] = {tag: [] for tag in tags}  # None: not one of the kinds
    outer: list[int] = []
    active = pos = 0
    while pos < len(doc):
        markup = _MARKUP.search(doc, pos)
        start = markup.start() if markup else len(doc)
        if active and start > pos:
            texts.append(html.unescape(doc[pos:start]))
        if markup is None:
            break
        pos = markup.end()
        name = (markup["name"] or "").lower()
        closes = bool(markup["end"])
        closed_at_once = not closes and bool(name) and markup["attributes"].endswith("/")
        if name in _RAW_TEXT_END and not closes and not closed_at_once:
            raw_end = _RAW_TEXT_END[name].search(doc, pos)
            pos = raw_end.end() if raw_end else len(doc)
        elif name in tags:
            if not closes:
                wanted = (name, _attribute(markup["attributes"], "class"))
                if wanted in kinds:
                    kind = kinds.index(wanted)
                    open_elements[name].append(len(found))
                    found.append([kind, outer[-1] if outer else None, len(texts), None])
                    active += 1
                    if kind == 0:
                        outer.append(len(found) - 1)
                else:
                    open_elements[name].append(None)
            if (closes or closed_at_once) and open_elements[name]:
                element = open_elements[name].pop()
                if element is not None:
                    found[element][3] = len(texts)
                    active -= 1
                    if outer and outer[-1] == element:
                        outer.pop()
    return [Element(kind, around, "".join(texts[begin:end]).strip()) for kind, around, begin, end in found]


def extract_pieces(doc: str | None, tag: str = REVIEW_TAG, cls: str = REVIEW_CLASS):
    """The text of each ``<tag class="cls">`` element, in document order; NULL html gives None."""
    return None if doc is None else [element.text for element in find_elements(doc, [(tag, cls)])]


def _page_by_page(pages: pa.Array, read: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """``read`` of every page; only a few pages and their results are Python objects at a time."""
    parts = [pa.array([read(page.as_py()) for page in pages[i : i + PAGES_AT_ONCE]], kind)
             for i in range(0, len(pages), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


# A single review and the parts inside it.
REVIEW_PARTS = [
    ("div", "lister-item user-review"),
    ("span", "rating-other-user-rating"),
    ("span", "display-name-link"),
    ("span", "review-date"),
    (REVIEW_TAG, REVIEW_CLASS),
]


def single_reviews(doc: str | None) -> list[list[str | None]]:
    """(score, author, date, text) of each review of a page as written; None for a missing part."""
    reviews: dict[int, list[str | None]] = {}
    for place, element in enumerate(find_elements(doc or "", REVIEW_PARTS)):
        if element.kind == 0:
            reviews[place] = [None] * (len(REVIEW_PARTS) - 1)
        elif element.outer is not None and reviews[element.outer][element.kind - 1] is None:
            reviews[element.outer][element.kind - 1] = element.text
    return list(reviews.values())


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def single_reviews_column(pages: pa.Array) -> pa.Array:
    """``single_reviews`` of an html column."""
    return _page_by_page(pages, single_reviews, pa.list_(pa.list_(pa.string())))


EXTRACT_TYPE = T.StructType([
    T.StructField("pieces", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
])


def review_text_udf(tag: str = REVIEW_TAG, cls: str = REVIEW_CLASS):
    """An Arrow UDF: html -> struct(pieces int, review_text string).

    ``review_text`` joins the stripped pieces with one space; a page without
    a matching element gives ('', 0); NULL html gives NULL.
    """
    kind = pa.struct([("pieces", pa.int32()), ("review_text", pa.string())])

    def joined(page: str | None) -> dict:
        pieces = extract_pieces(page, tag, cls)
        return {} if pieces is None else {"pieces": len(pieces), "review_text": " ".join(pieces)}

    @F.arrow_udf(EXTRACT_TYPE)
    def extract(html: pa.Array) -> pa.Array:
        return _page_by_page(html, joined, kind)

    return extract


def review_text(html: Column, tag: str = REVIEW_TAG, cls: str = REVIEW_CLASS) -> Column:
    """Column of struct(pieces, review_text) extracted from an html column."""
    return review_text_udf(tag, cls)(html)
