"""A plain reference for review-div extraction, built on the standard html.parser.

Slow but simple: the tests check the library's one-pass scanner against it.
"""

from __future__ import annotations

from html.parser import HTMLParser

_RAW_TEXT_TAGS = ("script", "style")


class _ReviewCollector(HTMLParser):
    """Collects the text of every element ``<tag class="cls">`` in document order.

    The text of an element is all text inside it, nested tags removed, with
    entities decoded.  Text inside ``script`` and ``style`` never counts, and
    markup inside them is not parsed (the parser treats it as raw text).
    """

    def __init__(self, tag: str, cls: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.cls = cls
        self.pieces: list[list[str]] = []
        # One entry per open element of ``tag``: the index of its piece, or
        # None when it is not a matching element.
        self.open: list[int | None] = []
        self.raw_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT_TAGS:
            self.raw_depth += 1
            return
        if tag != self.tag:
            return
        cls = None
        for name, value in attrs:
            if name == "class":
                cls = value
                break
        if cls == self.cls:
            self.pieces.append([])
            self.open.append(len(self.pieces) - 1)
        else:
            self.open.append(None)

    def handle_startendtag(self, tag, attrs):
        if tag == self.tag:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT_TAGS:
            self.raw_depth = max(0, self.raw_depth - 1)
        elif tag == self.tag and self.open:
            self.open.pop()

    def handle_data(self, data):
        if self.raw_depth:
            return
        for index in self.open:
            if index is not None:
                self.pieces[index].append(data)


def extract_pieces(html: str | None, tag: str = "div", cls: str = "text show-more__control"):
    """The stripped text of each matching element, in document order.

    NULL html gives None.
    """
    if html is None:
        return None
    parser = _ReviewCollector(tag, cls)
    parser.feed(html)
    parser.close()
    return ["".join(parts).strip() for parts in parser.pieces]


