"""The main text of web pages, by two passes of block rules.

The first pass decides what it can about each block from its markup, its share of linked text, its
length and its share of stop words. The second lets the undecided ones, mostly short, take the label of
the nearest decided block around them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which with you
    aber als am auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie sind
    und von war wie wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils la le les mais ne nous ou par pas pour que qui se
    son sur un une vous
    al como con del el ella ellos era es está la las lo los más no o para pero por que se sin su sus un una y
""".split())

#: Elements whose text is never the article's, and others that end a block.
OUTSIDE = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style svg
                       template textarea title""".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
                      h1 h2 h3 h4 h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th
                      thead tr ul""".split()) | OUTSIDE
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words of class names, ids and roles that mark such text, at the start or the end of a name.
MARKS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie
                     cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo
                     related replies search share sharing sidebar signup social sponsor sponsored subscribe
                     toolbar widget""".split())
SHORT_WORDS = 12
STOP_SHARE = 0.15
LINK_SHARE = 0.5


@dataclass
class _Element:
    tag: str
    outside: bool
    article: int  # number of the article or main element around it, 0 for none
    linked: bool


@dataclass
class _Block:
    outside: bool
    article: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _marked(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I):
        return True
    for name in " ".join(attributes.get(key) or "" for key in ("class", "id", "role")).lower().split():
        words = re.split(r"[-_:]+", name)
        if words[0] in MARKS or words[-1] in MARKS and words[0] not in ("has", "no", "with", "without"):
            return True
    return False


class _Page(HTMLParser):
    """Cuts a page into blocks; forgives elements that are never closed or closed twice."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, 0, False)]
        self.blocks = [_Block(False, 0)]
        self.articles = 0

    def _cut(self) -> None:
        top = self.open[-1]
        if self.blocks[-1].parts or (self.blocks[-1].outside, self.blocks[-1].article) != (top.outside, top.article):
            self.blocks.append(_Block(top.outside, top.article))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._cut()
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            # A new block ends an open paragraph, with what was left open in it.
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == "p":
                    del self.open[at:]
                    break
                if self.open[at].tag in BLOCKS:
                    break
        top = self.open[-1]
        outside = top.outside or tag in OUTSIDE or tag == "header" and not top.article or tag not in ("html", "body") and _marked(dict(attrs))
        article = top.article
        if tag in ("article", "main") and not outside and not article:
            self.articles += 1
            article = self.articles
        self.open.append(_Element(tag, outside, article, top.linked or tag == "a"))
        if tag in BLOCKS or outside != top.outside:
            self._cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                break
            # Inline elements end within their block at the latest.
            if tag not in BLOCKS and self.open[at].tag in BLOCKS:
                return
        else:
            return
        if tag in BLOCKS or self.open[-1].outside != self.blocks[-1].outside:
            self._cut()

    def handle_data(self, data: str) -> None:
        block = self.blocks[-1]
        block.parts.append(data)
        if self.open[-1].linked:
            block.linked += len(data)


def _verdict(block: _Block) -> bool | None:
    """True for article text, False for anything else, None if undecided."""
    if block.outside or block.linked > LINK_SHARE * len(block.text):
        return False
    words = block.text.lower().split()
    if len(words) >= SHORT_WORDS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    # Inside an article, text without stop words may be a list, a table or another language.
    return None if len(words) < SHORT_WORDS or block.article else False


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, one to a line, white space in a block made one space.

    If the page has an ``article`` or ``main`` element with text, only text in there counts. An undecided block
    takes the label of the nearest decided one in the same element; of two as near, inside an
    article the good one wins. If nothing is decided, an article's blocks stay and others go.
    """
    page = _Page()
    page.feed(html)
    page.close()
    blocks = []
    for block in page.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    if any(b.article and not b.outside for b in blocks):
        blocks = [b for b in blocks if b.article]
    labels = [_verdict(b) for b in blocks]
    # Distance to, and label of, the decided block last seen, from either side.
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for at in order:
            if labels[at] is None:
                if blocks[at].article in last:
                    seen, label = last[blocks[at].article]
                    near[at].append((abs(at - seen), label))
            elif labels[at] or not (blocks[at].outside or blocks[at].article):
                # Links and notices within an article say nothing about the text beside them.
                last[blocks[at].article] = (at, labels[at])
    kept = []
    for block, label, around in zip(blocks, labels, near):
        if label is None:
            good = bool(block.article)
            label = min(around, key=lambda x: (x[0], x[1] != good))[1] if around else good
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """``main_text`` of the whole page; null and empty pages have none."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return texts(html)
