"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
its number of words and its link density, those of its neighbours, and whether
it stands in an element meant for the article or for the page's furniture.
The tree is trained on the labelled blocks below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geosight.llm.batches import text_slices

#: Labelled blocks: place (1 article, -1 furniture, 0 neither), words, link density in percent, the two of the
#: block before, the two of the block after, and whether the block is main text.
LABELLED_BLOCKS = """
 1   6   0   0   0  80   0  1
 1   1   0  60   0  40   2  1
 1   2   0   5   0   1   0  1
 1   1   0   1   0   0   0  1
 1  45   4   8   0  90   1  1
 1 120   0  45   0   3   0  1
 1   3   0  70   0   0   0  1
 1  12  40  60   0  30   0  1
 1   5 100  50   0  40   0  1
 1  25  60  30   5  30   0  1
 1   9   0   0   0  12   0  1
 1  80   0  30   0   3 100  1
 1  20   0  60   0   2 100  1
 1   6   0  60   0   4 100  1
 1   3   0  20   0   2 100  1
 1   1   0  15   0   3 100  1
 1 200   1  80   0   2 100  1
 1  40   3   2 100  50   0  1
 1   7   0   3 100  80   0  1
 1   2   0   4 100   3 100  1
 1   4 100   3 100   5 100  0
 1   2 100   4 100   3 100  0
 1   6 100   2 100   4 100  0
-1  70   0   5   0  80   0  0
-1   8   0  90   0   0   0  0
-1   1   0   0   0   6   0  0
-1   3 100   2 100   4 100  0
-1  30  10  40   0  12   0  0
-1 150   2  60   0   9   0  0
-1   1 100   0   0   1 100  0
-1  14   0   1 100   8   0  0
 0   7   0   3 100  85   0  1
 0   3   0   0   0  14   0  1
 0   4   0   1   0  11   0  1
 0   6   0   2 100  25   0  1
 0  13   0   3   0   0   0  1
 0  11   0   2   0   2   0  1
 0  12   0   5   0   2 100  1
 0  90   0   7   0  60   3  1
 0  40   5  90   0  12   0  1
 0  18   0  50   0  70   0  1
 0   4   0  60   0  55   0  1
 0 200   1   2 100   3 100  1
 0  30   0   0   0   0   0  1
 0  55  20  40   0   4   0  1
 0   3   0  40   0  30   0  1
 0  24   0   4   0   2   0  1
 0   9   0  35   0   0   0  1
 0  80   0  40   0   3 100  1
 0  35   0  70   0   2 100  1
 0  28   0   3 100   4 100  1
 0   5   0   2 100   3 100  0
 0   3   0   0   0   1   0  0
 0   2   0   1   0   2   0  0
 0   6   0   4   0   1   0  0
 0   2 100   2 100   2 100  0
 0   1 100   0   0   3 100  0
 0   4 100  60   0   3 100  0
 0  12  90   5 100   6 100  0
 0  40  80  10  90   8 100  0
 0  22  70   3 100   4  80  0
 0   5   0   4 100   0   0  0
 0   8  50   2 100   3 100  0
 0   4   0   5   0   3 100  0
"""

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "select",
          "textarea", "button", "canvas", "audio", "video", "datalist"}
#: What may stand in a page's head; anything else ends it, as its end tag may be left out.
HEAD = {"head", "title", "meta", "link", "base", "style", "script", "noscript", "template"}
#: Elements that never stand in a button or a list of options, so that one left open ends before them.
NOT_IN_BUTTONS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "article", "main", "section", "header", "footer", "nav",
                  "aside", "form", "table", "ul", "ol", "blockquote", "pre"}
FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
          "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that the parser keeps track of: those above that may hold others.
CONTAINERS = HIDDEN | FURNITURE | {"article", "main", "form", "header", "section", "div", "ul", "ol", "table",
                                   "blockquote", "details"}
#: Names of furniture in a class, id or role, and words that may follow them ("comment-list", but not "comments-open").
NAMES = (r"ads?|adsbygoogle|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
         r"cookies?|disqus|footer|menu|modal|nav|navigation|newsletter|notices?|popup|promo|promoted|related|replies|"
         r"reply|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget")
PARTS = (r"area|articles|bar|block|body|bottom|box|buttons?|container|content|form|icons|inner|items?|left|links?|list|"
         r"main|media|message|panel|posts|right|section|slot|text|thread|title|top|unit|wrap|wrapper|[0-9]")
FURNITURE_NAME = re.compile(
    rf"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)-)(?:{NAMES})(?:-?(?:{PARTS}))*$")
HEADER_NAME = re.compile(r"(?:(?:global|page|site|top)-?)?header|masthead")


@lru_cache(1 << 14)
def named_as(names: str) -> str:
    """What the names of an element say it is: ``furniture``, ``header`` or nothing."""
    words = [re.sub(r"(?<=[a-z0-9])(?=[A-Z])|_", "-", name).lower() for name in names.split()]
    if any(map(FURNITURE_NAME.search, words)):
        return "furniture"
    return "header" if any(map(HEADER_NAME.fullmatch, words)) else ""


class Element:
    """An element that may hold others, with what is known of its content once the page is read."""

    __slots__ = ("parent", "tag", "named", "hides", "hidden", "words", "has_main", "has_title", "place")

    def __init__(self, parent: Element | None, tag: str, named: str = "", hides: bool = False):
        self.parent, self.tag, self.named, self.hides = parent, tag, named, hides
        self.hidden = hides or parent is not None and parent.hidden
        self.words, self.has_main, self.has_title, self.place = 0, tag == "main", False, 0


class BlockParser(HTMLParser):
    """Collects blocks as (element, words, link density, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Element, int, float, str]] = []
        self.elements: list[Element] = []
        self._open = [Element(None, "")]
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            linked = min(self._linked, len(words))
            self._open[-1].words += len(words) - linked
            self.blocks.append((self._open[-1], len(words), linked / len(words), " ".join(words)))
        self._text, self._linked = [], 0

    def _leave(self, tag: str) -> None:
        """Ends an element whose end tag is missing; what was opened inside it stays open."""
        for i, left in enumerate(self._open):
            if left.tag == tag:
                del self._open[i]
                for parent, element in zip(self._open[i - 1:], self._open[i:], strict=False):
                    element.parent, element.hidden = parent, element.hides or parent.hidden
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._open[-1].hidden:
            if tag not in HEAD:
                self._leave("head")
            if tag in NOT_IN_BUTTONS:
                self._leave("button")
                self._leave("select")
        if tag in BLOCKS:
            self._end_block()
            self._in_link = False
        elif tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._in_link = True
        if tag == "h1":
            self._open[-1].has_title = True
        if tag in CONTAINERS:
            hides = tag in HIDDEN or any(
                k == "hidden" or k == "aria-hidden" and v == "true"
                or k == "style" and v and re.search(r"display\s*:\s*none", v) for k, v in attrs)
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self._open.append(Element(self._open[-1], tag, named_as(names) if names else "", hides))
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        if tag in CONTAINERS:
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._leave("head")
        if not self._open[-1].hidden:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.split())

    def close(self) -> None:
        """Ends the page and finds the place of every element: 1 article, -1 furniture, 0 neither."""
        super().close()
        self._end_block()
        titled = any(e.has_title for e in self.elements) or self._open[0].has_title
        for article in [e for e in self.elements if e.tag == "article"][:0 if titled else 1]:
            article.has_title = titled = True
        for e in reversed(self.elements):
            e.parent.words += e.words
            e.parent.has_main |= e.has_main
            e.parent.has_title |= e.has_title
        for e in self.elements:
            e.place = self._place(e, titled)

    def _place(self, e: Element, titled: bool) -> int:
        above = e.parent.place
        if e.tag == "main":
            return 1
        if above == -1 or e.tag in FURNITURE:
            return -1
        if e.tag == "form" or e.named == "furniture":
            # One that holds the page's title and most of its words lies around the whole page.
            around = e.has_title or e.tag == "form" and not titled
            if not (e.has_main or around and 2 * e.words > self._open[0].words):
                return -1
        if above != 1 and (e.tag == "header" or e.named == "header") and not e.has_main:
            return -1
        return 1 if e.tag == "article" else above


def blocks_of(html: str) -> list[tuple[int, int, float, str]]:
    """(place, words, link density, text) of every block."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return [(element.place, *rest) for element, *rest in parser.blocks]


def block_features(blocks: list[tuple[int, int, float, str]]) -> np.ndarray:
    """Per block: place, words, link density, then words and link density of the blocks before and after."""
    own = np.array([b[:3] for b in blocks], float).reshape(-1, 3)
    around = np.zeros((len(own) + 2, 2))
    around[1:-1] = own[:, 1:]
    return np.column_stack([own, around[:-2], around[2:]])


def grow_tree(rows: np.ndarray, good: np.ndarray) -> tuple | bool:
    """A decision tree as nested (feature, split, at most, above), with the Gini index; leaves are booleans."""
    if good.all() or not good.any():
        return bool(good.all())
    best = (np.inf, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for split in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= split
            impurity = sum(part.sum() * p * (1 - p) for part in (low, ~low) for p in (good[part].mean(),))
            best = min(best, (float(impurity), f, float(split)))
    if best[0] == np.inf:
        return bool(good.mean() >= 0.5)
    _, f, split = best
    low = rows[:, f] <= split
    return f, split, grow_tree(rows[low], good[low]), grow_tree(rows[~low], good[~low])


def trained_tree(labelled: str = LABELLED_BLOCKS) -> tuple | bool:
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    table[:, [2, 4, 6]] /= 100
    return grow_tree(table[:, :-1], table[:, -1] == 1)


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, split, low, high = tree
        tree = low if row[feature] <= split else high
    return tree


def main_text(html: str, tree: tuple | bool) -> str:
    """Main blocks in page order, joined by an empty line."""
    blocks = blocks_of(html)
    rows = block_features(blocks)
    return "\n\n".join(b[3] for b, row in zip(blocks, rows, strict=True) if is_main(tree, row))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a NULL page or one without main text gives an empty text.

    Pages are read whole, however long; repeated rows each give a row.
    """
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pages in text_slices(batches, "html"):
            texts = [main_text(p.decode("utf-8", "replace"), tree) for p in pages]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {key}, url string, text string, n_chars bigint")
