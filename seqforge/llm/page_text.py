"""Main text of web pages, by scoring the tree of their elements.

Every paragraph earns points for its length and its commas, less for the share
of its text that is links, and passes them on to the elements around it, fewer
the further out.  The element with the most points holds the article; its siblings are kept if
they score well too or are headings and paragraphs of plain text.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.context import ship_package

# A comment, a tag with its attributes, or a declaration.  A quote only matters after an equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|=)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""", re.I)

WITHOUT_END = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "noframes", "xmp"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "picture", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption", "caption"}
# Elements that a start tag of the same kind closes, up to the element that holds them.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
             "option": ({"option"}, {"select"})}
NO_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "math", "canvas",
              "object", "audio", "video", "template", "head", "map"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Words in a class or id that mark what is not part of an article.
MARKS = {"ad", "ads", "adv", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
         "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
         "navbar", "navigation", "newsletter", "notice", "pagination", "pager", "popup", "promo", "promotion", "related",
         "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
         "widget"}
WHOLE_PAGE = {"html", "body", "main"}
REACH = 5
SIBLING_SHARE = 0.2
MOST_LINKS = 0.25


def _marked(attributes: str) -> bool:
    """Whether attributes say that an element is hidden or no part of an article."""
    for name, *values, hidden in ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if hidden or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id") and any(
                MARKS.intersection(re.split(r"[-_]+", word)) for word in value.split()
                if not word.startswith(("has-", "with-", "no-"))):
            return True
    return False


class Page:
    """Elements in page order (parent, name, whether left out, points) and blocks of text with their elements."""

    def __init__(self, source: str):
        self.parent, self.name, self.out, self.points = [-1], [""], [False], [0.0]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of links
        self.open, self.text, self.linked = [0], [], 0
        self._read(source)
        self._end_block()

    def _read(self, source: str) -> None:
        at = 0
        while tag := TAG.search(source, at):
            self._add(source[at:tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if not name:
                continue
            if tag["end"]:
                self._close(name)
            elif name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
            else:
                self._start(name, tag["attributes"])
        self._add(source[at:])

    def _add(self, text: str) -> None:
        if text and not self.out[self.open[-1]]:
            text = html.unescape(text)
            self.text.append(text)
            if any(self.name[i] == "a" for i in self.open[-4:]):
                self.linked += len(text.strip())

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = next(i for i in reversed(self.open) if self.name[i] not in INLINE)
            self.blocks.append((element, text, min(self.linked / len(text), 1.0)))
        self.text, self.linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self.text.append(" ")
            return
        if name not in INLINE:
            self._end_block()
            if "p" in (self.name[i] for i in self.open[-REACH:]):
                self._close("p")
        if name in CLOSED_BY:
            same, holders = CLOSED_BY[name]
            for i in reversed(self.open):
                if self.name[i] in holders:
                    break
                if self.name[i] in same:
                    self._close(self.name[i])
                    break
        if name in WITHOUT_END:
            return
        above = self.open[-1]
        heads_article = name == "header" and any(self.name[i] == "article" for i in self.open)
        out = self.out[above] or name in NO_ARTICLE or (name == "header" and not heads_article) or (
            name not in WHOLE_PAGE and bool(attributes.strip()) and _marked(attributes))
        self.parent.append(above)
        self.name.append(name)
        self.out.append(out)
        self.points.append(0.0)
        self.open.append(len(self.name) - 1)

    def _close(self, name: str) -> None:
        if name not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.name[self.open[depth]] == name:
                del self.open[depth:]
                return
            if name in INLINE and self.name[self.open[depth]] not in INLINE:
                return

    def _drop_link_lists(self) -> None:
        """Leaves out lists of which every item is a link."""
        lists: dict[int, list[float]] = {}
        for element, _, links in self.blocks:
            if self.name[element] == "li":
                lists.setdefault(self.parent[element], []).append(links)
        menus = {x for x, items in lists.items() if len(items) > 2 and min(items) > 0.9}
        self.blocks = [b for b in self.blocks if self.name[b[0]] != "li" or self.parent[b[0]] not in menus]

    def _score(self) -> None:
        for element, text, links in self.blocks:
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links)
            holder = self.parent[element] if self.name[element] in PARAGRAPHS else element
            for distance in range(REACH):
                if holder < 1:
                    break
                self.points[holder] += points / (1, 2, 6, 9, 12)[distance]
                holder = self.parent[holder]

    def article(self) -> str:
        """Blocks of the best element and of the siblings that go with it, one a line."""
        self._drop_link_lists()
        self._score()
        best = max(range(len(self.points)), key=lambda i: (self.points[i], -i))
        around = best
        while around > 0 and self.name[around] != "article":
            around = self.parent[around]
        best = around if around > 0 else best  # an article element holds the whole article
        # Where each element belongs: to the best one, to a sibling of it, or elsewhere (parents come first).
        branch = [-1] * len(self.parent)
        for i in range(len(branch)):
            above = self.parent[i]
            branch[i] = i if i == best or (above == self.parent[best] and above >= 0) else branch[above] if i else -1
        enough = SIBLING_SHARE * self.points[best]

        def kept(element: int, links: float) -> bool:
            found = branch[element]
            if found == best:
                return True
            if found == -1:  # text beside the best element, without an element of its own
                return element == self.parent[best] and links < MOST_LINKS
            return (self.points[found] >= enough > 0) or (self.name[found] in PARAGRAPHS and links < MOST_LINKS)

        return "\n".join(text for element, text, links in self.blocks if kept(element, links))


def main_text(source: str) -> str:
    """The article of a page, with character references decoded and white space inside a block as one space."""
    return Page(source).article()


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with a column ``into`` holding the main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out; the text of the article is complete.  A null or empty page, and one
    without text, gives an empty text.  Of elements with equal points the outer one wins.
    An existing column ``into`` is replaced; rows and other columns stay as they are.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn(into, F.pandas_udf(_main_texts, "string")(F.coalesce(F.col(source), F.lit(""))))
