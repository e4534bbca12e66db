"""The main text of web pages, told from menus and notices by a model of the page's element tree.

Every block element is content or not. What an element looks like (its tag, the words of its class
and id, how long its text is and how much of it is links) speaks for one or the other. So does the region
it lies in, such as an article, a sidebar or the readers' comments, and so does its parent: the parts of
an article are mostly article, the parts of a menu are not. The model's numbers are counted on labelled pages. Messages passed up the tree and down again (sum-product) then
give each element the exact probability that it is content, all evidence on the page considered.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, row_of, unpack
from tunelens.llm.labelled_pages import PAGES

#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset(
    "head title script style noscript template iframe object svg canvas audio video select textarea button".split()
)
#: Elements that can stand in a head; any other ends it, as its closing tag may be left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
#: Elements that an opening tag of the same group ends.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
SCOPES = frozenset("ul ol dl table article section div body html main aside nav footer header form".split())
#: Words in class, id and role attributes that name a part of a page.
PARTS = {
    "content": "article content main post entry story body text",
    "other": "nav menu navbar navigation header masthead footer sidebar aside ad ads advert advertisement sponsored banner "
    "cookie cookies consent notice alert popup modal comment comments reply disqus form search login subscribe newsletter "
    "share social related recommended promo widget breadcrumb breadcrumbs pagination copyright toolbar",
}
PART_OF = {word: part for part, words in PARTS.items() for word in words.split()}
#: Elements that begin a region of a page by themselves.
REGIONS = {"article": "content", "main": "content", "header": "header"} | dict.fromkeys(("nav", "aside", "footer", "form"), "other")
#: Words for the head of a page or of an article.
HEADERS = frozenset(("header", "masthead"))


@dataclass
class Element:
    tag: str
    parent: int
    words: tuple = ()
    hidden: bool = False
    chars: int = 0
    linked: int = 0
    below: int = 0
    titled: bool = False
    region: str = "none"
    attrs: dict = field(default_factory=dict)


class Page(HTMLParser):
    """Block elements of a page in page order, and its lines of text with the element of each."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1)]
        self.lines: list[tuple[int, str]] = []
        self._open, self._tags, self._text, self._links = [0], ["html"], [], 0
        self.feed(html or "")
        self.close()
        self._end_line()
        for element in reversed(self.elements[1:]):
            above = self.elements[element.parent]
            above.below += element.below + element.chars
            above.titled |= element.titled or element.tag == "h1"
        for element in self.elements[1:]:
            element.region = _region(element, self.elements[element.parent].region)

    def _end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text = []
        if line:
            self.lines.append((self._open[-1], line))

    def _close_to(self, place: int) -> None:
        if any(t not in INLINE for t in self._tags[place:]):
            self._end_line()
        for tag in self._tags[place:]:
            if tag == "a":
                self._links -= 1
            elif tag not in INLINE:
                self._open.pop()
        del self._tags[place:]

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element among ``tags`` within the current scope, or 0."""
        for place in range(len(self._tags) - 1, 0, -1):
            if self._tags[place] in tags:
                return place
            if self._tags[place] in SCOPES:
                return 0
        return 0

    def _end_head(self, anywhere: bool = False) -> None:
        """Closes a head that is the innermost open element, or one that is open ``anywhere``."""
        if "head" in (self._tags if anywhere else self._tags[-1:]):
            self._close_to(self._tags.index("head"))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head(anywhere=tag == "body")
        if tag == "br":
            self._text.append(" ")
        if tag in ("html", "br") or tag in VOID and tag in INLINE:
            return
        if tag not in INLINE:
            ended = self._last(SIBLINGS[tag].split()) if tag in SIBLINGS else self._last(("p",))
            if ended:
                self._close_to(ended)
            self._end_line()
        if tag in VOID:
            return
        self._tags.append(tag)
        if tag == "a":
            self._links += 1
        elif tag not in INLINE:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower() if named else ""
            hidden = tag in HIDDEN or self.elements[self._open[-1]].hidden
            words = tuple(re.findall("[a-z]+", spaced))
            self.elements.append(Element(tag, self._open[-1], words, hidden, attrs=dict(attrs)))
            self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self._tags) - 1, 0, -1):
            if self._tags[place] == tag:
                return self._close_to(place)
            if tag in INLINE and self._tags[place] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if self._tags[-1] == "head" and data.strip():
            self._end_head()
        element = self.elements[self._open[-1]]
        if not element.hidden:
            self._text.append(data)
            element.chars += len(data)
            element.linked += len(data) * (self._links > 0)


def _region(element: Element, outer: str) -> str:
    """The kind of region an element lies in: content, header, other or none.

    The head of an article is part of it. What holds the page's title is no sidebar or form, but wraps the
    page. Within a menu, sidebar or comment, only an article of its own begins content again.
    """
    if element.tag == "body":
        return outer
    parts = {"header" if word in HEADERS else PART_OF[word] for word in element.words if word in PART_OF}
    own = next((part for part in ("other", "header", "content") if part in parts), None)
    if own != "other":
        own = REGIONS.get(element.tag, own)
    if own == "header":
        return outer if outer in ("content", "other") else own
    if own == "other":
        return outer if element.titled else own
    if own == "content" and outer == "other" and element.tag not in REGIONS:
        return outer
    return own or outer


def _looks(element: Element) -> tuple:
    """What the model sees of an element, one value per feature."""
    part = next((PART_OF[w] for w in element.words if PART_OF.get(w) == "other"), None)
    part = part or next((PART_OF[w] for w in element.words if w in PART_OF), "none")
    length = min(int(math.log2(1 + element.chars / 40)), 3) if element.chars else "none"
    below = min(int(math.log2(1 + element.below / 100)), 3) if element.below else "none"
    links = round(2 * element.linked / element.chars) if element.chars else 0
    return ("region", element.region), ("tag", element.tag), ("part", part), ("length", length), ("below", below), ("links", links)


@dataclass(frozen=True)
class ContentModel:
    """Log odds of each look, and the chance of content below content and below anything else."""

    looks: dict
    below_content: float
    below_other: float

    def log_odds(self, elements: Sequence[Element]) -> list[float]:
        """Log odds that each element is content, by one pass up the tree and one down."""
        own = [sum(self.looks.get(look, 0.0) for look in _looks(e)) for e in elements]
        a, c = self.below_content, self.below_other
        upward = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            odds = math.exp(max(-50.0, min(own[i], 50.0)))
            upward[i] = math.log((a * odds + 1 - a) / (c * odds + 1 - c))
            own[elements[i].parent] += upward[i]
        result = [own[0] + math.log(c / (1 - c))] + [0.0] * (len(elements) - 1)
        for i in range(1, len(elements)):
            odds = math.exp(max(-50.0, min(result[elements[i].parent] - upward[i], 50.0)))
            result[i] = own[i] + math.log((a * odds + c) / ((1 - a) * odds + 1 - c))
        return result


def train(pages: Sequence[str] = PAGES) -> ContentModel:
    """Counts the model's numbers on labelled pages."""
    seen = defaultdict(lambda: [0.5, 0.5])
    values, totals, edges = defaultdict(set), [0, 0], [[1, 1], [1, 1]]
    for html in pages:
        filled = re.sub(r"\[(\d+)\]", lambda m: " ".join(["filler"] * int(m[1])), html)
        elements, labels = Page(filled).elements, []
        for e in elements:
            inherited = labels[e.parent] if e.parent >= 0 else False
            labels.append("main" in e.attrs or inherited and "other" not in e.attrs)
            totals[labels[-1]] += 1
            if e.parent >= 0:
                edges[labels[e.parent]][labels[-1]] += 1
            for look in _looks(e):
                seen[look][labels[-1]] += 1
                values[look[0]].add(look)
    looks = {}
    for (name, value), (other, main) in seen.items():
        spread = 0.5 * len(values[name])
        looks[name, value] = math.log(main / (totals[1] + spread)) - math.log(other / (totals[0] + spread))
    return ContentModel(looks, *(edges[label][1] / sum(edges[label]) for label in (1, 0)))


def plain_text(html: str | None) -> str:
    """All visible text of a page, one paragraph per line of text."""
    page = Page(html)
    return "\n\n".join(line for i, line in page.lines if not page.elements[i].hidden)


def main_text(html: str | None, model: ContentModel) -> str:
    """The text of the elements that are more likely content than not."""
    page = Page(html)
    odds = model.log_odds(page.elements)
    return "\n\n".join(line for i, line in page.lines if odds[i] > 0 and not page.elements[i].hidden)


def extract_main_text(
    pages: DataFrame, html: str = "html", into: str = "text", columns: Sequence[str] | None = None
) -> DataFrame:
    """``pages`` with a column ``into`` that holds the main text, empty if there is none.

    Blocks of text are joined by empty lines; white space within a block is one blank. A null or empty
    page has an empty text, repeated rows are treated alike, and an empty table gives an empty result. An input column named ``into`` is replaced. ``columns`` names the input
    columns to return, all by default.
    """
    model = train()

    @F.pandas_udf("string")
    def extracted(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, model) for h in sources], dtype="object")

    return unpack(pages.select(row_of(pages, columns), extracted(F.col(html)).alias("main")), into, F.col("main"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = extract_main_text(corpus_table(spark, tables_dir, "pages"), columns=["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("long"))
