"""The main text of web pages, by text-to-tag ratios over parser events.

The standard library's parser streams a page as events, which give one line
for each block of text. Menus and lists of links have many tags for little
text, articles few for much. The ratios are smoothed over neighbouring lines
and split at a threshold. An article element is the article; else the
container that holds the lines above the threshold is, with all its blocks,
short ones too. Elements that are never part of an article are left out
wherever they stand.

Pages are read as browsers read them: end tags may be missing where HTML lets
authors omit them, and malformed markup is skipped. The work grows with the
length of a page, whatever stands in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements, ARIA roles and whole class names or ids that mark what isn't article text.
OUTSIDE = frozenset("aside button datalist dialog fieldset footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
NAMES = frozenset(
    "ad ads ad-banner ad-container ad-slot ad-wrapper advert adverts advertisement advertising banner breadcrumb breadcrumbs consent "
    "cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice footer footer-widgets left-sidebar main-menu main-nav main-navigation masthead menu "
    "nav nav-links nav-menu navbar navigation newsletter newsletter-signup notice notices page-footer pagination popup primary-sidebar promo promoted promotion "
    "right-sidebar secondary-sidebar share share-buttons share-links sharing sidebar sidebar-left sidebar-right site-footer site-navigation social social-icons "
    "social-links social-share sponsor sponsored subscribe toolbar top-nav widget widget-area widgets".split()
)
# Marked elements whose own articles are others than the page's.
OTHERS = frozenset(
    "comment comments comment-list comments-area comments-section disqus disqus-thread related related-articles related-posts related-stories reply replies respond".split()
)
# Parts of class names that mark an element as something beside the article, unless it holds the page's heading or most of its text.
SUSPECT = frozenset("comment comments disqus footer replies respond sidebar".split())
# Only these can be the article; a list, table, quotation or code block is a part of one.
CONTAINERS = frozenset("article body center div html main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIGMA = 2.0
HELD = 0.8
# Where a line stands: in content, in a marked element, in one that no article brings back, or in an article inside a marked element.
CONTENT, MARKED, DROPPED, REGAINED = range(4)

# Elements whose end tag may be missing: what a start tag ends, and the elements that it doesn't reach out of.
CELL = frozenset("caption table td th".split())
ENDS: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    "li": (frozenset(["li"]), CELL | {"menu", "ol", "ul"}),
    "dt": (frozenset(["dd", "dt"]), CELL | {"dl"}),
    "dd": (frozenset(["dd", "dt"]), CELL | {"dl"}),
    "td": (frozenset(["td", "th"]), frozenset(["table"])),
    "th": (frozenset(["td", "th"]), frozenset(["table"])),
    "tr": (frozenset(["tr", "caption"]), frozenset(["table"])),
    "option": (frozenset(["option"]), frozenset(["datalist", "select"])),
} | dict.fromkeys(["tbody", "tfoot", "thead"], (frozenset(["caption", "tbody", "tfoot", "thead", "tr"]), frozenset(["table"])))
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre "
    "search section table ul".split()
)
PARAGRAPH = frozenset(["p"]), CELL | {"button", "object"}


class Element(NamedTuple):
    """An open element: what its text counts as, its region, and what stands around it."""

    tag: str
    where: int
    region: int
    link: bool
    heading: bool
    article: bool
    main: bool
    regained: bool


class Lines(HTMLParser):
    """Collects the text blocks of a page with their tags and the container that holds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", CONTENT, 0, False, False, False, False, False)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by name
        self.blocks = [0]  # places of those that aren't inline
        self.parents = [0]
        self.names = [""]
        self.suspects: list[int] = []
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.regions: list[int] = []
        self.linked: list[bool] = []
        self.headings: list[bool] = []
        self.regained: list[bool] = []
        self.parts: list[str] = []
        self.seen = self.link_chars = 0
        self.last_comment = -1  # where the last comment's end mark stands, once looked up

    def past(self, i: int, end: int) -> int:
        """``end``, or for markup at ``i`` that never ends, the place after the next bracket or the whole page."""
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self.past(i, super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self.past(i, super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self.past(i, super().parse_pi(i))

    def parse_html_declaration(self, i: int) -> int:
        """What starts like a declaration ends at the next bracket."""
        return self.past(i, self.parse_bogus_comment(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment ends at its mark; without one, it counts as a declaration."""
        if self.last_comment < 0:
            self.last_comment = self.rawdata.rfind("-->") + 1
        return super().parse_comment(i, report) if i < self.last_comment else self.parse_html_declaration(i)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts.append(text)
            self.tags.append(self.seen)
            self.regions.append(self.open[-1].region)
            self.linked.append(2 * self.link_chars > len(text))
            self.headings.append(self.open[-1].heading)
            self.regained.append(self.open[-1].regained)
        self.parts, self.seen, self.link_chars = [], self.seen if not text else 0, 0

    def mark(self, tag: str, attrs: list[tuple[str, str | None]], names: set[str]) -> int:
        """What an element's own name and attributes say about its text."""
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return CONTENT if tag in ("html", "body", "article", "main") else DROPPED
        if tag in OUTSIDE or (tag == "header" and not (self.open[-1].article or self.open[-1].main)):
            return MARKED
        if tag in ("html", "body", "article", "main"):
            return CONTENT
        if not OTHERS.isdisjoint(names):
            return DROPPED
        if not NAMES.isdisjoint(names) or any(name == "role" and value and value.lower() in ROLES for name, value in attrs):
            return MARKED
        return CONTENT

    def where(self, tag: str, attrs: list[tuple[str, str | None]], names: set[str]) -> int:
        """Where an element's text stands, given the element around it."""
        around = self.open[-1].where
        if around == DROPPED:
            return DROPPED
        own = self.mark(tag, attrs, names)
        if around == MARKED:
            return REGAINED if tag in ("article", "main") else max(own, MARKED)
        if own == MARKED and self.open[-1].article:
            return DROPPED  # articles inside it are others than the one around it
        return own or around

    def last(self, tags: frozenset[str]) -> int:
        """The place of the innermost open element of these names, 0 for none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
            if self.blocks[-1] == len(self.open):
                self.blocks.pop()

    def close_omitted(self, tag: str) -> None:
        """Close the elements whose end a start tag implies."""
        for tags, border in ([PARAGRAPH] if tag in ENDS_PARAGRAPH else []) + ([ENDS[tag]] if tag in ENDS else []):
            first = min((self.places[t][-1] for t in tags if self.places.get(t) and self.places[t][-1] > self.last(border - tags)), default=0)
            if first:
                self.close_from(first)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.close_omitted(tag)
        self.seen += 1
        if tag in VOID:
            return
        around = self.open[-1]
        region = around.region
        names = {n for name, value in attrs if value and name in ("class", "id") for n in value.lower().replace("_", "-").split()}
        suspect = tag not in ("html", "body", "article", "main") and any(not SUSPECT.isdisjoint(n.split("-")) for n in names)
        if tag in CONTAINERS or suspect:
            self.parents.append(region)
            self.names.append(tag)
            region = len(self.parents) - 1
        if suspect:
            self.suspects.append(region)
        where = self.where(tag, attrs, names)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(
            Element(
                tag, where, region, around.link or tag == "a", around.heading or tag == "h1", around.article or tag == "article", around.main or tag == "main", around.regained or where == REGAINED
            )
        )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            if tag not in INLINE:
                self.end_line()
            self.seen += 1
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.seen += 1
        # An inline end tag closes no block, and none but a table's own reaches out of a cell.
        border = self.blocks[-1] if tag in INLINE else 0 if tag in CELL or tag in ("tr", "tbody", "tfoot", "thead", "body", "html") else self.last(CELL)
        if (place := self.last(frozenset([tag]))) > border:
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        around = self.open[-1]
        if around.where in (CONTENT, REGAINED):
            self.parts.append(data)
            if around.link:
                self.link_chars += len(data)


class Page(NamedTuple):
    """The lines of a page as arrays, and its regions with their parents and names."""

    lengths: np.ndarray
    tags: np.ndarray
    linked: np.ndarray
    headings: np.ndarray
    regions: np.ndarray
    parents: list[int]
    names: list[str]
    suspects: list[int]

    @property
    def plain(self) -> np.ndarray:
        """Lengths of the lines that aren't links."""
        return self.lengths * ~self.linked

    def only(self, chosen: np.ndarray) -> Page:
        return self._replace(**{name: getattr(self, name)[chosen] for name in ("lengths", "tags", "linked", "headings", "regions")})


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    kernel /= kernel.sum()
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel, mode="valid")


def within(values: np.ndarray, regions: np.ndarray, parents: list[int]) -> np.ndarray:
    """The sum of the lines' values in each region and all that it holds."""
    held = np.zeros(len(parents))
    np.add.at(held, regions, values)
    for region in range(len(held) - 1, 0, -1):  # parents come before their children
        held[parents[region]] += held[region]
    return held


def inside(tops: set[int], parents: list[int]) -> np.ndarray:
    """Which regions are among ``tops`` or inside one of them."""
    found = np.zeros(len(parents), bool)
    for region, parent in enumerate(parents):
        found[region] = region in tops or (region > 0 and found[parent])
    return found


def beside(lines: Page) -> set[int]:
    """The suspect regions that hold no article: text of the page's own stands before them, or its heading after.

    Without a heading, they are those that hold no more than half of the text.
    """
    regions, parents = lines.regions, lines.parents
    text, heading = within(lines.plain, regions, parents), within(lines.headings, regions, parents)
    first = np.full(len(parents), len(regions))
    np.minimum.at(first, regions, np.arange(len(regions)))
    for region in range(len(parents) - 1, 0, -1):
        first[parents[region]] = min(first[parents[region]], first[region])
    if not heading[0]:
        return {r for r in lines.suspects if 2 * text[r] <= text[0]}
    own = (lines.plain > 0) & ~lines.headings & ~inside(set(lines.suspects), parents)[regions]
    before = np.concatenate([[0], np.cumsum(own)])
    start = int(lines.headings.argmax())
    return {r for r in lines.suspects if not heading[r] and (first[r] < start or before[first[r]] > before[start])}


def marked_article(lines: Page) -> int:
    """The article or main element that is the page's article, 0 if none is.

    Text after it never outweighs it. It isn't the page's article if it lacks
    the heading and more text stands before it than in it, as before teasers.
    """
    regions, parents = lines.regions, lines.parents
    text, heading = within(lines.plain, regions, parents), within(lines.headings, regions, parents)
    for name in ("article", "main"):
        nested = [False] * len(parents)
        for region in range(1, len(parents)):
            nested[region] = nested[parents[region]] or lines.names[parents[region]] == name
        tops = [r for r, n in enumerate(lines.names) if n == name and not nested[r] and text[r]]
        if tops:
            best = max(tops, key=lambda r: (heading[r] > 0, text[r]))
            own = inside({best}, parents)[regions]
            if heading[best] or lines.plain[: own.argmax()].sum() <= text[best]:
                return best
    return 0


def article(lines: Page) -> int:
    """The region that is the whole article on a page without an element for it."""
    lengths, tags, linked, regions, parents = lines.lengths, lines.tags, lines.linked, lines.regions, lines.parents
    ratios = smoothed(lengths / tags)
    threshold = min(ratios.std(), ratios.max())
    held = within(lengths * (ratios >= threshold), regions, parents)
    # The innermost region that still holds nearly all of the content shows where the article is, but may be a part of it.
    best = max(i for i in range(len(held)) if held[i] >= HELD * held[0])
    outwards = [best]
    while outwards[-1]:
        outwards.append(parents[outwards[-1]])
    # The article holds all lines of running text, and what stands around them up to the first menu.
    running = within((lengths / tags >= threshold) & ~linked, regions, parents)
    links = within(linked, regions, parents)
    return next(r for r, outer in zip(outwards, [*outwards[1:], -1], strict=True) if running[r] == running[0] and (outer < 0 or links[outer] > links[r]))


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by single spaces; empty if there is no text.

    Malformed markup is read as browsers read it and raises no error, and
    pages of any length are read whole.
    """
    found = Lines()
    found.feed(html)
    found.close()
    found.end_line()
    bools = lambda values: np.array(values, bool)
    page = Page(
        np.array([len(t) for t in found.texts], float),
        np.maximum(np.array(found.tags, float), 1),
        bools(found.linked),
        bools(found.headings),
        np.array(found.regions, int),
        found.parents,
        found.names,
        found.suspects,
    )
    # An article inside a marked element is the page's own if it outweighs the text outside such elements.
    regained = bools(found.regained)
    kept = np.flatnonzero(~regained | (page.plain[regained].sum() > page.plain[~regained].sum()))
    if len(kept) and page.suspects:
        apart = beside(page.only(kept))
        kept = kept[~inside(apart, page.parents)[page.regions[kept]]]
    if not len(kept):
        return ""
    chosen = page.only(kept)
    own = inside({marked_article(chosen) or article(chosen)}, page.parents)[chosen.regions]
    return " ".join(found.texts[i] for i in kept[own])


def extract(html: Column) -> Column:
    """The main text of each page; null and empty pages have an empty one."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h.as_py() or "") for h in batch], pa.string())

    return text(html)
