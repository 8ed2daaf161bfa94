"""Main text of web pages, by the ratio of text to tags along the page.

The parser's events are read once, as they come, and give one line for each block
of text. A line's ratio is its text length over its tags. The ratios are smoothed
with a Gaussian, so that a short paragraph among long ones counts with them, and a
threshold between the two clusters of ratios selects lines. Menus, page headers and
footers, sidebars, notices, adverts, forms and reader comments never take part.

The selected lines choose the region of the page that is its text, and all lines in
it are kept, so headings and short paragraphs are not lost. It is the articles they
lie in, if those hold most of their text. Else it is the innermost element that does,
with its siblings of the same tag and class, over which a text may be spread; siblings
made of nothing but links stay out. What lies beside the region is left out, however
long and however it is named.

Any page has a defined result: null, empty and text-free pages give an empty text;
markup that is cut off or badly nested is read as far as it goes.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from tradelens.llm.common import with_text_columns

#: Tags that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
SILENT = frozenset("script style noscript template head title iframe object svg math canvas audio video".split())
#: Tags around what isn't the article.
ASIDE = frozenset("nav footer aside form menu dialog button select textarea".split())
#: A class, id or role made of these words, with or without those of ``PLACE_WORDS``, is around what isn't the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related"
    " replies search share sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
PLACE_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inner item items links list main"
    " outer posts section site slot thread top unit wrap wrapper".split()
)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Tags that end an open paragraph.
_END_P = (
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hr main"
    " menu nav ol p pre search section summary table ul".split()
)
#: For a start tag: the open elements that it ends, and those that it doesn't look beyond.
IMPLIED_ENDS = {
    **{t: (("p",), ("table", "td", "th", "caption", "button", "object", "template")) for t in (*_END_P, *HEADINGS)},
    "li": (("li", "p"), ("ul", "ol", "menu", "dir", "table", "td", "th")),
    **{t: (("dt", "dd", "p"), ("dl", "table", "td", "th")) for t in ("dt", "dd")},
    **{t: (("td", "th", "caption"), ("table",)) for t in ("td", "th")},
    "tr": (("tr", "td", "th", "caption"), ("table",)),
    **{t: (("tbody", "thead", "tfoot", "tr", "td", "th", "caption"), ("table",)) for t in ("tbody", "thead", "tfoot")},
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
}
_WORDS = re.compile("[a-z]+")


def _names_aside(name: str) -> bool:
    """Whether a whole class, id or role says that its element isn't the article: ``comment-list`` does, ``with-sidebar`` doesn't."""
    words = set(_WORDS.findall(name.lower()))
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


class _Lines(HTMLParser):
    """Collects a page's blocks of text that may be article text, with their tags, container and links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, aside, container, whether in an article
        self.places: dict[str, list[int]] = {}  # for each tag, where it is in ``open``
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, container, links (0 if there is other text)
        self.text: list[str] = []
        self.tags = 1
        self.links = 0
        self.plain = False  # whether the block has text outside links
        self.containers: list[tuple[int, str]] = [(0, "")]  # the one around each, and its tag and class
        self.articles: set[int] = set()  # containers that are articles

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            links = 0 if self.plain else max(1, self.links)
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0, links))
            self.tags = 1
        self.text, self.links, self.plain = [], 0, False

    def end_implied(self, tag: str) -> None:
        """Close the elements whose end tag may be left out before ``tag``."""
        ends, within = IMPLIED_ENDS.get(tag, ((), ()))
        border = max((self.places[t][-1] for t in within if self.places.get(t)), default=-1)
        ended = [places[bisect(places, border)] for t in ends if (places := self.places.get(t)) and places[-1] > border]
        self.close_from(min(ended, default=len(self.open)))

    def close_from(self, place: int) -> None:
        """Close the element at ``place`` and all in it."""
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
        self.links += tag == "a"
        if tag in VOID:
            return
        _, aside, container, inside = self.open[-1] if self.open else ("", False, 0, False)
        named = tag not in HEADINGS and any(_names_aside(n) for k, v in attrs if k in ("class", "id", "role") and v for n in v.split())
        if tag in ARTICLE:
            aside = aside and (inside or named)  # an article ends what was left open before it, a comment doesn't
        elif tag not in ("html", "body"):
            aside = aside or tag in ASIDE or tag in SILENT or named or any(k == "hidden" for k, _ in attrs)
            aside = aside or tag == "header" and not inside
        if not inside and (tag in ARTICLE or tag in ("div", "section", "td", "body")):
            self.containers.append((container, f"{tag} {dict(attrs).get('class')}"))
            container = len(self.containers) - 1
            if tag in ARTICLE:
                self.articles.add(container)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, aside, container, inside or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.text.append(data)
            self.plain = self.plain or not data.isspace() and not self.places.get("a")

    def region(self, chosen: Sequence[bool]) -> set[int]:
        """The containers that make up the page's text, given which lines are selected."""
        mass = [0] * len(self.containers)
        for (text, _, container, _), counts in zip(self.lines, chosen):
            mass[container] += len(text) * bool(counts)
        total = sum(mass)
        articles = {c for c in self.articles if mass[c]}
        if 2 * sum(mass[c] for c in articles) >= total:
            return articles
        for c in range(len(mass) - 1, 0, -1):  # the containers in a container follow it
            mass[self.containers[c][0]] += mass[c]
        core = max(c for c, held in enumerate(mass) if 3 * held >= 2 * total)
        if core == 0:
            parts = {0}
        else:
            parts = {c for c, kind in enumerate(self.containers) if c and kind == self.containers[core]}
        links: dict[int, list[int]] = {}
        for _, _, container, count in self.lines:
            links.setdefault(container, []).append(count)
        region = set()
        for c, (around, _) in enumerate(self.containers):
            counts = links.get(c, [0])
            if (c in parts or c and around in region) and (c == core or 0 in counts or sum(counts) == 1):
                region.add(c)
        around = self.containers[core][0]
        return region | {around} if around and not self.containers[around][1].startswith("body") else region


def _threshold(values: np.ndarray) -> float:
    """The border between a low and a high cluster: the middle of their means."""
    border = (values.min() + values.max()) / 2
    for _ in range(20):
        low, high = values[values < border], values[values >= border]
        if not len(low):
            return border
        after = (low.mean() + high.mean()) / 2
        if after == border:
            break
        border = after
    return border


def main_text(html: str | None, spread: float = 1.0) -> str:
    """The page's main text: its blocks in page order, joined by one space."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    ratios = np.array([len(text) / tags for text, tags, _, _ in parser.lines])
    reach = np.arange(-int(3 * spread), int(3 * spread) + 1)
    weights = np.exp(-(reach**2) / (2 * spread**2))
    known = np.convolve(np.ones(len(ratios)), weights)[len(reach) // 2 :][: len(ratios)]
    smooth = np.convolve(ratios, weights)[len(reach) // 2 :][: len(ratios)] / known
    content = parser.region((smooth >= _threshold(smooth)).tolist())
    return " ".join(text for text, _, container, _ in parser.lines if container in content)


def extract(pages: DataFrame, keep: Sequence[str], html_column: str = "html", name: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then its page's main text under ``name``."""
    return with_text_columns(
        pages, html_column, keep, lambda found: [[main_text(html) for html in found]], [StructField(name, StringType())]
    )
