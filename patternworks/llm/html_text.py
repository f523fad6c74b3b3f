"""Extracts the main text of web pages by how much text their lines hold for each tag.

The standard library's parser streams through a page and gives its text blocks, the page's lines.
The ratio of text to tags is high in an article and low in menus. Smoothed with a Gaussian, the
ratios fall into two clusters; the lines of the upper one show which element holds the article. All
its blocks belong to the text, short ones too, except those in parts that are never content. Text
outside that element belongs to it as well, unless it is a menu or the page marks its text with ``main``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that can hold an article.
HOLDERS = frozenset("article main section div td".split())
#: Elements and roles that never hold content, and words in a class or id that say the same.
ASIDE = frozenset("head nav footer aside script style noscript template button select textarea iframe svg dialog".split())
ROLES = frozenset("navigation complementary banner contentinfo search dialog alert".split())
COMMENTS = frozenset("comment comments disqus replies".split())
NAMES = COMMENTS | frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that can stand beside those in the name of a whole part, as in ``site-footer``, but not in ``related-work``.
PLAIN = frozenset(
    "area articles bar block body bottom box buttons column container content desktop div form global group icons inner item items left "
    "links list main mobile outer page panel placeholder post posts primary right row secondary section signup site slot stories text thread "
    "top unit widget widgets wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a reader fills in or presses. A form with fewer of them than lines of text can hold a page's article.
FIELDS = frozenset("input select textarea button".split())
#: Elements that an opening tag of the same kind ends.
REPEATING = frozenset("p li dt dd option tr td th".split())
#: Lines over which ratios are smoothed, and the share of the selected text that an article's element holds.
SIGMA, SHARE = 1.0, 0.6


def names_aside(names: str, among: frozenset[str] = NAMES) -> bool:
    """Whether a class or id in ``names`` says that the whole element is no content."""
    for name in names.split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words.isdisjoint(among) and words <= NAMES | PLAIN:
            return True
    return False


class Element(NamedTuple):
    tag: str
    aside: bool
    holder: int  # number of the innermost element that can hold an article, 0 outside any
    form: int  # number of the form around it, 0 outside any
    block: int  # place of the innermost block element among the open ones, -1 outside any


class Block(NamedTuple):
    text: str
    tags: int
    aside: bool
    holder: int
    form: int
    links: bool  # all its words are links, which headings never are


class Blocks(HTMLParser):
    """Collects the text blocks of a page and the tree of elements that can hold an article.

    Each open element carries what its blocks need to know, so the time is linear in the page
    however deeply elements are nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, 0, -1)]
        self.inside: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[Block] = []
        self.holders = [("", 0)]  # tag and outer holder of each
        self.forms = [0]  # fields of each
        self.articles: set[int] = set()  # forms around an article
        self.parts: list[str] = []
        self.tags = 0
        self.plain = False

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1]
            self.blocks.append(Block(text, self.tags, around.aside, around.holder, around.form, not self.plain))
            self.tags = 0
        self.parts.clear()
        self.plain = False

    def starts_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not (self.inside["article"] or self.inside["main"]):
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        own = dict(attrs)
        names = f"{own.get('class') or ''} {own.get('id') or ''}"
        if tag == "article":
            return names_aside(names, COMMENTS)
        return names_aside(names) or own.get("role") in ROLES or "hidden" in own

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in ASIDE:
            self.end_block()
            # An element of the same kind ends here, unless it belongs to an outer list, table or section.
            before = self.open[-1].block
            if tag in REPEATING and before > 0 and self.open[before].tag == tag:
                self.close_from(before)
        elif tag == "br":
            self.parts.append(" ")
        around = self.open[-1]
        if tag in FIELDS and ("type", "hidden") not in attrs:
            self.forms[around.form] += 1
        if tag in VOID:
            return
        aside = around.aside or self.starts_aside(tag, attrs)
        if aside and not around.aside:
            self.end_block()
        holder, form = around.holder, around.form
        if tag in HOLDERS:
            self.holders.append((tag, holder))
            holder = len(self.holders) - 1
        if tag == "form" and not form:
            self.forms.append(0)
            form = len(self.forms) - 1
        if tag in ("article", "main") and not aside:
            self.articles.add(form)
        self.inside[tag] += 1
        self.open.append(Element(tag, aside, holder, form, len(self.open) if tag in BLOCKS else around.block))

    def close_from(self, place: int) -> None:
        self.inside.subtract(x.tag for x in self.open[place:])
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or self.open[-1].aside:
            self.end_block()
        if self.inside[tag]:
            place = len(self.open) - 1
            while self.open[place].tag != tag:
                place -= 1
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if not self.plain and any(map(str.isalnum, data)):
            self.plain = not self.inside["a"] or any(self.inside[x] for x in HEADINGS)


def without_forms(page: Blocks) -> list[Block]:
    """The page's blocks, those in forms aside.

    Some pages wrap everything in one form. It counts as the page, not as a form, if it has an
    article or most of the page's text, with more lines than fields.
    """
    lines, sizes = Counter(), Counter()
    for x in page.blocks:
        if not x.aside:
            lines[x.form] += 1
            sizes[x.form] += len(x.text)
    whole = {f for f in sizes if f in page.articles or lines[f] > page.forms[f] and sizes[f] > sizes.total() / 2} | {0}
    return [x if x.form in whole else x._replace(aside=True) for x in page.blocks]


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = without_forms(page)
    if all(x.aside for x in blocks):
        return ""
    sizes = np.array([0 if x.aside else len(x.text) for x in blocks], float)
    ratios = sizes / np.maximum([x.tags for x in blocks], 1)
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratios, kernel / kernel.sum())[3:-3]
    # Two clusters: the threshold settles halfway between the means of the ratios on either side.
    threshold, before = smooth.mean(), None
    while threshold != before and (smooth > threshold).any():
        before, threshold = threshold, (smooth[smooth > threshold].mean() + smooth[smooth <= threshold].mean()) / 2
    threshold = before if before is not None else threshold
    chosen = (smooth >= threshold) & (sizes > 0)
    if not chosen.any():
        chosen = sizes > 0
    # Outer elements have smaller numbers than those in them, so one pass adds up what each holds.
    held = np.bincount([x.holder for x in blocks], sizes * chosen, len(page.holders))
    for number in range(len(held) - 1, 0, -1):
        held[page.holders[number][1]] += held[number]
    holder = int(np.flatnonzero(held >= SHARE * held[0])[-1])  # the innermost with most of the selected text
    within, in_main = [False], [False]
    for number, (tag, outer) in enumerate(page.holders[1:], 1):
        within.append(within[outer] or number == holder or tag in ("article", "main"))
        in_main.append(in_main[outer] or tag == "main")
    if in_main[holder]:
        return "\n".join(x.text for x in blocks if not x.aside and in_main[x.holder])
    # Elsewhere, lines of nothing but short links are menus, except one that stands alone between other lines.
    lines = [(x, ratio) for x, ratio in zip(blocks, ratios.tolist()) if not x.aside]
    links = [True, *(x.links for x, _ in lines), True]
    return "\n".join(
        x.text for i, (x, ratio) in enumerate(lines, 1)
        if within[x.holder] or not x.links or ratio >= threshold or not (links[i - 1] or links[i + 1])
    )


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Each row, whole in the column ``document``, with its main ``text``.

    A null or empty page has an empty text. Repeated rows each get their text, and an empty table gives an empty one.
    """
    rows = pages.select(F.struct("*").alias("document"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("document").field(html_col).cast(pa.string()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array([main_text(x or "") for x in pages], pa.string())], ["document", "text"])

    return rows.mapInArrow(scan, rows.select("document", F.lit("").alias("text")).schema)
