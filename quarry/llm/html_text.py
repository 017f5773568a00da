"""The main text of web pages, found by how much text there is per tag.

The standard library's parser streams a page's tags and texts. Each block of text (a
paragraph, heading, list item ...) is one line with its ratio of characters to tags. The ratios are smoothed
with a Gaussian and those above the page's own spread mark content. The region that holds the
marked lines - an article or main element, or else the smallest container with all of them and the
headings and paragraphs beside them - is then taken whole, so that its short paragraphs stay, without the parts of it
that its markup names as menus, notices, adverts, forms, comments or the like. Where a name only hints at that ("side-effects",
"social-science"), prose with few links stays. A part is also kept if it is the wrapper of the main content, as with a form round the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = {"article", "main"}
CONTAINERS = REGIONS | {"body", "section", "div", "td"}
DROPPED = set("aside button datalist dialog footer iframe menu nav noscript object script select style svg "
              "template textarea title".split())
METADATA = set("base link meta noscript script style template title".split())     # any other tag ends a page's head
TEXT_BLOCKS = set("h1 h2 h3 h4 h5 h6 p".split())
ENDS_P = TEXT_BLOCKS | set("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
                           "header hr li main menu nav ol pre section table ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
BESIDE = (r"(?:ads?|advert\w*|sponsor\w*|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|popup|modal|newsletter|subscribe|comments?|disqus|replies|"
          r"respond|widget|pagination|pager)")                                            # anywhere in a name
BESIDE_LAST = (r"(?:promo\w*|banner|nav\w*|menu|side|(?<!entry[_-])(?<!post[_-])(?<!article[_-])header|notice|share|sharing|social|related|"
               r"recommended)")                                                           # as a name's last word; before others it is a hint
DROPPED_NAMES = re.compile(rf"(?:^|[\s_-])(?:{BESIDE}(?:$|[\s_-])|{BESIDE_LAST}(?:$|\s))", re.I)
HINTS = re.compile(rf"(?:^|[\s_-]){BESIDE_LAST}[_-]", re.I)
PROSE = 60        # characters per line from which a part with few links is no menu
SPREAD = 1.0      # standard deviation of the smoothing, in lines


class Lines(HTMLParser):
    """Collects (text, tags since the last line, innermost container, innermost named part, characters in links) for every block outside dropped elements.

    Named parts are forms and what a role, class or id names as something beside the content; 0 stands for none. Inline elements are never parts.
    Each element is looked at a fixed number of times, so odd markup takes no longer than any other.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.kinds, self.around = ["page"], [0]       # of each container by its number: its tag and the container around it
        self.beside: set[int] = set()                 # containers with headings or paragraphs of their own
        self.parts_kinds, self.parts_around = ["page"], [0]
        self.hinted: set[int] = set()                 # named parts whose name alone doesn't decide
        self.wrappers = {0}                           # named parts that may hold the main content
        self.open: list[tuple[str, int, int]] = []    # open blocks with their innermost container and named part
        self.opened: Counter[str] = Counter()
        self.dropping: list[str] = []                 # the dropped element and open ones of its kind inside it
        self.in_head = self.in_link = False
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, container, part = self.open[-1] if self.open else ("", 0, 0)
            self.lines.append((text, self.tags, container, part, self.linked))
            if any(t in TEXT_BLOCKS and n == container for t, n, _ in self.open[-3:]):
                self.beside.add(container)
            self.tags = 0
        self.parts, self.linked = [], 0

    def _close(self) -> str:
        tag = self.open.pop()[0]
        self.opened[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropping:
            if tag == self.dropping[0]:
                self.dropping.append(tag)
            return
        self.in_head &= tag in METADATA
        self.tags += not self.in_head
        self.in_link |= tag == "a"
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            return
        self.flush()
        if tag in VOID:
            return
        # what HTML ends before this tag: a paragraph before the next block, a list item before the next one ...
        ended = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
        while self.open and self.open[-1][0] in ended:
            self._close()
        self.in_head |= tag == "head"
        if tag in DROPPED or tag == "header" and not any(self.opened[t] for t in REGIONS):
            self.dropping = [tag]
            return
        _, container, part = self.open[-1] if self.open else ("", 0, 0)
        named = dict(attrs)
        names = [named.get(a) or "" for a in ("class", "id")] if tag in CONTAINERS | {"ul", "ol", "p", "table", "header"} and tag != "body" else []
        sure = tag == "form" or named.get("role") in ROLES or any(map(DROPPED_NAMES.search, names))
        if sure or any(map(HINTS.search, names)):
            if tag in REGIONS and part in self.wrappers:
                self.wrappers.add(len(self.parts_kinds))
            self.parts_around.append(part)
            part = len(self.parts_kinds)
            self.parts_kinds.append(tag)
            if not sure:
                self.hinted.add(part)
        elif tag in REGIONS | {"h1"} or tag == "p" and self.parts_kinds[part] == "form":
            self.wrappers.add(part)
        if tag in CONTAINERS:
            self.around.append(container)
            container = len(self.kinds)
            self.kinds.append(tag)
        self.open.append((tag, container, part))
        self.opened[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)              # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if self.dropping:
            if tag == self.dropping[0]:
                self.dropping.pop()
            elif tag == "html" and self.open or tag in REGIONS | {"body"} and self.opened[tag]:
                self.dropping = []                    # left open by mistake
        if self.dropping:
            return
        self.in_head &= tag != "head"
        self.tags += not self.in_head
        self.in_link &= tag != "a"
        if tag not in INLINE:
            self.flush()
            while self.opened[tag] and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.parts.append(data)
            self.linked += len(data) * self.in_link

    def whole_parts(self) -> list[int]:
        """The part that each named part belongs to: itself, or the one around it if only its name hints at a menu and its text is prose."""
        sizes = np.zeros((len(self.parts_kinds), 3))
        for text, _, _, part, linked in self.lines:
            sizes[part] += len(text), linked, 1
        whole = []
        for part, (size, linked, lines) in enumerate(sizes):
            prose = size >= PROSE * lines and 3 * linked <= size
            whole.append(whole[self.parts_around[part]] if part in self.hinted and prose else part)
        return whole


def main_text(html: str) -> str:
    """Blocks of the content region joined by line breaks; '' for a page without text. A tag that the page's end cuts off is no text."""
    page, end = Lines(), html.rfind(">") + 1
    page.feed(html[:end] + re.split(r"<[a-zA-Z/!?]", html[end:], maxsplit=1)[0])
    page.close()
    page.flush()
    whole = page.whole_parts()
    within = np.zeros(len(whole))
    for text, _, _, part, _ in page.lines:
        within[whole[part]] += len(text)
    wrapper = max(sorted({whole[n] for n in page.wrappers}), key=lambda n: within[n])
    lines = [(text, tags, container) for text, tags, container, part, _ in page.lines if whole[part] == wrapper]
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    ratios = sizes / np.array([max(1, tags) for _, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach**2 / (2 * SPREAD**2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    content = smooth >= min(smooth.std(), smooth.max())
    held = [0] * len(page.kinds)
    for (text, _, container), marked in zip(lines, content):
        held[container] += len(text) * bool(marked)
    for n in range(len(held) - 1, 0, -1):             # a container comes after those around it
        held[page.around[n]] += held[n]
    regions = [n for n, kind in enumerate(page.kinds) if kind in REGIONS and held[n]]
    if regions:
        best = max(regions, key=lambda n: (held[n], n))
    else:
        full = [n for n, size in enumerate(held) if size == held[0]]           # one inside the other
        best = next((n for n in full if n in page.beside), full[-1])
    inside = [n == best for n in range(len(held))]
    for n in range(best + 1, len(held)):
        inside[n] = inside[page.around[n]]
    return "\n".join(text for text, _, container in lines if inside[container])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page; '' where there is none, null html included. Repeated rows each give one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h or "") for h in batch["html"]]})
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInPandas(run, "page_id bigint, url string, text string")
