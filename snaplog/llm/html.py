"""Main text of web pages by two passes of block rules.

The first pass decides blocks that speak for themselves: those in a menu, footer or
the like and those made of links are boilerplate, long ones with the function words
of running prose are text. Short and odd blocks then follow their nearest decided
neighbour. Pages in languages without a list of function words are judged by length
and links alone. A name like "sidebar" is a hint only, since wrappers of the whole page
have such names too: it doesn't count for elements that hold the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import STOP_WORDS

#: Elements whose content is never shown as text.
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea button".split())
#: Elements that hold something else than the article.
AROUND = frozenset("nav footer aside dialog menu".split())
#: Names in ``class``, ``id`` and ``role`` that hint at the same, as a form does.
AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|"
    r"related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
ARTICLE = frozenset(["article", "main"])
#: Elements within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe xmp noembed noframes".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements that end an open paragraph.
END_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr main menu nav ol p pre section summary table ul".split())
#: Open elements that the start of one ends, unless a container was opened since.
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
}
CELLS = ("table", "td", "th", "caption", "object")

#: Each place of a page begins one of these, and none is read twice, however broken the page is.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?"""
    r"""|<[!?/][^>]*>?"""
    r"""|(?P<text>[^<]+|<)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: Characters of scripts that don't part words; two count as a word.
UNPARTED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


class Rules(NamedTuple):
    link_density: float = 0.5
    stop_density: float = 0.15
    long_words: int = 12


class Block(NamedTuple):
    text: str
    linked: int
    paragraph: bool
    section: int
    kind: str
    part: int


class Part(NamedTuple):
    """An article, or an element that may be boilerplate by its name; ``outer`` is the part around it."""

    outer: int
    tag: str
    hinted: bool


class Open(NamedTuple):
    """An element that hasn't ended yet."""

    tag: str
    section: int
    kind: str
    part: int


class Page:
    """Splits a page into blocks of text, each with the section and the part it stands in, in linear time."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.parts = [Part(0, "", False)]
        self._open = [Open("", 0, "page", 0)]
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])  # of the open elements, by tag
        self._sections, self._text, self._linked = 0, [], 0
        self._link = 0  # how many elements were open where the present link began; 0 outside of links
        at = 0
        while at < len(html):
            token = MARKUP.match(html, at)
            at = token.end()
            if token["text"]:
                self._add(unescape(token["text"]))
            elif token["tag"]:
                tag = token["tag"].lower()
                if token["end"]:
                    self._end(tag)
                else:
                    self._start(tag, token["attrs"])
                    if tag in RAW:
                        end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                        at = end.start() if end else len(html)
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(text, self._linked, self._open[-1].tag == "p", *self._open[-1][1:]))
        self._text, self._linked = [], 0

    def _add(self, text: str) -> None:
        if self._open[-1].kind != "hidden":
            self._text.append(text)
            if self._link:
                self._linked += len(text.strip())

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """End the innermost open ``tag`` and what it holds, if it was opened since all of ``within``."""
        place = self._places[tag][-1]
        if place > max((self._places[t][-1] for t in within), default=0):
            for element in self._open[place:]:
                self._places[element.tag].pop()
            del self._open[place:]
            if self._link > place:
                self._link = 0

    def _start(self, tag: str, attrs: str) -> None:
        if tag == "a":
            self._link = len(self._open)
        if tag == "br":
            self._add(" ")
        if tag in INLINE:
            return
        self._end_block()
        if tag not in IN_HEAD:
            self._close("head")
        if tag in END_PARAGRAPH:
            self._close("p", CELLS)
        ended, within = IMPLIED_ENDS.get(tag, ((), ()))
        for other in ended:
            self._close(other, within)
        if tag in VOID:
            return
        _, section, kind, part = self._open[-1]
        if tag in HIDDEN:
            own = "hidden"
        elif kind in ("hidden", "around"):
            own = kind
        elif tag in AROUND or tag == "header" and kind != "article":
            own = "around"
        else:
            own = "article" if tag in ARTICLE else kind
        hinted = own in ("page", "article") and (tag == "form" or tag not in ("html", "body") and self._named_around(attrs))
        if own != kind or tag in ARTICLE or hinted:
            if hinted or own == "article" and tag in ARTICLE:
                self.parts.append(Part(part, tag, hinted))
                part = len(self.parts) - 1
            self._sections += 1
            section = self._sections
        self._places[tag].append(len(self._open))
        self._open.append(Open(tag, section, own, part))

    def _named_around(self, attrs: str) -> bool:
        values = [unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attrs) if name.lower() in ("class", "id", "role")]
        return bool(AROUND_NAME.search(" ".join(values)))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        if tag not in INLINE:
            self._end_block()
            self._close(tag)


def count_words(text: str) -> int:
    return len(text.split()) + len(UNPARTED.findall(text)) // 2


def decide(block: Block, rules: Rules, stop_words: frozenset[str] | None) -> bool | None:
    """First pass: True for text, False for boilerplate, None if the block alone doesn't tell.

    Without ``stop_words``, any long block is text.
    """
    if block.kind == "around":
        return False
    if block.linked > rules.link_density * len(block.text):
        return None if block.kind == "article" and block.paragraph else False
    if count_words(block.text) < rules.long_words:
        return None
    words = block.text.lower().split()
    if stop_words is None or sum(w.strip(".,;:!?\"'()") in stop_words for w in words) >= rules.stop_density * len(words):
        return True
    return None


def main_parts(parts: list[Part], blocks: list[Block], first: list[bool | None]) -> list[bool]:
    """Whether each part can hold main text: its hint is wrong, or it and those around it have none.

    A hint is wrong for what holds a ``main`` element or the first article with running
    prose, or with any text if none has prose, and for what holds most of the prose of the article around it, or of a page
    without such an article. Articles may bear hints if the first one does. A hinted
    article doesn't count if more prose stands beside it or around it: it is a comment, say.
    """
    texts, prose = [0] * len(parts), [0] * len(parts)
    for block, keep in zip(blocks, first, strict=True):
        if keep is not False:
            n = count_words(block.text)
            texts[block.part] += n
            prose[block.part] += n * bool(keep)
    own = prose if any(prose) else texts  # pages of short blocks only

    def whole(counts: list[int]) -> list[int]:
        sums = counts.copy()
        for i in range(len(parts) - 1, 0, -1):
            sums[parts[i].outer] += sums[i]
        return sums

    words = whole(own)
    holds = {0}

    def hold(i: int) -> None:
        while i not in holds:
            holds.add(i)
            i = parts[i].outer

    for i, part in enumerate(parts):
        if part.tag == "main":
            hold(i)
    articles = [i for i, part in enumerate(parts) if part.tag == "article"]
    lead = next((i for counts in (words, whole(texts)) for i in articles if counts[i]), 0)
    free = [True]
    for part in parts[1:]:
        free.append(free[part.outer] and not part.hinted)
    if not free[lead]:
        before = holds.copy()
        hold(parts[lead].outer)
        beside = [True]
        for i, part in enumerate(parts[1:], 1):
            beside.append(i != lead and beside[part.outer] and (i in holds or not part.hinted))
        if sum(n for n, counts in zip(own, beside, strict=True) if counts) > words[lead]:
            lead, holds = 0, before
        else:
            holds.add(lead)

    main, article = [True], [0]  # article: the one around or at each part
    for i, part in enumerate(parts[1:], 1):
        around = article[part.outer]
        most = (around or not lead) and 2 * words[i] > words[around]
        right = part.hinted and not (i in holds or most or part.tag == "article" and parts[lead].hinted)
        main.append(main[part.outer] and not right)
        article.append(i if part.tag == "article" else around)
    return main


def inherit(blocks: list[Block], first: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided one of their section.

    Without any, those of an article are text, and others follow the nearest decided
    block of the page; between two as near, boilerplate wins, as it does without any.
    """
    n = len(blocks)

    def nearest(same_section: bool) -> list[tuple[float, bool]]:
        found: list[tuple[float, bool]] = [(float("inf"), False)] * n
        for order in (range(n), range(n - 1, -1, -1)):
            last: dict[int, int] = {}
            for i in order:
                key = blocks[i].section if same_section else 0
                if first[i] is not None:
                    last[key] = i
                elif key in last:
                    found[i] = min(found[i], (abs(i - last[key]), first[last[key]]))
        return found

    own, page = nearest(True), nearest(False)
    return [
        f if f is not None else own[i][1] if own[i][0] < float("inf") else blocks[i].kind == "article" or page[i][1]
        for i, f in enumerate(first)
    ]


def extract(html: str | None, rules: Rules = Rules(), stop_words: frozenset[str] = frozenset(STOP_WORDS)) -> str:
    """The main text of one page, a line a block; empty if it has none."""
    if not html:
        return ""
    page = Page(html)
    for known in (stop_words, None):
        first = [decide(b, rules, known) for b in page.blocks]
        main = main_parts(page.parts, page.blocks, first)
        first = [keep if main[b.part] else False for b, keep in zip(page.blocks, first, strict=True)]
        if True in first:
            break
    return "\n".join(b.text for b, keep in zip(page.blocks, inherit(page.blocks, first), strict=True) if keep)


def main_text(html: Column, rules: Rules = Rules()) -> Column:
    """The main text of whole pages; null and empty pages have an empty one."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: extract(h, rules))

    return extracted(html)
