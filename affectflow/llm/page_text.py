"""The main text of web pages, chosen by the ratios of their tag paths."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; they do not begin a block or lengthen a tag path.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br img "
                   "math mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mspace mpadded "
                   "mstyle menclose mtable mtr mtd semantics annotation annotation-xml".split())
#: Elements that never hold text of the article.
NEVER = frozenset("script style head title noscript template iframe object svg canvas nav footer aside "
                  "button select textarea option dialog menu audio video annotation annotation-xml".split())
#: Those of them that may stand within a line; neither they nor what they hold begin a block.
EMBEDDED = frozenset("script style noscript template iframe object svg canvas button select textarea audio video".split())
#: Names of places for the texts of others, which may be marked as articles too.
OTHERS = r"comments?|commentlist|disqus|respond|replies|related|recommend[a-z]*|sponsor[a-z]*|promo[a-z]*|ads?|advert[a-z]*"
#: Names of other page furniture.
FITTINGS = (r"banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|sidebar|widget|menu|nav|navbar|navigation|"
            r"breadcrumbs?|footer|social|share|sharing|newsletter|subscribe|subscription|login|signup|search|pagination|pager|"
            r"toolbar|copyright|masthead")


def _names(words: str) -> re.Pattern[str]:
    """Whole class names and ids made of ``words`` and of words that say nothing else about the content."""
    return re.compile(rf"(?:(?:site|main|post|top|primary|secondary)[_-]+)*(?:{words})(?:[_-]+(?:{OTHERS}|{FITTINGS}|box|bar|block|"
                      r"list|links?|buttons?|icons?|form|section|area|posts|articles|stories|\d+))*", re.I)


OTHERS_NAMES, FITTINGS_NAMES = _names(OTHERS), _names(FITTINGS)
#: How firmly an element is left out: not at all, unless an article is marked inside, or with all it holds.
INSIDE, UNLESS_MARKED, OUTSIDE = range(3)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: An open element of the first kind ends where one of the second kind begins.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements that structure the text of a section; the path before the first of them is the section's.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd table caption thead tbody tfoot tr td th blockquote pre figure "
                  "figcaption address".split())
LISTS = frozenset("ul ol dl table".split())
#: What a block counts at most, in characters and marks, so that one very long block does not outweigh all others.
MOST = (2000, 25)
MARKS = re.compile(r"[.,;:!?…。，、！？؟]")


@dataclass
class Block:
    path: tuple[int, int]
    section: int
    in_article: bool
    form: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Element(NamedTuple):
    """An open element: how firmly it is left out, and the numbers of its tag path, section and form."""

    tag: str
    outside: int
    in_article: bool
    path: int
    section: int
    in_part: bool
    form: int


ROOT = Element("", INSIDE, False, 0, 0, False, 0)


class _Blocks(HTMLParser):
    """Collects the blocks of text of a page with their root-to-leaf tag paths.

    Paths are numbered by parent and tag, and open tags are counted, so that each tag costs the
    same however deep it stands.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[Element] = []
        self.open: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.fresh = True
        self.lists = self.forms = self.embedded = 0

    def _furniture(self, tag: str, attributes: dict[str, str | None], in_article: bool) -> int:
        if tag in ("html", "body", "article", "main"):
            return INSIDE
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
        if (tag in NEVER or tag == "header" and not in_article or any(map(OTHERS_NAMES.fullmatch, names))
                or (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or "display:none" in (attributes.get("style") or "").replace(" ", "").lower()):
            return OUTSIDE
        return UNLESS_MARKED if any(map(FITTINGS_NAMES.fullmatch, names)) else INSIDE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "img":
            self._add(" ")
        if tag in VOID:
            self.fresh = self.fresh or tag == "hr"
            return
        if tag not in INLINE and tag not in EMBEDDED and not self.embedded:
            self.fresh = True
            if self.open["p"]:
                self._pop("p")
            elif self.stack and self.stack[-1].tag in CLOSES.get(tag, ()):
                self._pop(self.stack[-1].tag)
        self.lists += tag in LISTS and not any(self.open[t] for t in LISTS)
        self.forms += tag == "form"
        above = self.stack[-1] if self.stack else ROOT
        attributes = dict(attrs)
        marked = tag in ("article", "main") or (attributes.get("role") or "") in ("main", "article") \
            or attributes.get("itemprop") == "articleBody"
        outside, own = above.outside, self._furniture(tag, attributes, above.in_article)
        if marked:
            outside, own = (OUTSIDE if outside == OUTSIDE else INSIDE), (OUTSIDE if own == OUTSIDE else INSIDE)
        path = above.path if tag in INLINE else self.paths.setdefault((above.path, tag), len(self.paths) + 1)
        in_part = above.in_part or tag in PARTS
        self.stack.append(Element(tag, max(outside, own), above.in_article or marked, path,
                                  above.section if in_part else path, in_part, self.forms if tag == "form" else above.form))
        self.open[tag] += 1
        self.embedded += tag in EMBEDDED

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in EMBEDDED and not self.embedded:
            self.fresh = True
        if self.open[tag]:
            self._pop(tag)

    def _pop(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all it holds."""
        closed = ""
        while closed != tag:
            closed = self.stack.pop().tag
            self.open[closed] -= 1
            self.embedded -= closed in EMBEDDED

    def _add(self, data: str) -> None:
        inner = self.stack[-1] if self.stack else ROOT
        if inner.outside != INSIDE:
            return
        if self.fresh:
            if not data.strip():
                return
            # Every outermost list or table has paths of its own, so menus do not count with lists of the text.
            number = self.lists if any(self.open[t] for t in LISTS) else 0
            self.blocks.append(Block((inner.path, number), inner.section, inner.in_article, inner.form))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.open["a"]:
            self.blocks[-1].linked += len(data.strip())

    def handle_data(self, data: str) -> None:
        self._add(data)


def main_text(html: str | None, least: float = 0.02) -> str:
    """The blocks of the article, one per line; empty for a page without any.

    Menus, forms, notices, comments and the like are left out by their elements, roles and whole
    class names; names like "sidebar" around a marked article do not count against it.  Where the page marks an article, only its blocks count.  The text length without
    links and the punctuation marks of a block are averaged over all blocks with its tag path,
    smoothed with those of the neighbouring blocks, and multiplied.  Paths whose mean
    product reaches ``least`` times that of the best path hold the content.  Lists, tables, headings
    and other parts that are not mostly links stay with their section, and all parts of a marked
    article stay with the article, however short they are.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [b for b in parser.blocks if b.text]
    # A form around most of the page is no form to fill in.
    in_forms = Counter()
    for b in blocks:
        in_forms[b.form] += len(b.text)
    blocks = [b for b in blocks if not b.form or 2 * in_forms[b.form] > in_forms.total()]
    marked = any(b.in_article for b in blocks)
    if marked:
        blocks = [b for b in blocks if b.in_article]
    if not blocks:
        return ""
    paths = defaultdict(list)
    for i, b in enumerate(blocks):
        paths[b.path].append(i)
    facts = np.array([(max(0, len(b.text) - b.linked), 1 + len(MARKS.findall(b.text)) * (b.linked < len(b.text) / 2))
                      for b in blocks], float)
    facts = np.minimum(facts, MOST)
    ratios = np.empty_like(facts)
    for members in paths.values():
        ratios[members] = facts[members].mean(axis=0)
    padded = np.pad(ratios, ((2, 2), (0, 0)), mode="edge")
    n = len(blocks)
    smooth = sum(w * padded[k:k + n] for k, w in enumerate((0.1, 0.2, 0.4, 0.2, 0.1)))
    fused = smooth.prod(axis=1)
    scores = {path: fused[members].mean() if ratios[members[0], 0] > 0 else 0.0 for path, members in paths.items()}
    limit = least * max(scores.values())
    # Paths of mostly links are judged alone, all others with the best one of their section.
    sections = {path: 0 if marked else blocks[members[0]].section for path, members in paths.items()
                if 2 * sum(blocks[i].linked for i in members) < sum(len(blocks[i].text) for i in members)}
    best = defaultdict(float)
    for path, section in sections.items():
        best[section] = max(best[section], scores[path])
    kept = {path for path, score in scores.items() if score > 0 and max(score, best.get(sections.get(path), 0.0)) >= limit}
    return "\n".join(b.text for b in blocks if b.path in kept)


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html_col``, with ``text`` and its length ``n_chars`` in code points.

    A null page has an empty text.  Columns with the new names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("text", "n_chars", html_col)]

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.select(*kept, extract(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
