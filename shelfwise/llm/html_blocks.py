"""Main text of web pages by two passes of rules over text blocks.

Mark-up first splits a page into blocks and settles those that it names
(menus, forms, comments). The first pass then decides clear cases: long
blocks with many stop words are text, blocks made of links are not. Short or
unusual blocks stay open, and the second pass takes them as text inside a
marked article and gives them the label of the nearest decided block elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import per_text

#: Frequent words of English, French, German and Spanish, which running text is full of.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their there
they this to was we were which who will with you
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que
qui sa se ses son sont sur un une vous
aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr
im ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wenn werden wie wir wird zu zum zur
al como con del el ella en era es esta este fue ha hay la las lo los más me mi muy no nos o para pero por porque que se
ser si sin sobre son su sus también una uno y ya
""".split())

#: Elements whose text is never shown as prose.
DROPPED = frozenset("script style noscript template head title svg annotation iframe object select button textarea canvas "
                    "audio video datalist".split())
#: Elements that hold site furniture wherever they stand.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
#: Elements that start and end a block.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
#: Elements that a page's head may hold; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end when another of the same kind starts, up to the container given.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"},
            "tr": {"table"}}
#: Words in class names, ids and roles that mark site furniture.
FURNITURE_WORDS = (
    r"ads?|advert\w*|adsense|adsbygoogle|sponsor\w*|promo\w*|banner|breadcrumbs?|comments?|commentlist|disqus|repl(?:y|ies)|"
    r"cookies?|consent|gdpr|notices?|alert|popup|modal|footer|masthead|site-header|page-header|topbar|menu|nav|navbar|"
    r"navigation|sidebar|complementary|contentinfo|related|recommended|share|sharing|social|subscribe|newsletter|signup|"
    r"login|search|toolbar|widgets?|copyright|disclaimer")
NAMED_FURNITURE = re.compile(rf"(?:^|[\s_-])(?:{FURNITURE_WORDS})(?:$|[\s_-])", re.IGNORECASE)
#: Whole names of furniture inside an article: there, "related-posts" is furniture, but "related-work" is a chapter.
WHOLE_FURNITURE = re.compile(
    r"(?:(?:article|body|bottom|content|entry|in|inline|post|right|left|top)[_-])*"
    rf"(?:{FURNITURE_WORDS})(?:[_-](?:{FURNITURE_WORDS}|area|articles|bar|block|body|box|buttons?|container|content|form|icons?|items?|"
    r"links?|list|posts|reading|section|slot|stories|topics|unit|wrap(?:per)?|\d+))*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Neighbouring blocks made of links that are a menu, where an article may hold single ones.
MENU = 3
#: Parts of names that mark other texts than the article, which may be articles themselves.
OTHER_TEXTS = re.compile(r"comment|disqus|repl(?:y|ies)|related|recommended|sponsor|promo", re.IGNORECASE)
#: Class names and ids that mark the article itself where no element does.
NAMED_ARTICLE = re.compile(
    r"(?:^|\s)(?:article|article-?body|article-?content|post-?content|post-?body|entry-?content|story-?body|"
    r"main-?content|main-?text)(?:$|\s)", re.IGNORECASE)

LONG_BLOCK = 70
STOP_SHARE = 0.3
LINK_SHARE = 0.5


def _names_furniture(tag: str, names: str, inside: bool) -> bool:
    """Whether ``names`` mark an element as site furniture; ``inside`` an article, only whole names of containers do."""
    if not inside:
        return bool(NAMED_FURNITURE.search(names))
    return tag not in HEADINGS | {"span", "label"} and any(map(WHOLE_FURNITURE.fullmatch, names.split()))


class _Blocks(HTMLParser):
    """Splits a page into blocks: text, characters in links, the article that holds it, its marks, and if it is a heading.

    A mark is an element that its name makes site furniture. Page wrappers
    have such names too ("has-sidebar"), so marks are judged when the whole
    page is known. Articles are numbered from 1; 0 stands for none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, tuple[int, ...], bool]] = []
        self.open: list[tuple[str, bool, int, tuple[int, ...]]] = []  # element, furniture, article, marks
        self.around: list[tuple[int, ...]] = [()]  # the marks around each article
        self.wrappers: set[int] = set()  # marks around a main element
        self.others: set[int] = set()  # marks of other texts
        self.marks = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0

    def _end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            tag, _, article, marks = self._within()
            self.blocks.append((text, self.link_chars, article, marks, tag in HEADINGS))
        self.parts, self.link_chars = [], 0

    def _within(self) -> tuple[str, bool, int, tuple[int, ...]]:
        return self.open[-1] if self.open else ("", False, 0, ())

    def wrapping(self) -> set[int]:
        """Marks that hold the article: a main element, or the article with the most text outside links."""
        sizes = Counter()
        for text, links, article, marks, _ in self.blocks:
            if not self.others.intersection(marks) and (article or not marks):
                sizes[article] += len(text) - links
        return self.wrappers.union(self.around[max(sizes, key=sizes.get, default=0)])

    def _close(self, tag: str, upto: set[str] | frozenset[str] = frozenset()):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in upto:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in IN_HEAD and self._within()[0] == "head":
            self._close("head")
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in BLOCKS:
            self._end_block()
            self._close("p", BLOCKS - {"p"})
            if tag in SIBLINGS:
                self._close(tag, SIBLINGS[tag])
        if tag in VOID or tag not in BLOCKS | DROPPED | {"span", "ins", "label"}:
            return
        named = {name: value or "" for name, value in attrs}
        names = f"{named.get('class', '')} {named.get('id', '')} {named.get('role', '')}"
        _, furniture, article, marks = self._within()
        furniture = (furniture or tag in DROPPED or tag in FURNITURE and tag != "form" or "hidden" in named
                     or tag == "header" and not article)
        if tag == "main" and not furniture:
            self.wrappers.update(marks)
        if tag in ("article", "main") or NAMED_ARTICLE.search(names):
            self.around.append(marks)
            article = len(self.around) - 1
        if (tag == "form" or tag not in ("body", "html", "article", "main") and _names_furniture(tag, names, bool(article))
                or tag == "article" and "comment" in names.lower()):
            if tag in BLOCKS:
                self.marks += 1
                marks += (self.marks,)
                if OTHER_TEXTS.search(names):
                    self.others.add(self.marks)
            else:
                furniture = True
        self.open.append((tag, furniture, article, marks))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in DROPPED:
            self._close(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self._end_block()
        if tag in BLOCKS | DROPPED | {"span", "ins", "label"}:
            self._close(tag)

    def handle_data(self, data):
        if self._within()[0] == "head" and not data.isspace():
            self._close("head")
        if not self._within()[1]:
            self.parts.append(data)
            self.link_chars += self.links * len(data)


def _first_label(text: str, link_chars: int) -> bool | None:
    """Whether a block is text, as far as it shows by itself."""
    if link_chars > LINK_SHARE * len(text):
        return False
    if len(text) >= LONG_BLOCK:
        words = text.lower().split()
        if sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
            return True
    return None


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line.

    Character references are decoded, white space inside a block becomes one
    space, and a tag cut off by the page's end is dropped. An element named
    like site furniture is left out unless it holds the article or the whole
    page. If mark-up names an article, all its blocks are text, but for runs
    of links, which are menus. On other pages open blocks take the label of the
    nearest decided block, text winning ties, or are text if no block clearly is.
    """
    page = _Blocks()
    unfinished = re.compile("<[a-zA-Z/!]").search(html, html.rfind(">") + 1)
    page.feed(html[: unfinished.start()] if unfinished else html)
    page.close()
    page._end_block()
    wrapping = page.wrapping()
    blocks = [(text, _first_label(text, links), article, len(set(marks) - wrapping), heading)
              for text, links, article, marks, heading in page.blocks]
    # Marks around everything are no furniture either.
    least = min((marks for _, label, _, marks, _ in blocks if label is not False), default=0)
    blocks = [b for b in blocks if b[3] <= least]
    article = [b for b in blocks if b[2]]
    if article:
        runs = groupby(article, key=lambda b: b[1] is False and not b[4])
        runs = [(links, [text for text, *_ in run]) for links, run in runs]
        return "\n".join(text for links, run in runs if not links or len(run) < MENU for text in run)
    first = [label for _, label, *_ in blocks]
    if True not in first:
        return "\n".join(text for text, label, *_ in blocks if label is not False)
    before, after = _nearest(first), _nearest(first[::-1])[::-1]
    kept = []
    for (text, *_), label, (gap, left), (space, right) in zip(blocks, first, before, after, strict=True):
        if label is None:
            label = left or right if gap == space else left if gap < space else right
        if label:
            kept.append(text)
    return "\n".join(kept)


def _nearest(labels: list[bool | None]) -> list[tuple[float, bool | None]]:
    """For each place, how far back the last decided label is, and that label."""
    found, gap, last = [], float("inf"), None
    for label in labels:
        gap, last = (0, label) if label is not None else (gap + 1, last)
        found.append((gap, last))
    return found


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html, with the page's main ``text`` and its length ``n_chars`` in code points.

    The whole page is read. A null or empty page, or one without an article,
    has an empty text. Repeated rows are extracted each, an empty table stays
    empty, and columns named like the new ones are replaced.
    """
    def handle(html: str) -> tuple:
        text = main_text(html)
        return text, len(text)

    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = pages.select(*others, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(html_col, *others).mapInArrow(
        per_text(handle, [("text", pa.string()), ("n_chars", pa.int64())]), schema)
