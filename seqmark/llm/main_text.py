"""Main text of web pages by tag-path ratios.

Text sits in the same kind of place throughout an article: its paragraphs
share one path of tags from the root. Per path, the text and the punctuation
per block are summed up; a path takes part of its score from all that lies in
the same container, so that headings stay with their article. Text and
punctuation scores are multiplied, and paths far below the best are left out.
Short blocks (list items, table cells, subheadings) inside the container of the
best paths belong to the article whatever their own score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.llm.text import free_name, other_columns

# Elements that never hold article text.
SKIPPED = frozenset("head title script style noscript template nav header footer aside form button select "
                    "textarea iframe object svg canvas menu dialog".split())
# Names in a class, id or role that mark notices, adverts, comments and the like: a listed word, alone or with others
# that only say where or what kind of box it is. "has-sidebar" and "related-work" mark nothing.
MARK = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|"
        r"navigation|newsletter|notices?|pager|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
        r"subscribe|widget)")
BOX = (r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|icons?|inner|items?|left|links?|list|main|"
       r"outer|page|posts?|primary|right|secondary|section|site|thread|top|wrap|wrapper|\d+)")
MARKS = re.compile(rf"(?<!\S)(?:{BOX}[_-]+)*{MARK}(?:[_-]+(?:{MARK}|{BOX}))*(?!\S)", re.I)
# Marks of places that hold articles of their own, which are not the page's.
OTHERS = re.compile(r"comment|disqus|related|replies", re.I)
BULK = 2 / 3  # of the page's text: no element with so much is skipped for its name
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset(["p"])
SAME_KIND = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
IN_HEAD = frozenset("base link meta noscript script style template title".split())  # any other tag ends the head
LISTS = frozenset(["ul", "ol", "dl", "table"])
PUNCTUATION = re.compile(r"[.,;:!?、。，]")
LEAST_SHARE = 0.1
STRONG_SHARE = 0.5  # of the best score: such a path shows where the article is
# Elements that are part of a text, not a place that holds one.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption "
                  "blockquote pre hgroup details summary address".split())
CELLS = frozenset(["td", "th"])


@dataclass(frozen=True)
class Block:
    path: tuple[str, ...]  # steps from the root
    elements: tuple[tuple[int, str], ...]  # number and tag of the same elements
    text: str
    linked: bool  # most of the text is links


class BlockParser(HTMLParser):
    """Blocks of text with the path of tags above them, in page order.
    Elements whose number is in ``spared`` are not skipped for their names."""

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, int]] = []  # tag, step, skipped (1 for a name, 2 for a tag), number
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.count = self.links = self.link_chars = 0  # elements so far, open links, characters in links
        self.spared = spared
        self.seen = self.articles = 0  # characters and articles so far, those skipped for a name included
        self.marked: dict[int, list[int]] = {}  # by number: seen and articles in it; less those before it while open
        self.holders: set[int] = set()  # marked elements whose articles are not the page's
        self.inside = 0  # open articles
        self.free = False  # an article with text stands outside all marked elements
        self.beside: set[int] = set()  # marked elements that are in no article

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            above = [e for e in self.open if e[0] not in INLINE]
            self.blocks.append(Block(tuple(e[1] for e in above), tuple((e[3], e[0]) for e in above), text,
                                     2 * self.link_chars > len(text)))
        self.text, self.link_chars = [], 0

    def leave(self, place: int) -> None:
        """Close all open elements from a place on."""
        for tag, _, _, number in self.open[place:]:
            self.links -= tag == "a"
            self.inside -= tag in ("article", "main")
            if number in self.marked:
                self.marked[number][0] += self.seen
                self.marked[number][1] += self.articles
        del self.open[place:]

    def wrongly_marked(self) -> frozenset[int]:
        """Marked elements that hold the page's article or, where no article
        stands beside them, most of its text. Asked after the end of the page."""
        self.leave(0)
        return frozenset(n for n, (size, articles) in self.marked.items()
                         if size and (articles and n not in self.holders or size >= BULK * self.seen
                                  and not (self.free and n in self.beside)))

    def close_open(self, tags: tuple[str, ...] | frozenset[str], stop: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.leave(i)
                return
            if self.open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.open.pop()
        if tag not in INLINE and tag not in EMPTY:
            self.end_block()
            self.close_open(CLOSED_BY_BLOCK, LISTS | {"article", "section", "div"})
            if tag in SAME_KIND:
                self.close_open(SAME_KIND[tag], LISTS)
        if tag not in EMPTY:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.count += 1
            self.links += tag == "a"
            self.articles += tag in ("article", "main")
            self.inside += tag in ("article", "main")
            marked = tag not in ("html", "body", "article", "main") and self.count not in self.spared and MARKS.search(names)
            if marked and tag not in SKIPPED:
                self.marked[self.count] = [-self.seen, -self.articles]
                if not self.inside:
                    self.beside.add(self.count)
                if OTHERS.search(marked.group()) or any(e[0] == "article" for e in self.open):
                    self.holders.add(self.count)
            above = self.open[-1][2] if self.open else 0
            self.open.append((tag, f"{tag}.{names}" if names else tag, max(above, 2 if tag in SKIPPED else int(bool(marked))),
                              self.count))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if any(e[0] == tag for e in self.open):
            self.close_open((tag,))

    def handle_data(self, data: str) -> None:
        skipped = self.open[-1][2] if self.open else 0
        if skipped < 2:
            self.seen += len(data.strip())
        if not skipped:
            self.text.append(data)
            self.free = self.free or self.inside > 0 and not data.isspace()
            self.link_chars += len(data) if self.links else 0


def place_of(block: Block) -> int:
    """How many elements lead to the one that holds the block's article: the
    nearest ``article``, else the nearest element that is no part of a text. A
    table cell with paragraphs holds them."""
    tags = [tag for _, tag in block.elements]
    if "article" in tags:
        return len(tags) - tags[::-1].index("article")
    size = len(tags) - (bool(tags) and tags[-1] in PARTS)
    while size and tags[size - 1] in PARTS and not (tags[size - 1] in CELLS and size < len(tags)):
        size -= 1
    return size


def select_blocks(blocks: list[Block]) -> list[str]:
    """Texts of the blocks whose paths score well, and of those that stand with
    them. All blocks in the element that holds a strong path are kept. The body,
    and what the strong blocks have in common, may hold other things too: there,
    only parts of a text that are not mostly links are kept."""
    totals: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        found = (len(block.text), len(PUNCTUATION.findall(block.text)), 1)
        for key in (block.path, ("in", *block.path[:-1])):
            totals[key] = [a + b for a, b in zip(totals[key], found)]

    def score(path: tuple[str, ...]) -> float:
        (c1, p1, n1), (c2, p2, n2) = totals[path], totals[("in", *path[:-1])]
        return (c1 / n1 + c2 / n2) / 2 * (1 + (p1 / n1 + p2 / n2) / 2)

    scores = {path: score(path) for path in {b.path for b in blocks}}
    best = max(scores.values(), default=0)
    whole, mixed, common = set(), set(), None
    for block in blocks:
        if scores[block.path] >= STRONG_SHARE * best:
            above = block.elements[:place_of(block)]
            (mixed if not above or above[-1][1] in ("html", "body") else whole).add(above[-1][0] if above else 0)
            common = above if common is None else tuple(a for a, b in zip(common, above) if a == b)
    mixed.add(common[-1][0] if common else 0)

    def stands_with(block: Block) -> bool:
        if any(number in whole for number, _ in block.elements):
            return True
        size = len(block.elements)
        while size and block.elements[size - 1][1] in PARTS:
            size -= 1
        return not block.linked and size < len(block.elements) and (block.elements[size - 1][0] if size else 0) in mixed

    return [b.text for b in blocks if scores[b.path] >= LEAST_SHARE * best or stands_with(b)]


def read_blocks(html: str, spared: frozenset[int] = frozenset()) -> BlockParser:
    parser = BlockParser(spared)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def main_text(html: str | None) -> str:
    """The article's blocks, one per line, white space within a block made one
    space. Null and pages without article text give an empty string."""
    if not html:
        return ""
    parser = read_blocks(html)
    if spared := parser.wrongly_marked():
        parser = read_blocks(html, spared)
    return "\n".join(select_blocks(parser.blocks))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages without their html, with ``text`` and its length ``n_chars``
    in code points. Input columns named like a result column are replaced."""

    @F.pandas_udf("text string, n_chars long")
    def extract(pages: pd.Series) -> pd.DataFrame:
        texts = [main_text(p) for p in pages]
        return pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    kept, found = other_columns(pages, html, "text", "n_chars"), free_name(pages, "found")
    return (pages.select(*kept, extract(F.col(f"`{html}`")).alias(found))
            .select(*kept, f"{found}.text", f"{found}.n_chars"))
