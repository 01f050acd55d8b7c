"""The element tree that a browser builds from a page's source.

Saved pages leave tags open, close them twice or in the wrong order; a browser
repairs all that by fixed rules, and xpaths taken in a browser only fit the
repaired tree. These are the rules for documents with scripting on (so the
content of ``noscript`` is text): implied html, head, body, table body and row;
tags that close an open paragraph, item, cell or heading; formatting elements
that go on in the next block when they were left open; content that a table
cannot hold, moved before it.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEAD_ONLY = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that close an open paragraph.
BLOCKS = HEADINGS | {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl",
                     "dt", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "main",
                     "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
TABLE_PARTS = {"caption", "colgroup", "col", "tbody", "thead", "tfoot", "tr", "td", "th"}
HOLDS_NO_TEXT = {"table", "tbody", "thead", "tfoot", "tr"}
# Where the search for an element to close ends.
SCOPE = {"applet", "caption", "html", "marquee", "object", "table", "td", "template", "th"}
ISOLATED = {"applet", "marquee", "object", "caption", "td", "th"}  # formatting neither enters nor leaves
SPECIAL = BLOCKS | TABLE_PARTS | SCOPE | HEAD_ONLY | VOID - {"track"} | {"body", "button", "head", "iframe", "select", "textarea"}
# Open items and rows that a new one closes, and the elements that keep it from doing so.
ITEM_CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
PATH = re.compile(r"(?:/[^/\[\]\s]+(?:\[[0-9]+\])?)+")
STEP = re.compile(r"/([^/\[]+)(?:\[([0-9]+)\])?")


class Element:
    __slots__ = ("name", "attrs", "parent", "children")

    def __init__(self, name: str, attrs: tuple = ()):
        self.name, self.attrs, self.parent, self.children = name, attrs, None, []

    def add(self, child: Element | tuple, before: Element | None = None) -> None:
        at = self.children.index(before) if before else len(self.children)
        self.children.insert(at, child)
        if isinstance(child, Element):
            child.parent = self

    def detach(self) -> None:
        if self.parent:
            self.parent.children.remove(self)
            self.parent = None

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]


class TreeBuilder(HTMLParser):
    """Feed it a page's source; ``document`` is then the root of its tree.
    Children are elements, or ("#text" or "#comment", content)."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "noscript", "iframe", "noframes", "xmp", "title", "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.document = Element("#document")
        self.html, self.head, self.body = Element("html"), Element("head"), None
        self.document.add(self.html)
        self.html.add(self.head)
        self.stack = [self.html]
        self.formatting: list[Element | None] = []  # open or to be reopened; None: no further back
        self.quirks = True  # pages without a document type: a paragraph may hold a table

    # -- the tree -----------------------------------------------------------------
    def _place(self) -> tuple[Element, Element | None]:
        """Where new content goes: the open element, or before a table that cannot hold it."""
        top = self.stack[-1]
        if top.name not in HOLDS_NO_TEXT:
            return top, None
        table = next(e for e in reversed(self.stack) if e.name == "table")
        return (table.parent, table) if table.parent else (self.stack[self.stack.index(table) - 1], None)

    def _open(self, name: str, attrs: tuple = (), in_table: bool = False) -> Element:
        element = Element(name, attrs)
        parent, before = (self.stack[-1], None) if in_table else self._place()
        parent.add(element, before)
        if name not in VOID:
            self.stack.append(element)
        return element

    def _ensure_body(self) -> None:
        if not self.body:
            self.stack = [self.html]
            self.body = self._open("body")

    def _open_in_scope(self, names: set[str], limits: set[str] = SCOPE) -> Element | None:
        for element in reversed(self.stack):
            if element.name in names:
                return element
            if element.name in limits:
                return None
        return None

    def _close(self, element: Element | None) -> None:
        if element:
            closed = self.stack[self.stack.index(element):]
            del self.stack[-len(closed):]
            if any(e.name in ISOLATED for e in closed) and None in self.formatting:
                del self.formatting[len(self.formatting) - 1 - self.formatting[::-1].index(None):]

    def _close_paragraph(self) -> None:
        self._close(self._open_in_scope({"p"}, SCOPE | {"button"}))

    def _back_to(self, names: set[str]) -> None:
        """Close what is open inside the nearest of ``names``."""
        while self.stack[-1].name not in names | {"html"}:
            self._close(self.stack[-1])

    # -- formatting elements ---------------------------------------------------------
    def _reopen_formatting(self) -> None:
        at = len(self.formatting)
        while at and self.formatting[at - 1] and self.formatting[at - 1] not in self.stack:
            at -= 1
        for i in range(at, len(self.formatting)):
            self.formatting[i] = self._open(self.formatting[i].name, self.formatting[i].attrs)

    def _open_formatting(self, name: str, attrs: tuple) -> None:
        if name == "a" and self._last_formatting("a"):
            self._end_formatting("a")
        self._reopen_formatting()
        since = self.formatting[::-1].index(None) if None in self.formatting else len(self.formatting)
        equal = [e for e in self.formatting[len(self.formatting) - since:] if (e.name, e.attrs) == (name, attrs)]
        if len(equal) > 2:
            self.formatting.remove(equal[0])
        self.formatting.append(self._open(name, attrs))

    def _last_formatting(self, name: str) -> Element | None:
        for element in reversed(self.formatting):
            if not element or element.name == name:
                return element
        return None

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element. If blocks were opened inside it, they leave
        it, and their content gets a formatting element of its own."""
        for _ in range(8):
            element = self._last_formatting(name)
            if not element:
                self._end_other(name)
                return
            if element not in self.stack:
                self.formatting.remove(element)
                return
            at = self.stack.index(element)
            block = next((e for e in self.stack[at:] if e.name in SPECIAL), None)
            if not block:
                self._close(element)
                self.formatting.remove(element)
                return
            outside, mark, last = self.stack[at - 1], self.formatting.index(element), block
            inner = self.stack[at + 1:self.stack.index(block)]
            for depth, old in enumerate(reversed(inner)):
                if old not in self.formatting or depth > 2:
                    if old in self.formatting:
                        self.formatting.remove(old)
                    self.stack.remove(old)
                    continue
                new = Element(old.name, old.attrs)
                self.stack[self.stack.index(old)] = new
                self.formatting[self.formatting.index(old)] = new
                if last is block:
                    mark = self.formatting.index(new) + 1
                last.detach()
                new.add(last)
                last = new
            last.detach()
            before = next((e for e in reversed(self.stack) if e.name == "table"), None) if outside.name in HOLDS_NO_TEXT else None
            (before.parent if before else outside).add(last, before)
            new = Element(element.name, element.attrs)
            for child in block.children:
                new.children.append(child)
                if isinstance(child, Element):
                    child.parent = new
            block.children = []
            block.add(new)
            mark -= self.formatting.index(element) < mark
            self.formatting.remove(element)
            self.formatting.insert(mark, new)
            self.stack.remove(element)
            self.stack.insert(self.stack.index(block) + 1, new)

    # -- what the tokenizer finds ------------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head"):
            return
        if tag == "body":
            self._ensure_body()
            return
        if not self.body and tag in HEAD_ONLY:
            self.stack = [self.html, self.head]
            self._open(tag)
            return
        self._ensure_body()
        if tag in TABLE_PARTS:
            self._start_table_part(tag)
            return
        if tag in ITEM_CLOSES:
            self._close(self._open_in_scope(ITEM_CLOSES[tag], SPECIAL - {"address", "div", "p"} - ITEM_CLOSES[tag]))
        if tag in BLOCKS:
            if tag != "table" or not self.quirks:
                self._close_paragraph()
            if tag in HEADINGS and self.stack[-1].name in HEADINGS:
                self._close(self.stack[-1])
            self._open(tag)
        elif tag in FORMATTING:
            self._open_formatting(tag, tuple(attrs))
        else:
            if tag in ("option", "optgroup") and self.stack[-1].name == "option":
                self._close(self.stack[-1])
            if tag == "button":
                self._close(self._open_in_scope({"button"}))
            if tag not in HEAD_ONLY:
                self._reopen_formatting()
            self._open(tag)
            if tag in ISOLATED:
                self.formatting.append(None)

    def _start_table_part(self, tag: str) -> None:
        if not self._open_in_scope({"table"}, {"html", "template"}):
            return
        if tag in ("td", "th"):
            self._back_to({"tr", "tbody", "thead", "tfoot", "table"})
            if self.stack[-1].name != "tr":
                self._start_table_part("tr")
        elif tag == "tr":
            self._back_to({"tbody", "thead", "tfoot", "table"})
            if self.stack[-1].name == "table":
                self._open("tbody", in_table=True)
        elif tag == "col":
            self._back_to({"colgroup", "table"})
            if self.stack[-1].name == "table":
                self._open("colgroup", in_table=True)
        else:
            self._back_to({"table"})
        self._open(tag, in_table=True)
        if tag in ISOLATED:
            self.formatting.append(None)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body", "head") or tag in VOID - {"br"}:
            return
        if not self.body and tag in HEAD_ONLY:
            self._close(self._open_in_scope({tag}))
            return
        self._ensure_body()
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag == "p":
            if not self._open_in_scope({"p"}, SCOPE | {"button"}):
                self._open("p")
            self._close_paragraph()
        elif tag in FORMATTING:
            self._end_formatting(tag)
        elif tag in TABLE_PARTS | {"table"}:
            self._close(self._open_in_scope({tag}, {"html", "table", "template"}))
        elif tag in HEADINGS:
            self._close(self._open_in_scope(HEADINGS))
        elif tag in BLOCKS | ISOLATED | {"button"}:
            self._close(self._open_in_scope({tag}, SCOPE | {"ul", "ol"} if tag == "li" else SCOPE - {tag}))
        else:
            self._end_other(tag)

    def _end_other(self, tag: str) -> None:
        self._close(self._open_in_scope({tag}, SPECIAL - {tag}))

    def handle_data(self, data: str) -> None:
        top = self.stack[-1].name
        if top in ("title", "textarea"):
            data = unescape(data)
        blank = not data.strip(" \t\n\f\r")
        if top in HEAD_ONLY | {"textarea", "iframe", "noframes", "xmp"}:
            self.stack[-1].add(("#text", data))
            return
        if not self.body:
            if blank:
                return
            self._ensure_body()
        if blank and self.stack[-1].name in HOLDS_NO_TEXT:
            self.stack[-1].add(("#text", data))
            return
        self._reopen_formatting()
        parent, before = self._place()
        parent.add(("#text", data), before)

    def handle_decl(self, decl: str) -> None:
        if decl.lower().startswith("doctype") and not self.body:
            self.quirks = False

    def handle_comment(self, data: str) -> None:
        self.stack[-1].add(("#comment", data))


def page_tree(html: str) -> TreeBuilder:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._ensure_body()
    return builder


def found_xpaths(document: Element, xpaths: list[str | None]) -> list[bool]:
    """Whether each xpath leads to an element: ``/name[k]`` to the parent's k-th
    child of that name, ``/name`` to all of them. Anything else finds nothing."""
    named: dict[int, dict[str, list[Element]]] = {}
    known: dict[str, list[Element]] = {"": [document]}

    def children(element: Element, name: str) -> list[Element]:
        if id(element) not in named:
            by_name = named[id(element)] = {}
            for child in element.elements():
                by_name.setdefault(child.name, []).append(child)
        return named[id(element)].get(name, [])

    def reached(xpath: str) -> bool:
        steps = list(STEP.finditer(xpath))
        first = next(i for i in range(len(steps), -1, -1) if xpath[:steps[i - 1].end() if i else 0] in known)
        here = known[xpath[:steps[first - 1].end() if first else 0]]
        for step in steps[first:]:
            name, nth = step.groups()
            lists = [children(e, name) for e in here]
            here = [e for found in lists for e in (found if nth is None else found[int(nth) - 1:int(nth)] if int(nth) else [])]
            known[xpath[:step.end()]] = here
        return bool(here)

    return [bool(x and PATH.fullmatch(x)) and reached(x) for x in xpaths]
