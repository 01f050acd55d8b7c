"""Text nodes of saved contract pages, as the annotator's page walker sees them.

The walker visits the body depth first. Each text node whose trimmed text
is not blank yields (xpath of its parent element, trimmed text); a comment
with non-blank text yields an empty xpath, since it has no element chain.
An xpath step carries ``[k]`` only when the parent has more than one child
element of that name.

Pages are independent, so their trees are built per page inside
``mapInPandas``.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.sources.page_tree import Element, found_xpaths, page_tree

PAGE_NODES_SCHEMA = "page_id long, contract_id long, node_order int, xpath string, text string"


def _steps(parent: Element) -> list[str]:
    """The xpath step of every child element."""
    names, seen = Counter(e.name for e in parent.elements()), Counter()
    out = []
    for child in parent.elements():
        seen[child.name] += 1
        out.append(f"/{child.name}[{seen[child.name]}]" if names[child.name] > 1 else f"/{child.name}")
    return out


def walk_page(html: str) -> list[tuple[str, str]]:
    """(xpath, text) of every non-blank text node under the body, in order."""
    body = page_tree(html).body
    step_of, xpath_of = {id(body): "/body", id(body.parent): "/html"}, {}

    def xpath(element: Element) -> str:
        path = []
        while element.name != "#document" and id(element) not in xpath_of:
            path.append(element)
            element = element.parent
        found = xpath_of.get(id(element), "")
        for element in reversed(path):
            found = xpath_of[id(element)] = found + step_of[id(element)]
        return found

    out, todo = [], [(body, None)]
    while todo:
        node, parent = todo.pop()
        if isinstance(node, Element):
            step_of.update(zip(map(id, node.elements()), _steps(node)))
            todo.extend((c, node) for c in reversed(node.children))
            continue
        kind, data = node
        text = data.strip()
        if text:
            out.append(("" if kind == "#comment" else xpath(parent), text))
    return out


def _extract(batches):
    for pdf in batches:
        rows = {"page_id": [], "contract_id": [], "node_order": [], "xpath": [], "text": []}
        for page_id, contract_id, html in zip(pdf["page_id"], pdf["contract_id"], pdf["html"]):
            if html is None:
                continue
            for i, (xpath, text) in enumerate(walk_page(html)):
                rows["page_id"].append(int(page_id))
                rows["contract_id"].append(int(contract_id))
                rows["node_order"].append(i)
                rows["xpath"].append(xpath)
                rows["text"].append(text)
        yield pd.DataFrame(rows).astype({"page_id": "int64", "contract_id": "int64",
                                          "node_order": "int32"})


def page_nodes(contract_pages: DataFrame) -> DataFrame:
    """(page_id, contract_id, node_order, xpath, text) for every fetched page."""
    pages = contract_pages.where("html is not null").select("page_id", "contract_id", "html")
    return pages.mapInPandas(_extract, PAGE_NODES_SCHEMA)


def resolved_xpaths(pages: DataFrame) -> DataFrame:
    """``pages`` (html, xpaths and other columns) with ``found``: for each xpath
    whether it leads to an element of the page."""

    @F.pandas_udf("array<boolean>")
    def find(html: pd.Series, xpaths: pd.Series) -> pd.Series:
        return pd.Series([found_xpaths(page_tree(h).document, list(x)) for h, x in zip(html, xpaths)], dtype=object)

    return pages.withColumn("found", find("html", "xpaths"))
