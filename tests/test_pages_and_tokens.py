"""Page walking, xpath validity, the token-node zip, pixel coordinates,
ignored deletions and the training dataset: on rows built here and against
plain-Python statements of the rules on the small tables."""

import json

import pytest

import naive
from builders import exports_frame, node_file
from seqmark import queries as Q
from seqmark.operators import token_zip
from seqmark.plans.reports import xpath_status_counts, xpath_validity
from seqmark.plans.workload import Workload
from seqmark.sources.page_tree import found_xpaths, page_tree
from seqmark.sources.pages import page_nodes, walk_page
from test_pipeline_vs_naive import bag, spark_bag

PAGE = ('<html><head><title>T</title></head><body><div><p>First <b>bold</b> tail</p>'
        '<p>Second<p>Third</div><script>var s = "</p>";</script><!-- note -->'
        '<table><tr><td>cell</td></tr></table></body></html>')


def test_walker_follows_browser_tree_rules():
    assert walk_page(PAGE) == [
        ("/html/body/div/p[1]", "First"),
        ("/html/body/div/p[1]/b", "bold"),
        ("/html/body/div/p[1]", "tail"),
        ("/html/body/div/p[2]", "Second"),
        ("/html/body/div/p[3]", "Third"),
        ("/html/body/script", 'var s = "</p>";'),
        ("", "note"),
        ("/html/body/table/tbody/tr/td", "cell"),
    ]
    assert walk_page("") == []


def test_page_nodes_skips_failed_fetches(spark):
    pages = spark.createDataFrame(
        [(1, 10, "u1", PAGE), (2, 20, "u2", None), (3, 30, "u3", "<p>only</p>")],
        "page_id bigint, contract_id bigint, url string, html string")
    got = sorted((r.page_id, r.node_order, r.xpath, r.text) for r in page_nodes(pages).collect())
    assert [g for g in got if g[0] == 3] == [(3, 0, "/html/body/p", "only")]
    assert len([g for g in got if g[0] == 1]) == 8
    assert not [g for g in got if g[0] == 2]


@pytest.mark.parametrize("html, found", [
    ("<p><b>x<p>y", [("/html/body/p[1]/b", "x"), ("/html/body/p[2]/b", "y")]),
    ("<b>1<p>2</b>3", [("/html/body/b", "1"), ("/html/body/p/b", "2"), ("/html/body/p", "3")]),
    ("<i><b>t</i>u</b>v", [("/html/body/i/b", "t"), ("/html/body/b", "u"), ("/html/body", "v")]),
    ("a</p><p>b", [("/html/body", "a"), ("/html/body/p[2]", "b")]),
    ("<table>x<tr><td>y</table>z", [("/html/body", "x"), ("/html/body/table/tbody/tr/td", "y"), ("/html/body", "z")]),
    ("<!DOCTYPE html><p><b>1<table><td>2</table>3",
     [("/html/body/p/b", "1"), ("/html/body/table/tbody/tr/td", "2"), ("/html/body/b", "3")]),
    ("<p><b>1<table><td>2</table>3", [("/html/body/p/b", "1"), ("/html/body/p/b/table/tbody/tr/td", "2"), ("/html/body/p/b", "3")]),
    ("<title>T</title><noscript><p>q</p></noscript><h1>a<h2>b", [("/html/body/h1", "a"), ("/html/body/h2", "b")]),
    ("<td>q", [("/html/body", "q")]),
    ("<ul><li>a<li><div>b<li>c", [("/html/body/ul/li[1]", "a"), ("/html/body/ul/li[2]/div", "b"), ("/html/body/ul/li[3]", "c")]),
])
def test_walker_repairs_pages_as_browsers_do(html, found):
    assert walk_page(html) == found


def test_xpaths_are_found_with_and_without_numbers():
    tree = page_tree("<p></p><p>x</p></p><div><p>q</div><div></div><noscript><p>z</p></noscript>").document
    good = ["/html", "/html/head", "/html/body/p", "/html/body/p[3]", "/html/body/div/p", "/html/body/div[1]/p[1]", "/html/body/noscript"]
    bad = ["", None, "x", "//p", "/html/body/p[4]", "/html/body/p[0]", "/html/body/div[2]/p", "/html/body/noscript/p", "/html/body/"]
    assert found_xpaths(tree, good + bad) == [True] * len(good) + [False] * len(bad)


def test_xpath_validity_classes(spark):
    pairs = [("/html/body/div/p[1]", "First"), ("/html/body/script", "x"), ("", "blank"),
             ("/html/body/ghost", "gone"), ("/html/body/noscript/p", "no"), ("/html/body/script", "x")]
    nodes = exports_frame(spark, [node_file(1, 10, 1, pairs), node_file(2, 20, 1, pairs)])
    w = Workload(spark, None, frames={"node_exports": nodes, "highlight_exports": exports_frame(spark, [])})
    pages = spark.createDataFrame([(1, 10, "u1", PAGE), (2, 10, "u2", None), (3, 10, "u3", ""), (4, 30, "u4", PAGE)],
                                  "page_id bigint, contract_id bigint, url string, html string")
    rows = xpath_validity(pages, w.current_node_files)
    got = {(r.page_id, r.node_idx): (r.contract_id, r.xpath, r.status) for r in rows.collect()}
    status = {1: ["resolvable", "resolvable", "filtered", "problem", "filtered", "resolvable"],
              3: ["problem", "filtered", "filtered", "problem", "filtered", "filtered"]}
    assert got == {(page, i): (10, pairs[i][0], s) for page, found in status.items() for i, s in enumerate(found)}
    counts = {(r.contract_id, r.status): r.n_xpaths for r in xpath_status_counts(rows).collect()}
    assert counts == {(10, "resolvable"): 3, (10, "problem"): 3, (10, "filtered"): 6}


def test_token_node_zip_agreement(spark):
    schema = ("contract_id bigint, window_idx int, token_pos int, token string, xpath string")
    # contract 1: pieces equal the node texts; contract 2: one piece differs, one is missing
    pieces = [(1, 0, 0, "<s>", None), (1, 0, 1, "Al", "/a"), (1, 0, 2, "##pha", "/a"),
              (1, 0, 3, "be", "/a"), (1, 0, 4, "</s>", None),
              (1, 1, 0, "<s>", None), (1, 1, 1, "abc", "/b"), (1, 1, 2, "</s>", None),
              (2, 0, 0, "<s>", None), (2, 0, 1, "Al", "/a"), (2, 0, 2, "abc", "/a"),
              (2, 0, 3, "</s>", None)]
    logits = spark.createDataFrame(pieces, schema)
    nodes = spark.createDataFrame(
        [(1, 0, "/a", "Alpha  be"), (1, 1, "/b", "abc\u00a0"),
         (1, 2, "/script", "skipped"), (1, 3, "/c", " "),
         (2, 0, "/a", "Alpha  be"), (2, 1, "/b", "abc")],
        "contract_id bigint, node_order int, xpath string, text string")
    rules = token_zip.PieceRules(3, 2, "##", "script")
    report = {r.contract_id: r for r in token_zip.zip_report(
        token_zip.model_sequence(logits), token_zip.node_sequence(nodes, rules)).collect()}
    one, two = report[1], report[2]
    assert (one.n_model_pieces, one.n_node_pieces, one.tokens_agree, one.xpaths_agree) == \
        (4, 4, True, True)
    assert one.first_mismatch_pos is None
    assert (two.n_model_pieces, two.n_node_pieces, two.tokens_agree) == (2, 4, False)
    assert two.first_mismatch_pos == 1 and two.n_token_match == 1


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    files = naive.current_files(data_dir)
    return data_dir, files, naive.segments(files), naive.pipeline(data_dir)


def test_coordinate_denormalize(spark, case):
    data_dir, files, segs, _ = case
    want = []
    for cid, slots in segs.items():
        f = files[cid]
        raw = []
        for kind in ("highlights", "edits"):
            if kind in f:
                obj = json.loads(f[kind]["payload"])
                size = (naive._num(obj.get("sWidth")), naive._num(obj.get("sHeight")))
                raw += [(c, size) for c in json.loads(obj["c"])]
        for i, (s, (c, (w, h))) in enumerate(zip(slots, raw)):
            if s["deleted"]:
                continue
            vals = [naive._num(v) for v in c][:4] + [None] * (4 - len(c))
            px = [isinstance(v, str) and v.endswith("px") for v in c][:4] + [False] * (4 - len(c))
            out = []
            for k, scale in zip(range(4), (h, w, w, h)):
                v = vals[k]
                if v is None or w is None or h is None:
                    out.append(None)
                else:
                    out.append(v if px[k] else v * scale)
            want.append((cid, i, *out))
    got = Q.coordinate_denormalize(spark, data_dir)
    assert spark_bag(got, ["contract_id", "slot_idx", "top_px", "left_px", "width_px",
                           "height_px"]) == bag(want)


def test_ignored_box_deletions(spark, case):
    data_dir, files, segs, _ = case
    want = []
    for d in naive.read(data_dir, "box_deletions"):
        cid = d["contract_id"]
        slots = segs.get(cid)
        main = [i for i, s in enumerate(slots or []) if s["source"] == "main"]
        if d["slot_idx"] not in main:
            want.append((d["deletion_id"], "out_of_range"))
        elif d["deleted_at"] <= files[cid]["highlights"]["exported_at"]:
            want.append((d["deletion_id"], "stale"))
    got = Q.ignored_box_deletions(spark, data_dir)
    assert spark_bag(got, ["deletion_id", "reason"]) == bag(want)


def test_training_dataset(spark, case):
    data_dir, _, _, model = case
    ids = {r["tag"]: r["label_id"] for r in naive.read(data_dir, "tag_labels")}
    want = []
    for cid, c in model.items():
        tags = c.get("tags")
        if not tags or not all(t in ids for t in tags):
            continue
        texts = tuple("".join(ch for ch in t if ord(ch) < 128) for _, t in c["split"])
        want.append((cid, texts, tuple(x for x, _ in c["split"]), tuple(ids[t] for t in tags),
                     len(tags)))
    got = [(r.contract_id, tuple(r.texts), tuple(r.xpaths), tuple(r.label_ids), r.n_nodes)
           for r in Q.training_dataset(spark, data_dir).collect()]
    assert bag(got) == bag(want)


def test_nested_lists_tables_and_large_pages():
    import time

    from seqmark.sources.pages import walk_page

    found = walk_page("<body><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<table><tr><td>e</table><td>f</table>")
    assert found == [("/html/body/ul/li[1]", "a"), ("/html/body/ul/li[1]/ul/li", "b"), ("/html/body/ul/li[2]", "c"),
                     ("/html/body/table/tbody/tr/td[1]", "d"),
                     ("/html/body/table/tbody/tr/td[1]/table/tbody/tr/td", "e"), ("/html/body/table/tbody/tr/td[2]", "f")]
    assert len(walk_page("<div>" * 5000 + "deep")) == 1
    start = time.time()
    assert walk_page("<p>x" * 20_000)[-1] == ("/html/body/p[20000]", "x")
    assert time.time() - start < 5
