"""Section trees, the comparison of matches, whole-segment scores, overlay
records and model datasets, against plain-Python statements of their rules."""

from collections import defaultdict

import pytest

import naive
from builders import at, exports_frame, highlight_file, node_file
from seqmark import queries as Q
from seqmark.operators.segments import segment_scores
from test_pipeline_vs_naive import bag, spark_bag

HEADINGS, NUMBERS = ["t", "st", "sst", "ssst", "sssst"], ["tn", "sn", "ssn", "sssn", "ssssn"]
P = "/html/body/div/p"


def sections_of(nodes, kept):
    where = {}
    for i, (x, _) in enumerate(nodes):
        where.setdefault(x, i)
    rows = [r for r in kept if r["xpath"] in where]
    heads = {}
    for slot in dict.fromkeys(r["slot_idx"] for r in rows if r["label"] in HEADINGS):
        mine = [r for r in rows if r["slot_idx"] == slot]
        heads.setdefault(where[mine[0]["xpath"]], mine)
    out, starts = [], sorted(heads)
    for k, s in enumerate(starts):
        first = heads[s][0]
        level = HEADINGS.index(first["label"])
        numbers = [r["text"] for r in rows if r["xpath"] == first["xpath"] and r["label"] == NUMBERS[level]]
        above = [q for q in starts[:k] if HEADINGS.index(heads[q][0]["label"]) < level]
        end = starts[k + 1] - 1 if k + 1 < len(starts) else len(nodes) - 1
        out.append((s, end, level, numbers[0] if numbers else None, " ".join(r["text"] for r in heads[s]),
                    above[-1] if above else None, "\n".join(t for _, t in nodes[s:end + 1])))
    return out


def segments_of(tags):
    """{(first row, last row, code)} of a tag sequence."""
    out, start = set(), None
    for i, tag in enumerate(tags + ["o"]):
        before = tags[i - 1] if i else "o"
        starts = tag != "o" and (tag[:2] in ("b_", "s_") or before == "o" or before[:2] in ("e_", "s_")
                                 or before.split("_", 1)[1] != tag.split("_", 1)[1])
        if start is not None and (tag == "o" or starts):
            out.add((start, i - 1, before.split("_", 1)[1]))
            start = None
        if starts:
            start = i
    return out


def scores(sequences, codes):
    n = defaultdict(lambda: [0, 0, 0])
    for rows in sequences:
        gold, pred = segments_of([g for g, _ in rows]), segments_of([p or "o" for _, p in rows])
        for k, found in enumerate((gold, pred, gold & pred)):
            for s in found:
                n[s[2]][k] += 1
    return [(c, *n[c]) for c in codes]


def test_segments_run_on_across_windows(spark):
    # made-up tags, one window per inner list: (gold, predicted)
    contracts = [
        [[("b_n", "b_n")], [("i_n", "i_n"), (None, "o")], [("e_n", "e_n"), ("s_t", None), ("o", "o")]],
        [[("i_n", "i_n"), ("i_n", "i_n")], [("i_n", "o")], [("i_n", "i_n")]],
        [[("o", "i_t")], [("i_t", "i_t"), ("i_t", "i_t")], [("i_n", "i_n")]],
        [[(None, "s_t")], [("s_t", "s_t")], [("s_t", "e_t"), ("e_t", "i_t")]],
    ]
    rows = [(cid, w, p, pred, gold) for cid, windows in enumerate(contracts)
            for w, pieces in enumerate(windows) for p, (gold, pred) in enumerate(pieces)]
    frame = spark.createDataFrame(rows, "contract_id long, window_idx int, token_pos int, pred_tag string, "
                                        "gold_tag string")
    labels = spark.createDataFrame([("n",), ("t",), ("sn",), (None,)], "label_code string")
    want = scores([[x for w in c for x in w if x[0] is not None] for c in contracts], ["n", "t", "sn"])
    assert spark_bag(segment_scores(frame, labels), ["label_code", "n_gold", "n_pred", "n_correct"]) == bag(want)
    assert segment_scores(frame.limit(0), labels).where("n_gold + n_pred = 0 and f1 is null").count() == 3


def compact(text):
    return "".join(text.split())


def test_model_datasets_hold_highlights_for_training_and_raw_text_for_tests(spark, tmp_path):
    nodes, highlights = [], []
    for cid in (1, 2, 3):
        nodes.append(node_file(cid, cid, 1, [(f"{P}[1]", "Café terms"), (f"{P}[2]", "N° 5")]))
        highlights.append(highlight_file(cid + 10, cid, 2, [([f"{P}[1]"], ["Café\nter"], "n", [0.1, 0.1, 0.5, 0.02])]))
    exports_frame(spark, nodes).write.parquet(f"{tmp_path}/in/node_exports.parquet")
    exports_frame(spark, highlights).write.parquet(f"{tmp_path}/in/highlight_exports.parquet")
    spark.createDataFrame([(1, " Test", at(3)), (2, "val", at(3))],
                          "contract_id long, split string, tagged_at timestamp").write.parquet(
        f"{tmp_path}/in/tagged_contracts.parquet")
    spark.createDataFrame([(0, "o", None), (12, "s_n", "n")], "label_id int, tag string, label_code string"
                          ).write.parquet(f"{tmp_path}/in/tag_labels.parquet")
    got = Q.model_datasets(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert got.columns == ["contract_id", "split", "nodes", "xpaths", "label_ids"]
    xpaths = [f"{P}[1]", f"{P}[2]"]
    marked = (["Caf ter", "N 5"], xpaths, [12, 0])
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "test", ["Café terms", "N° 5"], xpaths, None), (2, "val", *marked), (3, "train", *marked)]
    assert spark.read.parquet(f"{tmp_path}/out/datasets/dataset=test").count() == 1
