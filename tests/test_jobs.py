"""The tagging job, its restartable form and the manual-edit mode, on
made-up contracts built here."""

import tempfile

import pytest
from pyspark.sql import functions as F

from builders import (at, empty_registry, exports_frame, highlight_file, node_file)
from seqmark.plans.manual_edits import highlight_draft, node_draft, rerun_with_drafts
from seqmark import queries as Q
from seqmark.plans.tagging_job import contracts_to_tag, read_tagged, run_tag_job, run_tag_job_in_batches
from seqmark.plans.workload import Workload

P = "/html/body/div/p"


def contract(cid, first_export_id):
    """Three body nodes, a title box on the first and a two-node box after it."""
    pairs = [(f"{P}[1]", "1. Title"), (f"{P}[2]", "Body one"), (f"{P}[3]", "Body two"),
             ("/html/body/script", "var x;")]
    boxes = [([f"{P}[1]"], ["1. Title"], "st", [0.1, 0.1, 0.5, 0.02]),
             ([f"{P}[2]", f"{P}[3]"], ["Body one", "Body two"], "n", [0.2, 0.1, 0.5, 0.05])]
    return (node_file(first_export_id, cid, 1, pairs),
            highlight_file(first_export_id + 1, cid, 2, boxes))


@pytest.fixture(scope="module")
def inputs(spark):
    nodes, hls = [], []
    for i, cid in enumerate([1, 2, 3, 4, 5, 6]):
        n, h = contract(cid, 10 * (i + 1))
        nodes.append(n)
        hls.append(h)
    # contract 7: a label outside the code set -> quarantined, never tagged
    bad = highlight_file(99, 7, 2, [([f"{P}[1]"], ["1. Title"], "S", [0.1, 0.1, 0.5, 0.02])])
    nodes.append(node_file(98, 7, 1, [(f"{P}[1]", "1. Title")]))
    hls.append(bad)
    # contract 9: an annotation file whose only box is empty -> no rows, quarantined
    nodes.append(node_file(96, 9, 1, [(f"{P}[1]", "x")]))
    hls.append(highlight_file(95, 9, 2, [([], [], "n", [0.1, 0.1, 0.5, 0.02])]))
    # contract 10: its only row is a stray period, which the title rule removes -> quarantined
    nodes.append(node_file(98, 10, 1, [(f"{P}[1]", "x")]))
    hls.append(highlight_file(99, 10, 2, [([f"{P}[1]"], [". "], "st", [0.1, 0.1, 0.5, 0.02])]))
    # contract 8: no annotation at all -> not ready, not tagged
    nodes.append(node_file(97, 8, 1, [(f"{P}[1]", "x")]))
    registry = spark.createDataFrame([(6, " Train", at(3))],
                                     "contract_id bigint, split string, tagged_at timestamp")
    return exports_frame(spark, nodes), exports_frame(spark, hls), registry


def tags(df):
    return sorted((r.contract_id, r.node_order, r.tagged_sequence) for r in df.collect())


EXPECTED = [(c, 0, "s_st") for c in range(1, 6)] + [(c, 1, "b_n") for c in range(1, 6)] + \
    [(c, 2, "e_n") for c in range(1, 6)]


def test_tag_job_tags_untagged_contracts_only(spark, inputs):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_tag_job(spark, *inputs, out)
    assert tags(read_tagged(spark, out)) == sorted(EXPECTED)
    q = {r.contract_id: r.reasons for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert q == {7: ["bad_label"], 9: ["no_highlight_rows"], 10: ["no_highlight_rows", "tagging_failed"]}


def test_tag_job_counts_what_filters_drop(spark, sf001):
    names = ("node_exports", "highlight_exports", "tagged_contracts")
    exports = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in names]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_tag_job(spark, *exports[:2], exports[2].limit(0), out)
    todo = contracts_to_tag(spark, *exports[:2], exports[2].limit(0))
    want = Q.dropped_row_counts(spark, sf001).join(todo, "contract_id").groupBy("step").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_dropped").alias("n_dropped"))
    found = spark.read.parquet(f"{out}/filter_totals")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in want.collect()}
    assert found.where("n_dropped > 0").count() > 1


def test_resumed_job_equals_one_run(spark, inputs):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert run_tag_job_in_batches(spark, *inputs, out, n_batches=4, max_batches=1) == 1
    first = read_tagged(spark, out).select("contract_id").distinct().count()
    assert first < 5
    ran = run_tag_job_in_batches(spark, *inputs, out, n_batches=4)
    assert ran == 3
    assert run_tag_job_in_batches(spark, *inputs, out, n_batches=4) == 0
    got = read_tagged(spark, out)
    assert tags(got) == sorted(EXPECTED)
    assert got.groupBy("contract_id", "node_order").count().where("count > 1").count() == 0


def test_manual_drafts_replace_computed_rows(spark, inputs):
    nodes, hls, _ = inputs
    w = Workload(spark, None, frames={"node_exports": nodes, "highlight_exports": hls,
                                      "tagged_contracts": empty_registry(spark)})
    # a person re-labels contract 1's body box as "t" and drops contract 2's title box
    h = highlight_draft(w)
    staged_h = (h.where(F.col("contract_id").isin(1, 2))
                .where(~((F.col("contract_id") == 2) & (F.col("label") == "st")))
                .withColumn("label", F.when((F.col("contract_id") == 1) & (F.col("label") == "n"),
                                            F.lit("t")).otherwise(F.col("label"))))
    staged_n = node_draft(w).where(F.col("contract_id").isin(1, 2))
    staged_t = spark.createDataFrame(
        [(3, 0, f"{P}[1]", "s_st"), (3, 1, f"{P}[2]", "s_n"), (3, 2, f"{P}[3]", "o")],
        "contract_id bigint, node_order int, xpath string, tagged_sequence string")
    out = rerun_with_drafts(w, staged_h, staged_n, staged_t)
    got = {(r.contract_id, r.node_order): (r.tagged_sequence, r.source)
           for r in out["tagged"].collect()}
    assert got[(1, 0)] == ("s_st", "computed") and got[(1, 1)] == ("b_t", "computed")
    assert got[(1, 2)] == ("e_t", "computed")
    assert got[(2, 0)] == ("o", "computed") and got[(2, 1)] == ("b_n", "computed")
    assert got[(3, 1)] == ("s_n", "staged")
    assert got[(4, 1)] == ("b_n", "computed")
    v = {r.contract_id: (r.n_b_bad, r.n_i_bad, r.n_e_bad) for r in out["violations"].collect()}
    assert v[1] == (0, 0, 0) and v[3] == (0, 0, 0)


def test_corrected_rows_replace_exported_ones(spark, tmp_path):
    # made-up corrections by hand; contract 4's are older than its export
    files = [contract(cid, 10 * cid) for cid in (1, 2, 3, 4)]
    exports_frame(spark, [n for n, _ in files]).write.parquet(f"{tmp_path}/node_exports.parquet")
    exports_frame(spark, [h for _, h in files]).write.parquet(f"{tmp_path}/highlight_exports.parquet")
    old, new, newest = at(1), at(5), at(6)
    spark.createDataFrame([
        (1, 1, 0, 0, f"{P}[1]", "1. Title", "t", new), (2, 1, 0, 0, f"{P}[1]", "1. Title", "sst", newest),
        (3, 1, 9, 0, f"{P}[3]", "no such row", "t", new), (4, 2, 1, 1, None, None, None, new),
        (5, 4, 0, 0, None, None, None, old)],
        "draft_id long, contract_id long, slot_idx int, member_idx int, xpath string, text string, label string, "
        "saved_at timestamp").write.parquet(f"{tmp_path}/highlight_drafts.parquet")
    spark.createDataFrame([
        (1, 3, 0, None, None, new), (2, 2, 3, f"{P}[4]", "was a script", new), (3, 2, 2, "/html/script", "x", new),
        (4, 4, 0, None, None, old)],
        "draft_id long, contract_id long, node_idx int, xpath string, text string, saved_at timestamp"
    ).write.parquet(f"{tmp_path}/node_drafts.parquet")
    got = {}
    for r in Q.manual_edit_overrides(spark, str(tmp_path)).orderBy("contract_id", "node_order").collect():
        got.setdefault((r.contract_id, r.source), []).append((r.xpath[-4:], r.tagged_sequence))
    assert got == {
        (1, "staged"): [("p[1]", "s_sst"), ("p[2]", "b_n"), ("p[3]", "e_n")],
        (2, "staged"): [("p[1]", "s_st"), ("p[2]", "s_n"), ("p[4]", "o")],
        # its title's node is gone, so the first highlight blocks the rest
        (3, "staged"): [("p[2]", "o"), ("p[3]", "o")],
        (4, "computed"): [("p[1]", "s_st"), ("p[2]", "b_n"), ("p[3]", "e_n")],
    }
