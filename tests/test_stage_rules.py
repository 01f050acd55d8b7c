"""Rules between stages, each broken once, and highlights found inside node
texts, against a plain search. All rows are made up for the tests."""

import random

import numpy as np
import pytest

from seqmark import queries as Q
from seqmark.operators.matching import containment_match_join
from seqmark.operators.ordering import line_tops_of
from seqmark.operators.stage_rules import stage_rules

NODES = "contract_id long, node_order int, xpath string, text string"
GOOD = [(1, 0, "/p", "a"), (1, 1, "/p", "a"), (1, 2, "/q", "")]
RULES = ["nodes_clean", "highlights_clean", "nodes_ordered", "no_lost_node"]


@pytest.mark.parametrize("broken, nodes, highlights, aligned", [
    (None, GOOD, GOOD, GOOD[::-1]),
    ("nodes_clean", [*GOOD, (1, 3, "/noscript/p", "x")], GOOD, GOOD),
    ("nodes_clean", [*GOOD, (1, 3, "/p", None)], GOOD, GOOD),
    ("highlights_clean", GOOD, [*GOOD, (1, 3, "DEL", "DEL")], GOOD),
    ("highlights_clean", GOOD, [*GOOD, (1, 3, "", "x")], GOOD),
    ("nodes_ordered", [*GOOD, (1, 2, "/p", "x")], GOOD, GOOD),
    ("nodes_ordered", [*GOOD, (1, 4, "/p", "x")], GOOD, GOOD),
    ("no_lost_node", GOOD, GOOD, GOOD[:2]),
    ("no_lost_node", GOOD, GOOD, [GOOD[0], GOOD[1], (1, 2, "/p", "")]),
])
def test_each_rule_shows_when_it_is_broken(spark, broken, nodes, highlights, aligned):
    frames = [spark.createDataFrame(rows, NODES) for rows in (nodes, highlights, GOOD, aligned)]
    row, = stage_rules(*frames).collect()
    assert {r: row[r] for r in RULES} == {r: r != broken for r in RULES}


def test_contracts_without_highlights_have_no_verdict(spark):
    frames = [spark.createDataFrame(rows, NODES) for rows in (GOOD, [], GOOD, [])]
    assert [tuple(r) for r in stage_rules(*frames).collect()] == [(1, True, None, True, None)]


def test_given_contracts_keep_all_rules(spark, odd):
    report = Q.stage_rule_report(spark, odd)
    assert report.count() > 0
    assert report.where("not (nodes_clean and nodes_ordered and coalesce(highlights_clean, true) and coalesce(no_lost_node, true))").count() == 0


def test_containment_equals_a_plain_search(spark):
    dice = random.Random(3)

    def text(size):
        return "".join(dice.choice("abÄ ") for _ in range(dice.randrange(size)))

    nodes = [(c, i, dice.choice(["/p", "/q", "/r"]), text(12)) for c in range(8) for i in range(30)]
    highlights = [(c, 100 + i, 0, i, dice.choice(["/p", "/q"]), text(5) if c % 2 else text(5) + "b", f"l{i}") for c in range(6) for i in range(12)]
    columns = "contract_id long, slot_idx int, member_idx int, hl_order int, xpath string, text string, label string"
    want = {}
    for c, i, xpath, node_text in nodes:
        fits = [(h[3], h[1], h[6]) for h in highlights if h[0] == c and h[4] == xpath and h[5] in node_text]
        want[c, i] = min(fits, default=(None, None, None))
    joined = containment_match_join(spark.createDataFrame(nodes, NODES), spark.createDataFrame(highlights, columns))
    assert {(r.contract_id, r.node_order): tuple(r)[2:] for r in joined.collect()} == want
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()


def test_lines_of_a_very_long_contract():
    rows = np.repeat(np.arange(20_000) * 0.02, 3)  # three boxes a line, some a little lower
    tops = line_tops_of(rows + np.tile([0, 0.002, 0.001], 20_000), np.full(60_000, 0.01))
    assert (tops == rows).all()
