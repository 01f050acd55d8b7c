"""Folders of export files: written, read, imported and merged; selected texts
divided over their nodes. Files and texts are made up for the tests."""

import json
import os

import pytest

from builders import at, exports_frame, highlight_file, node_file
from seqmark import queries as Q
from seqmark.operators.selections import selection_split, split_selection
from seqmark.plans.annotation_files import full_slots
from seqmark.plans.workload import Workload

PAIRS = [("/html/body/p[1]", "1. Ä \"quoted\"\n"), ("/html/script", "x"), ("/html/body/p[2]", "")]
BOX = (["/html/body/p[1]"], ["1."], "sn", [0.1, 0.2, 0.3, 0.4])


def saved(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, files in os.walk(folder) for f in files
                  if not f.endswith(".crc"))


def files_frame(spark, files):
    return spark.createDataFrame(list(files.items()), "file_path string, content string").repartition(3)


def test_selection_pieces():
    assert split_selection("ab cd", ["ab", "cdef"]) == ["ab", "cde"]
    assert split_selection("b cd", ["a b", "cd"]) == ["a b", "cd"]
    assert split_selection(" part of it ", ["one part of it here"]) == ["part of it"]
    assert split_selection("x", [" \n", "y"]) == ["y"]
    assert split_selection("same", ["same", "same"]) == ["same", ""]
    assert split_selection("", ["text"]) == [""] and split_selection("text", []) == []


def test_selection_split_walks_the_nodes_in_order(spark):
    pairs = [("/p", "one"), ("/q", "two"), ("/p", "three"), ("/script", "one")]
    boxes = [(["/p", "/q", "/p"], ["one", "two", "three"], "st", [0, 0, 0, 0]),
             (["/q", "/p"], ["two", "other"], "st", [0, 0, 0, 0]),
             (["/q", "/q", "/gone"], ["two", "two"], "st", [0, 0, 0, 0]), "DEL", ([], [], "st", [0, 0, 0, 0])]
    work = {"node_exports": exports_frame(spark, [node_file(1, 1, 1, pairs), node_file(2, 2, 1, pairs)]),
            "highlight_exports": exports_frame(spark, [highlight_file(1, 1, 1, boxes), highlight_file(2, 3, 1, boxes)])}
    w = Workload(spark, None, frames=work)
    found = {(r.contract_id, r.slot_idx): (r.pieces, r.first_diff) for r in selection_split(w.contract_nodes, full_slots(w)).collect()}
    assert found == {(1, 0): (["one", "two", "three"], None), (1, 1): (["two", "three"], 1),
                     (1, 2): (["two"], 1), (1, 4): ([], None)}


def test_most_selections_of_given_tables_fit(spark, sf001):
    found = Q.selection_split(spark, sf001)
    assert found.where("first_diff is null").count() > 0.9 * found.count()
