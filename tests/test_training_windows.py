"""Padded training windows against a plain-Python statement of the rules."""

import pytest

from seqmark import queries as Q
from seqmark.operators.token_zip import PieceRules, piece_rules
from seqmark.plans.training_windows import training_windows
from seqmark.sources.tables import read_table

RECORDS = "contract_id long, split string, nodes array<string>, xpaths array<string>, label_ids array<int>"


def plain_windows(record, rules, length):
    """(window, split, n_tokens, tokens, label_ids) of one record."""
    pieces = [("<s>", -100)]
    for text, xpath, label in zip(record.nodes, record.xpaths, record.label_ids or [-100] * len(record.nodes)):
        for word in [] if rules.skip_xpath_containing in xpath else text.split():
            if len(word) <= rules.whole_word_max_chars:
                pieces.append((word, label))
            else:
                pieces += [(word[:rules.first_piece_chars], label), (rules.continuation_prefix + word[rules.first_piece_chars:], -100)]
    pieces.append(("</s>", -100))
    out, start = [], 0
    while start < len(pieces):
        end = min(start + length, len(pieces))
        if end < len(pieces) and record.split != "test":
            end = next((e for e in range(end, start, -1) if pieces[e][1] != -100), end)
        part, pad = pieces[start:end], length - (end - start)
        out.append((len(out), record.split, end - start, [p for p, _ in part] + ["<pad>"] * pad,
                    None if record.split == "test" else [x for _, x in part] + [-100] * pad))
        start = end
    return out


def check(records, rules, length, found):
    want = {(r.contract_id, w[0]): w for r in records.collect() for w in plain_windows(r, rules, length)}
    assert {(r.contract_id, r.window): tuple(r)[1:] for r in found.collect()} == want


@pytest.mark.parametrize("length", [3, 4, 7])
def test_windows_of_made_up_records(spark, length):
    rules = PieceRules(4, 3, "##", "script")
    nodes = ["a bb  ccc", "longword  another", "", " \n", "hidden", "x " * 9 + "verylongwordhere"]
    xpaths = ["/p", "/q", "/p", "/r", "/script", "/p"]
    records = spark.createDataFrame([(1, "train", nodes, xpaths, [3, 0, 1, 1, 2, 5]), (2, "test", nodes, xpaths, None),
                                     (3, "val", [], [], []), (4, "test", [""], ["/p"], None)], RECORDS)
    check(records, rules, length, training_windows(records, rules, length))


def test_windows_of_given_tables(spark, sf001):
    rules = piece_rules(read_table(spark, sf001, "tokenizer_settings"))
    found = Q.training_windows(spark, sf001)
    assert found.columns == ["contract_id", "window", "split", "n_tokens", "tokens", "label_ids"]
    check(Q.model_datasets(spark, sf001), rules, 512, found)
