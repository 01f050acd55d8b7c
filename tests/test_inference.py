"""Window scoring with a tagger callable: every real piece scored once, pads
skipped, predicted tags from the scores."""

from seqmark.operators.inference import predicted_tags, score_windows
from seqmark.operators.tagger import WINDOWS_AT_ONCE


def test_score_windows_and_predict(spark):
    def length_scorer():
        """A stand-in tagger made up for the test: label k scores high when
        the piece has k characters (3 or more -> 3); every score is NaN for
        the piece "nan". Defined here so it is shipped to the workers."""
        import numpy as np

        def score(tokens, masks):
            out = []
            for toks in tokens:
                s = np.zeros((len(toks), 4), dtype=np.float32)
                for i, t in enumerate(toks):
                    if t == "nan":
                        s[i, :] = np.nan
                    else:
                        s[i, min(len(t), 3)] = 5.0
                out.append(s)
            return out
        return score

    windows = spark.createDataFrame(
        [(1, 0, ["a", "bb", "<pad>"], [1, 1, 0]), (1, 1, ["cccc", "nan", "<pad>"], [1, 1, 0]),
         (2, 0, ["", "dd", "e"], [1, 1, 1])],
        "contract_id bigint, window int, tokens array<string>, attention array<int>")
    labels = spark.createDataFrame([(0, "o"), (1, "s_t"), (2, "b_n"), (3, "e_n")],
                                   "label_id int, tag string")
    out = predicted_tags(score_windows(windows, length_scorer), labels)
    got = sorted((r.contract_id, r.window, r.piece_pos, r.token,
                  -1 if r.pred_label_id is None else r.pred_label_id, r.pred_tag or "")
                 for r in out.collect())
    assert got == [
        (1, 0, 0, "a", 1, "s_t"), (1, 0, 1, "bb", 2, "b_n"),
        (1, 1, 0, "cccc", 3, "e_n"), (1, 1, 1, "nan", -1, ""),
        (2, 0, 0, "", 0, "o"), (2, 0, 1, "dd", 2, "b_n"), (2, 0, 2, "e", 1, "s_t"),
    ]


def test_only_a_few_windows_are_scored_at_once(spark):
    def counting_scorer():
        """A stand-in tagger made up for the test: every piece's score is the
        number of windows in the call."""
        import numpy as np

        return lambda tokens, masks: [np.full((len(t), 1), len(tokens), np.float32) for t in tokens]

    n = 3 * WINDOWS_AT_ONCE + 1
    windows = spark.range(0, n, 1, 1).selectExpr("id as contract_id", "0 as window", "array('a', string(id)) as tokens",
                                                 "array(1, 1) as attention")
    found = score_windows(windows, counting_scorer).collect()
    assert [(r.contract_id, r.piece_pos, r.token) for r in found] == [(i, p, t) for i in range(n) for p, t in enumerate(["a", str(i)])]
    assert max(r.logits[0] for r in found) == WINDOWS_AT_ONCE
