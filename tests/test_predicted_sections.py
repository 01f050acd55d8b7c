"""Sections predicted by the trained tagger, against a plain-Python statement of
the rules that runs the model itself; scores on sections made up for the test."""

import duckdb
import numpy as np
import onnxruntime
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqmark import queries as Q
from seqmark.constants import HEADING_CODES, HEADING_NUMBER_CODES
from seqmark.operators import tagger
from seqmark.plans.predicted_sections import predicted_sections, section_scores


def plain_sections(codes, words):
    """(section, level, number, title, parent, text) from one code per word."""
    runs = []
    for code, word in zip(codes, words):
        if runs and runs[-1][0] == code:
            runs[-1][1].append(word)
        else:
            runs.append((code, [word]))
    heads = []  # (first run, level, number, title)
    for i, (code, part) in enumerate(runs):
        if code in HEADING_CODES:
            level = HEADING_CODES.index(code)
            has_number = i > 0 and runs[i - 1][0] == HEADING_NUMBER_CODES[level]
            heads.append((i - has_number, level, " ".join(runs[i - 1][1]) if has_number else None, " ".join(part)))
    out = []
    for s, (first, level, number, title) in enumerate(heads):
        end = heads[s + 1][0] if s + 1 < len(heads) else len(runs)
        parent = next((p for p in range(s - 1, -1, -1) if heads[p][1] < level), None)
        out.append((s, level, number, title, parent, " ".join(w for _, part in runs[first:end] for w in part)))
    return out


def plain_codes(folder, texts):
    """The tagger's code for every word of one contract."""
    files = dict(duckdb.sql(f"select file_name, content from '{folder}/tagger_files.parquet'").fetchall())
    labels = dict(duckdb.sql(f"select label_id, label_code from '{folder}/tag_labels.parquet'").fetchall())
    rule = dict(duckdb.sql(f"select setting, value from '{folder}/tokenizer_settings.parquet'").fetchall())
    session, tokenizer = onnxruntime.InferenceSession(files["tagger.onnx"]), Tokenizer.from_str(files["tokenizer.json"].decode())
    words = [w for xpath, text in texts if rule["skip_xpath_containing"] not in xpath for w in text.split()]
    pieces, first, cut = [], [], int(rule["first_piece_chars"])
    for word in words:
        first.append(len(pieces))
        pieces += [word] if len(word) <= int(rule["whole_word_max_chars"]) else [word[:cut], rule["continuation_prefix"] + word[cut:]]
    codes = []
    for at in range(0, len(pieces), 510):
        ids = [tokenizer.encode(p).ids[0] for p in ["<s>", *pieces[at:at + 510], "</s>"]]
        codes += [labels[int(i)] for i in session.run(["logits"], {"input_ids": np.array([ids])})[0][0, 1:-1].argmax(1)]
    return [codes[i] for i in first], words


def test_sections_of_odd_code_sequences(spark):
    sequences = [["sn", "st", "st", None, "t", "sn", "sst", "n", "n"], [None, None], ["tn", "tn", "t", "st", "ssn"], ["t"], ["sn", "sst", "ssn", "sst"]]
    rows = [(cid, i, f"w{i}", code) for cid, codes in enumerate(sequences) for i, code in enumerate(codes)]
    found = predicted_sections(spark.createDataFrame(rows, "contract_id long, pos int, word string, code string")).collect()
    want = {(cid, *s) for cid, codes in enumerate(sequences) for s in plain_sections(codes, [f"w{i}" for i in range(len(codes))])}
    assert {tuple(r) for r in found} == want


def test_section_scores(spark):
    columns = "contract_id long, level int, number string, title string"
    gold = spark.createDataFrame([(1, 0, None, "A  b"), (1, 1, "1.", "x"), (1, 1, "1.", "x"), (1, 1, None, "x"), (2, 2, "2.", "y")], columns)
    found = spark.createDataFrame([(1, 0, None, " A b "), (1, 1, "1.", "x"), (1, 1, "1.", "X"), (2, 1, "2.", "y"), (3, 0, None, "z")], columns)
    scores = {r.level: tuple(r)[1:] for r in section_scores(gold, found).collect()}
    third = 1 / 3
    assert scores == {0: (1, 1, 1, 1.0, 1.0, 1.0), 1: (3, 3, 1, third, third, 2 * third * third / (third + third)),
                      2: (1, 0, 0, None, 0.0, None), 3: (0, 0, 0, None, None, None), 4: (0, 0, 0, None, None, None)}


def test_every_piece_is_scored(spark, sf001):
    scored, given = Q.tagger_inference(spark, sf001), spark.read.parquet(f"{sf001}/token_logits.parquet")
    assert scored.count() == given.count()
    assert scored.where("pred_tag is null or size(logits) != 45").count() == 0
    joined = scored.join(given, (scored.contract_id == given.contract_id) & (F.col("window") == F.col("window_idx"))
                         & (F.col("piece_pos") == F.col("token_pos")) & (scored.token == given.token))
    assert joined.count() == given.count()


def test_labels_of_a_large_batch_come_a_few_windows_at_a_time(spark, sf001, monkeypatch):
    files = tagger.tagger_files(spark.read.parquet(f"{sf001}/tagger_files.parquet"))
    functions = []
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda f: functions.append(f) or (lambda column: column))
    tagger.best_labels(F.lit(None), files)
    windows = [["Section", str(i)][:1 + i % 2] for i in range(3 * tagger.WINDOWS_AT_ONCE + 1)]
    parts = list(functions[0](iter([pa.array(windows)])))
    assert max(map(len, parts)) == tagger.WINDOWS_AT_ONCE
    score = tagger.load_tagger(files)
    assert [ids for part in parts for ids in part.to_pylist()] == [
        score([["<s>", *w, "</s>"]])[0][1:-1].argmax(1).tolist() for w in windows]
