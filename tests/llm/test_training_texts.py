"""Token counts, infilling and runs of repeated words, against whole-text
encodings, slices by regular expression and a plain search. All texts are made
up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqmark.llm.infilling import UNIT_ENDS, WaveletMatrix, cut_places, fill_in_middle, restored_text
from seqmark.llm.periodic_runs import CommonLengths, find_runs, periodic_runs
from seqmark.llm.token_counts import TokenCounter, count_tokens

DOCS = "doc_id long, text string, form string, Found int, n_words int, over_limit string"
BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in enumerate(texts)], DOCS)


def awkward_text(dice: random.Random, parts: int) -> str:
    """Contractions, white space of all kinds, long words, special strings, accents."""
    return "".join(dice.choice(["word", " other", "  ", "\n\n\n", " \t", "'re", "'", "ve", "1234", " ?!", "é", "日本語", "🙂",
                                "<|endoftext|>", "<|endof", "x" * dice.randrange(60), " " * dice.randrange(40)])
                   for _ in range(parts))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunks_count_like_whole_texts(name):
    with open(vocabulary(name), encoding="utf-8") as file:
        definition = file.read()
    whole, dice = Tokenizer.from_str(definition), random.Random(5)
    texts = [awkward_text(dice, dice.randrange(400)) for _ in range(150)]
    texts += ["", " " * 900, "ab" * 900, "a " * 900 + "b" * 700 + " c" * 300, "\n" * 500 + "x"]
    want = [len(whole.encode(t, add_special_tokens=False)) for t in texts]
    for chunk, overlap in ((40, 1), (64, 20), (200, 50), (10**6, 9)):
        counter = TokenCounter(definition, chunk, overlap)
        assert counter.count(texts) == want
        assert [counter.count_long(t) for t in texts] == want


def test_token_counts_of_odd_rows(spark):
    texts = [None, "", "one two", "<|endoftext|>", "é" * 3, "one two", "word " * 40_000]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in count_tokens(docs, vocabulary(BYTE_BPE)).collect()}
    whole = Tokenizer.from_file(vocabulary(BYTE_BPE))
    assert [found[i].n_tokens for i in range(7)] == [len(whole.encode(t or "")) for t in texts]
    assert [found[i].n_bytes for i in range(7)] == [len((t or "").encode()) for t in texts]
    assert [i for i in found if found[i].over_limit] == [6]
    assert found[0].form == "x" and found[0].Found == 1
    assert count_tokens(docs.limit(0), vocabulary(BYTE_BPE)).count() == 0


def test_ranks_equal_counts():
    codes = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    for n in (0, 1, 63, 64, 65, 1000):
        matrix = WaveletMatrix(codes[:n], 3)
        for code in range(8):
            assert matrix.rank(code, np.arange(n + 1)).tolist() == [int((codes[:i] == code).sum()) for i in range(n + 1)]


UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?。]*[\n.!?。]|[^\n.!?。]+", "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+"}


@pytest.mark.parametrize("unit", UNIT_ENDS)
def test_cuts_equal_slices_of_units(unit):
    dice = random.Random(3)
    texts = ["".join(dice.choice("ab\n .!\t🙂é") for _ in range(dice.randrange(30))) for _ in range(300)] + ["", "\n", "a"]
    draws = np.array([[dice.randrange(2**32), dice.randrange(2**32)] for _ in texts])
    for text, draw, found in zip(texts, draws.tolist(), cut_places(texts, draws, unit).tolist()):
        units = re.findall(UNITS[unit], text)
        cuts = sorted(d % (len(units) + 1) for d in draw)
        assert found == [len(units)] + [len("".join(units[:c])) for c in cuts]


def test_infilled_texts_are_restored(spark):
    texts = [None, "", "has <M> in it\nand more", "one line", "\n\n\n", "a <\n<b\nS>\n", "🙂\né\n" * 3000]
    texts += [f"{i} first\nsecond {i}\nthird" for i in range(200)]
    docs = docs_of(spark, texts)
    cut = fill_in_middle(docs, percent=90, suffix_first_percent=30)
    assert cut.columns == ["doc_id", "text", "Found", "n_words", "over_limit", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = cut.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts)
    forms = {f: [r for r in found if r.form == f] for f in ("plain", "psm", "spm")}
    assert {0, 1, 2} < {r.doc_id for r in forms["plain"]} and 8 < len(forms["plain"]) < 50
    assert len(forms["spm"]) < len(forms["psm"])
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.back == text
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (text, None, None)
            continue
        end = r.prefix_chars + r.middle_chars
        prefix, middle, suffix = text[:r.prefix_chars], text[r.prefix_chars:end], text[end:]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
    nameless = docs.limit(0).union(docs.selectExpr("null", "text", "form", "Found", "n_words", "over_limit"))
    assert fill_in_middle(nameless).count() == len(texts)
    assert fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("aa", "b", "c"))


def runs_by_scanning(words, least):
    """(start, length, smallest period) of every run, by one scan per period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                size = i + period - start
                if size >= max(least, 2 * period):
                    found.setdefault((start, size), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_words(dice: random.Random, size: int) -> list[int]:
    words = [dice.randrange(dice.choice([1, 2, 3, 9])) + 1 for _ in range(size)]
    at, period = dice.randrange(size + 1), dice.randrange(1, 12)
    return words[:at] + [words[at + (i - at) % min(period, size - at)] for i in range(at, size)]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_scan_per_period(least):
    dice = random.Random(least)
    for _ in range(60):
        texts = [repeating_words(dice, dice.randrange(80)) for _ in range(dice.randrange(6))]
        found = find_runs(np.array([len(t) for t in texts], np.int64), np.array([w for t in texts for w in t], np.int32), least)
        assert found.tolist() == [[i, *r] for i, t in enumerate(texts) for r in runs_by_scanning(t, least)]


def test_common_lengths_equal_a_comparison():
    dice = random.Random(8)
    words = [*repeating_words(dice, 150), *repeating_words(dice, 150), 99]
    one, two = (np.array(x) for x in zip(*[(i, j) for i in range(300) for j in range(300) if i != j]))
    found = CommonLengths(np.array(words, np.int32))(one, two)
    for i, j, n in zip(one.tolist(), two.tolist(), found.tolist()):
        assert words[i:i + n] == words[j:j + n] and words[i + n] != words[j + n]


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a b " * 8 + "end", "go " * 12, "go " * 11, "a\u00a0b c", "x y z " * 30_000, "a b " * 8 + "end"]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [found[i].n_words for i in range(9)] == [0, 0, 0, 17, 12, 11, 2, 90_000, 17]
    assert [[tuple(x) for x in found[i].runs] for i in range(9)] == [
        [], [], [], [(0, 16, 2)], [(0, 12, 1)], [], [], [(0, 90_000, 3)], [(0, 16, 2)]]
    assert [found[i].collapsed for i in range(9)] == [
        "", "", "", "a b end", "go", " ".join(["go"] * 11), "a\u00a0b c", "x y z", "a b end"]
    assert found[3].form == "x" and found[3].Found == 1
    assert periodic_runs(docs.limit(0)).count() == 0
