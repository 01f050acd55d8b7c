"""Language, quality, personal data, main text and archives on rows made up
for the tests."""

import base64
import hashlib
import re

import numpy as np
import pytest

from seqmark.llm.boosting import BoostedTrees, fit_trees
from seqmark.llm.language import LanguageSamples, PhraseCounter, fit_languages, predict_languages
from seqmark.llm.main_text import extract_main_text, main_text
from seqmark.llm.personal_data import SpanModel, all_spans, base_spans, find_personal_data, fit_spans, redact, span_examples
from seqmark.llm.quality import WINDOW, judge_quality, text_statistics
from seqmark.llm.warc import read_archives, split_members, write_archives

DOCS = "doc_id long, text string, lang string"


def longest_phrases(text: str, sample: str) -> int:
    """Phrases of a greedy parse, by trying every length."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        at += size
        count += 1
    return count


def test_phrase_counts_equal_a_greedy_parse():
    sample = "the cat sat on the mat and the dog sat on the log"
    texts = ["the cat and the dog", "zzz the", "", "on the mat on the mat on the log!", "t"]
    found = PhraseCounter(LanguageSamples(("en", "xx"), (sample, "abcabc"))).count(texts)
    assert found[:, 0].tolist() == [longest_phrases(t, sample) for t in texts]
    assert found[:, 1].tolist() == [longest_phrases(t, "abcabc") for t in texts]


def test_languages_of_known_and_odd_texts(spark):
    english, german = "the house is on the hill and they live there", "das haus steht auf dem berg und sie wohnen dort"
    learned = spark.createDataFrame([(i, t, k) for i in range(20) for t, k in ((english, "en"), (german, "de"))]
                                    + [(99, None, "fr"), (98, "x", None)], DOCS)
    samples = fit_languages(learned)
    assert sorted(samples.languages) == ["de", "en"]
    rows = [(1, "they live on the hill", "de"), (2, "sie wohnen auf dem berg", None), (3, None, "en"),
            (4, "12 -- 34!", "en"), (5, "the hill " * 5000, "de"), (6, "", "en"),
            (7, "\u0301 \u0301", "en")]  # accents without a letter
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "lang as Score", "1 as letters", "2 as Guessed")
    found = {r.doc_id: r for r in predict_languages(docs, samples).collect()}
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "und", "und", "en", "und", "und"]
    assert {(r.letters, r.Guessed) for r in found.values()} == {(1, 2)}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(docs.limit(0), samples).count() == 0
    assert predict_languages(docs, fit_languages(learned.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("*", "crc32(cast(doc_id as string)) % 4 = 2 as held")
    judged = predict_languages(docs.filter("held"), fit_languages(docs.filter("not held")))
    assert judged.filter("lang = lang_pred").count() >= 0.98 * judged.count()


def test_trees_separate_and_keep_to_their_constraints():
    random = np.random.default_rng(1)
    rows = random.random((2000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(12 * rows[:, 1]) > 0.6).astype(float)
    trees = fit_trees(rows, labels, (1, 0, -1))
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.93
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(random.random((50, 1, 3)), 40, 1)
        line[:, :, feature] = np.linspace(0, 1, 40)
        scores = trees.score(line.reshape(-1, 3)).reshape(50, 40)
        assert (sign * np.diff(scores, axis=1) >= -1e-12).all()


def naive_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(WINDOW)}
    lines = [x for x in (text or "").split("\n")]
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "a b c d e f g h\na b c d e f g h\n\n\n", "é x # | \x0b<b>",
                                  "w " * 40, "\n".join(["same line", "same line", "same line "] * 4),
                                  " ".join(map(str, range(30))) + " " + " ".join(map(str, range(5, 20)))])
def test_statistics_equal_plain_counts(text):
    assert text_statistics(text)[0] == naive_statistics(text)


def test_quality_without_labels_applies_the_fixed_rules(spark):
    rows = [(1, None, ""), (2, "word " * 19, ""), (3, " ".join(f"w{i}" for i in range(20)), ""), (4, "a b c d " * 50, "")]
    found = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(spark.createDataFrame(rows, DOCS), None).collect()}
    assert found == {1: (True, False), 2: (True, False), 3: (False, True), 4: (True, False)}


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind: int, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in value.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


# Invented addresses and numbers, no real ones.
@pytest.mark.parametrize("text", [
    "", "no data", "write a.b+c@mail.example.com or x@y, z@q.w.", "@a.b@c.d e@f@g.h", "a@b.c@d.e", "--@x-y.z",
    "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111",
    "+1 (555) 010-9999. +1234567 +49.30.1234567890 ++1 555 010 99 99)", "éé 10.0.0.1 é@a.b", "+1 4111 1111 1111 1111",
    "9" * 5000 + ".1.1.1", "a" * 5000 + "@b.c"])
def test_base_spans_equal_the_patterns(text):
    want = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text)
                  if len(m.group()) < 4000 and valid(k, m.group()) or k == 0 and len(m.group()) >= 4000)
    assert base_spans(text) == want


def test_added_spans_touch_no_other_span():
    # Invented numbers. The made-up model takes every proposal.
    keen = SpanModel(BoostedTrees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 9.0), 0.9)
    text = "a(at)b.example, 10.0.0.1, 555-010-9999; " * 20_000
    (base, every), = all_spans([text], keen)
    assert len(base) == 20_000 and len(every) == 60_000 and set(base) < set(every)
    assert all(a[2] <= b[0] for a, b in zip(every, every[1:]))


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "Mail é x@a.example or 10.0.0.1!", "en"), (2, None, None), (3, "clean", "en")]
    docs = spark.createDataFrame(rows, DOCS)
    assert [tuple(r) for r in redact(docs, None).orderBy("doc_id").collect()] == [
        (1, "Mail é <EMAIL> or <IP>!", "en"), (2, None, None), (3, "clean", "en")]
    found = find_personal_data(docs, None).orderBy("doc_id").collect()
    assert found[0].spans == "email:7:18,ip:22:30" and found[1].spans == ""
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_personal_data_in_wider_formats_is_found_and_redacted(spark):
    # Addresses and numbers are made up for this test.
    wide = [("anna (at) example (dot) org", "EMAIL"), ("(487) 555-7209", "PHONE"), ("4111.1111.1111.1111", "CARD"),
            ("192 . 168 . 0 . 1", "IP")]
    other = ["4111.1111.1111.1112", "1 000 000 000", "2024-01-15 10:30", "met @ noon. Then"]
    rows = [(i, f"so {value} it is") for i, value in enumerate([v for v, _ in wide] + other)]
    plain = [(100 + i, f"mail bo{i}@example.com from 10.0.0.{i}") for i in range(30)]
    for docs in (rows, rows + plain):  # with and without plain addresses to learn from
        docs = spark.createDataFrame(docs, "doc_id long, text string")
        model = fit_spans(docs)
        found = {r.doc_id: r.text for r in redact(docs, model).collect()}
        assert [found[i] for i in range(8)] == [f"so <{k}> it is" for _, k in wide] + [f"so {v} it is" for v in other]
        spans = {r.doc_id: r.spans for r in find_personal_data(docs, model).collect()}
        assert spans[0] == "email:3:30" and not any(spans[i] for i in range(4, 8))


def test_context_and_format_decide_which_proposals_are_taken(spark, sf001):
    # All numbers are made up for this test.
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for learned in (docs, docs.limit(0)):
        model = fit_spans(learned)
        split = np.isfinite(model.trees.threshold)
        assert len(set(model.trees.feature[split].tolist())) > 10
        texts = ["call 487 555 7209 now", "order 487 555 7209 now", "server 10 . 20 . 0 . 3 up", "version 10 . 20 . 0 . 3 up"]
        assert [len(every) for _, every in all_spans(texts, model)] == [1, 0, 1, 0]


def test_examples_held_back_are_judged_right():
    dice = np.random.default_rng(3)

    def made_up(n):  # invented addresses and numbers between invented words
        words = ["so", "then", "late", "by", "near"]
        return [f"{dice.choice(words)} u{i}@m{i}.example.com {dice.choice(words)} 10.{i % 256}.3.{i % 200} {dice.choice(words)} "
                f"+1 ({200 + i % 700}) 555-0{100 + i % 90} {dice.choice(words)}" for i in range(n)]

    right, features = zip(*[e for t in made_up(150) for e in span_examples(t)])
    trees = fit_trees(np.array(features, float), np.array(right, float), trees=80, depth=4)
    right, features = zip(*[e for t in made_up(400)[150:] for e in span_examples(t)])
    taken = trees.score(np.array(features, float)) >= 0.9
    assert taken[np.array(right)].mean() > 0.97 and taken[~np.array(right)].mean() < 0.01


def test_personal_data_beside_missing_and_large_ids(spark):
    rows = [(2**60 + 1, "a@b.example"), (None, "a@b.example"), (2**60 + 2, None), (2**60 + 1, "a@b.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [(r.doc_id, r.n_email) for r in find_personal_data(docs, None).collect()]
    assert found == [(2**60 + 1, 1), (None, 1), (2**60 + 2, 0), (2**60 + 1, 1)]
    assert find_personal_data(docs.limit(0), fit_spans(docs.limit(0))).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<script>var a = "</p>";</script><div class="cookie-notice">We use cookies, really.</div><article><h1>A title, short</h1>
<p>First   <b>bold</b>&amp;\nplain text, with some length to it.<p>Second paragraph; it is also quite long, is it not?
<ul><li>One point, of two.<li>Another point.</ul></article><div id="comments"><p>Nice post, thanks! I agree.</div>
<form>Name <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    want = ("A title, short\nFirst bold& plain text, with some length to it.\n"
            "Second paragraph; it is also quite long, is it not?\nOne point, of two.\nAnother point.")
    assert main_text(PAGE) == want
    assert main_text(None) == main_text("") == main_text("<nav>only a menu</nav>") == ""
    assert main_text("<head><title>T</title><meta a=b><body><p>The head was never closed.") == "The head was never closed."
    assert main_text("<div>" * 3000 + "Deep text, here.") == "Deep text, here."
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "y")], "page_id long, url string, html string, TEXT string"
                                  ).selectExpr("*", "3 as found")
    found = extract_main_text(pages).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in found] == [(want, len(want)), ("", 0)]


@pytest.mark.parametrize("around", ["article", "div", "main", "body"])
def test_short_blocks_stay_with_their_article(around):
    long = "Words, and more words, stand here; they go on, and on. " * 6
    short = ["Title", "Part", "one", "two", "cell", "1", "A cat", "End"]
    body = ("<h1>Title</h1><p>{0}</p><h2>Part</h2><ul><li>one<li>two</ul><p>{0}</p><table><tr><td>cell<td>1</table>"
            "<figure><img><figcaption>A cat</figcaption></figure><p>{0}</p><h3>End</h3>").format(long)
    page = f"<ul><li><a href=x>Home</a></ul><div>Log in</div><{around}>{body}</{around}><div><a href=y>More</a></div>"
    found = main_text(page).split("\n")
    assert [t for t in found if t != long.strip()] == short and len(found) == len(short) + 3
    one = f"<{around}><h1>Title</h1><h2>Part</h2><p>{long * 6}</p></{around}>"
    assert main_text(one).split("\n")[:2] == ["Title", "Part"]


@pytest.mark.parametrize("name", ["layout has-sidebar", "with-header", "no-comments", "sidebar-left", "widget"])
def test_names_of_wrappers_do_not_hide_the_article(name):
    text = "Words, and more words, stand here; they go on, and on. " * 6
    notice = '<div class="cookie-banner">We use cookies, as all do.</div><div id="comments"><article>Nice, thanks.</article></div>'
    for inner in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<p>{text}</p>"):
        assert main_text(f'<div class="{name}">{inner}</div>{notice}') == text.strip()
        assert main_text(f'<div class="{name}">{inner}{notice}</div>') == text.strip()
    assert main_text(f'<div class="ad">{text}</div><article><p>Short.</p></article>') == "Short."


def test_archives_round_trip(spark, tmp_path):
    large = "".join(f"{i} " for i in range(3_000_000))  # over 16 MB: its member does not end in a zero byte
    pages = [(5, "http://a/\n x", "<p>é</p>"), (3, "http://b", "<p>é</p>"), (7, None, None), (8, "", ""), (9, "http://c", large)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(frame.repartition(3), f"{tmp_path}/w")
    found = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/w").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), 7: ("response", None), 8: ("revisit", 7), 9: ("response", None)}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
    write_archives(frame.limit(0), f"{tmp_path}/empty")
    assert read_archives(spark, f"{tmp_path}/empty").count() == 0
    write_archives(frame, f"{tmp_path}/all", least_bytes=1000)
    assert read_archives(spark, f"{tmp_path}/all").filter("record_type = 'response'").count() == 5


def test_archives_hold_pages_without_an_id(spark, tmp_path):
    exact = 2**60 + 1  # no floating-point number
    pages = [(None, "u", "x"), (None, None, "y"), (exact, None, "x"), (exact, None, "x"), (exact + 1, None, "x")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    found = [(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{tmp_path}/w").collect()]
    assert sorted(found, key=str) == sorted([(None, "revisit", exact), (None, "response", None), (exact, "response", None),
                                             (exact, "response", None), (exact + 1, "revisit", exact)], key=str)


def test_a_cut_archive_is_noticed():
    from seqmark.llm.warc import record
    member = record(1, "http://a", b"text", "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        b"".join(next(split_members(member[:-9])))
