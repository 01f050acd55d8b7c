"""Find and redact e-mail addresses, IP addresses, card and phone numbers.

Strict patterns give the base spans, which are always taken. Wider generators
propose further spans (numbers grouped in other ways, spelled-out addresses);
they may overlap each other. Boosted trees score the proposals by their format
and by the words before them; those above a calibrated threshold are taken as
well. The trees learn from base spans, rewritten into the wider formats where
they stand, and from look-alikes: spans that fail the check of their kind, dates,
and equal numbers that the text calls a version or an order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.llm.boosting import BoostedTrees, fit_trees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind as a place in KINDS, end

# An address is found from its "@": no character before it can hold another one.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")

SPELLED_DOT = r" ?(?:\(dot\)|\[dot\]) ?"
WIDE = (
    re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{SPELLED_DOT}[\w.+-]{{1,64}}+){{0,4}}(?:@| @ | ?(?:\(at\)|\[at\]) ?)"
               rf"[\w-]{{1,63}}+(?:(?:\.| \. |{SPELLED_DOT})[\w-]{{1,63}}+){{1,8}}"),
    re.compile(r"(?<![\d.])\d{1,3}+(?: ?\. ?\d{1,3}+){3}(?!\.?\d)"),
    re.compile(r"(?<!\d)\d(?:[ ./_-]{0,2}\d){12,18}+(?!\d)"),
    re.compile(r"(?<![\w+(])(?:(?:\+|00)?\(?\d{1,4}+\)?(?:[ ()./-]{1,2}\d{2,8}+){1,5}|\d{10,15}+)(?!\w)"),
)
DATE = re.compile(r"(?<!\d)(?:(?:19|20)\d\d([ ./-])[01]?\d\1[0-3]?\d|[0-3]?\d([ ./-])[0-3]?\d\2(?:19|20)\d\d)(?!\d)")
CONTEXT = (("mail", "contact", "write"), ("ip", "host", "server"), ("card", "visa", "pay", "account"),
           ("phone", "tel", "call", "fax", "mobile"))
# Words before numbers that are no personal data, whatever their format.
OTHER_NUMBERS = ("version", "release", "order", "invoice", "serial", "token")
DATES = ("2024-01-15 10:30", "15.01.2024 10.30", "1 000 000 000", "2023/11/05 2024")
# Made-up values of every kind, so that kinds without a base span in the corpus are learned too.
KNOWN = ("Write to anna.berg@mail.example.org or to jo@example.com now.", "It runs on 192.0.2.17 and on 10.20.0.3 here.",
         "Paid with 4111111111111111 and 5500005555555559 then.", "Ring +1 (212) 555-0143 or +44 20 7946 0958 today.",
         "So x_1@a-b.example.net it is, then support@example.edu.", "From 198.51.100.200, then 172.16.31.1 and 192.168.100.1 again.",
         "One is 4012888888881881, the other 6011111111111117.", "At +1 (617) 555-0188, later +1 (303) 555-0121, it was.",
         "Both +49 30 5550 1234 and +33 1 5550 0199 are it.")


def luhn(digits: str) -> bool:
    """Check sum of card numbers: every second digit from the right doubled."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the strict patterns per kind, from left to right without
    overlap, by start and kind. A match that fails its check is dropped and the
    search goes on behind it."""
    if not HINT.search(text):
        return []
    found: list[Span] = []
    end = 0
    for m in HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in NAME:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            end = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Spans of the wide patterns; those of different kinds may overlap."""
    if not (HINT.search(text) or "(at)" in text or "[at]" in text):
        return []
    return sorted((m.start(), kind, m.end()) for kind, wide in enumerate(WIDE) for m in wide.finditer(text))


def uncovered(text: str, spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that share no character with any of those taken."""
    if not taken:
        return spans
    covered = bytearray(len(text))
    for start, _, end in taken:
        covered[start:end] = b"\x01" * (end - start)
    return [s for s in spans if not any(covered[s[0]:s[2]])]


def well_formed(kind: int, value: str, named: bool) -> bool:
    """Whether an example passes the check of its kind. ``named`` tells that a
    word for the kind stands before it. Numbers in a row, decimals and dates are
    no phone numbers. This labels examples; what is taken, the trees decide."""
    groups, gaps = re.findall(r"\d+", value), set(re.findall(r"\D+", value))
    digits = "".join(groups)
    if kind == 0:
        return re.search(r"(?<![^\W_])[^\W\d_]{2,24}$", value) is not None
    if kind == 1:
        return (all(int(g) < 256 for g in groups) and len(gaps) == 1
                and (named or gaps != {". "} or max(map(len, groups)) == 3))
    if kind == 2:
        return 14 <= len(digits) <= 19 and len(gaps) <= 1 and luhn(digits)
    if not 10 <= len(digits) <= 15 or DATE.search(value):
        return False
    if value[0] == "+" or "(" in value:
        return True
    if "." in value and len(gaps) > 1:
        return False
    return named or len(groups) > 1 and (value[0] == "0" or len(set(map(len, groups[1:]))) > 1)


def rewritten(kind: int, value: str) -> list[str]:
    """A base span's value in formats that only the wide patterns take."""
    if kind == 0:
        name, host = value.rsplit("@", 1)
        return [name + at + host.replace(".", dot) for at, dot in (
            (" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), (" (at) ", "."), (" @ ", " . "))]
    if kind == 1:
        return [value.replace(".", dot) for dot in (" . ", " .", ". ")]
    groups = re.findall(r"\d+", value)
    if kind == 2:
        digits = "".join(groups)
        return [gap.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for gap in (".", "/", "_", ". ")]
    area = value.find("(")
    return [value[1:], "00" + value[1:], *([value[area:]] if area > 0 else []), *(gap.join(groups) for gap in " .-/"), *(gap.join(groups[1:]) for gap in " .-/")]


def spoilt(kind: int, value: str) -> str:
    """A base span's value, changed so that it fails the check of its kind."""
    if kind == 0:
        return value.rsplit(".", 1)[0] + ".7"
    if kind == 1:
        return "999" + value[value.index("."):]
    if kind == 2:
        return value[:-1] + str((int(value[-1]) + 1) % 10)
    return value[:[m.end() for m in re.finditer(r"\d", value)][7]]


def span_examples(text: str) -> list[tuple[bool, list[float]]]:
    """Features of spans that are right or wrong for sure. Right: base spans, as
    they stand and rewritten, also behind a word for their kind. Wrong: proposals
    outside base spans that fail their check, and in the places of base spans
    spoilt ones, other kinds, dates, and the same values behind a word for other
    numbers."""
    base, offered = base_spans(text), proposals(text)
    found = [(True, span_features(text, s)) for s in set(base).intersection(offered)]
    found += [(False, span_features(text, s)) for s in uncovered(text, offered, base)
              if not well_formed(s[1], text[s[0]:s[2]], _named(text, s))]
    for nth, (start, kind, end) in enumerate(base):
        before, value, after = text[max(0, start - 40):start], text[start:end], text[end:end + 40]
        called = CONTEXT[kind][(start + nth) % len(CONTEXT[kind])] + " "
        other = OTHER_NUMBERS[(start + nth) % len(OTHER_NUMBERS)] + " "
        tried = [(True, before + lead, v) for v in rewritten(kind, value) for lead in ("", called)]
        tried += [(False, before + lead, v) for v in rewritten(kind, spoilt(kind, value)) for lead in ("", called)]
        if kind in (1, 3):
            tried += [(False, before + other, v) for v in rewritten(kind, value)]
        if kind == 3:
            tried += [(False, before + lead, v) for v in DATES for lead in ("", called)]
        for right, lead, v in tried:
            changed, span = lead + v + after, (len(lead), kind, len(lead) + len(v))
            proposed = proposals(changed)
            if span in proposed and (not right or well_formed(kind, v, _named(changed, span))):
                found.append((right, span_features(changed, span)))
                found += [(False, span_features(changed, s)) for s in proposed
                          if s[1] != kind and s[0] < span[2] and s[2] > span[0]
                          and not well_formed(s[1], changed[s[0]:s[2]], _named(changed, s))]
    return found


def _named(text: str, span: Span) -> bool:
    """Whether a word for the span's kind stands before it."""
    around = text[max(0, span[0] - 32):span[0]].lower()
    return any(w in around for w in CONTEXT[span[1]])


def span_features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - 16):start].lower()
    groups, gaps = re.findall(r"\d+", value), set(re.findall(r"\D+", value))
    digits, sizes = "".join(groups), [len(g) for g in groups]
    return [kind == 0, kind == 1, kind == 2, kind == 3, len(value), len(digits), len(groups),
            max(sizes, default=0), min(sizes, default=0), len(set(sizes[1:])), len(gaps),
            luhn(digits), max((int(g) for g in groups), default=0) < 256, DATE.search(value) is not None,
            re.search(r"(?<![^\W_])[^\W\d_]{2,24}$", value) is not None,
            value[0] == "+", value[0] == "0", "(" in value, "@" in value,
            value.count(" "), value.count("."), value.count("-"), value.count("/"),
            _named(text, span), any(w in before for w in OTHER_NUMBERS),
            text[start - 1:start].isalnum(), text[end:end + 1].isalnum()]


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    least: float


def fit_spans(docs: DataFrame, sample_rows: int = 20_000, text_examples: int = 100, wrong: float = 0.001) -> SpanModel:
    """Learn which proposals look like checked spans.

    Examples come from about ``sample_rows`` documents, chosen by a hash of the
    id, up to twice ``text_examples`` from each, spread over its text, and from a
    few known values. A third is held back; the threshold lets
    through at most ``wrong`` of its wrong examples and is never below 0.9.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    rows = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text").filter(
        F.col("text").rlike(r"[0-9@]|\(at\)|\[at\]"))

    def examples(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for text in part["text"]:
                examples_here = span_examples(text)
                found += examples_here[::max(1, len(examples_here) // text_examples)]
            yield pd.DataFrame({"right": np.array([r for r, _ in found], bool),
                                "features": pd.Series([np.array(f, float) for _, f in found], dtype=object)})

    sample = pd.concat([rows.mapInPandas(examples, "right boolean, features array<double>").toPandas(),
                        *examples(iter([pd.DataFrame({"text": KNOWN * 5})]))])
    right = sample["right"].to_numpy(bool)
    features = np.stack(sample["features"].to_list())
    order = np.lexsort((right, *features.T))  # the same model however the rows arrive
    features, right = features[order], right[order]
    held = np.arange(len(right)) % 3 == 2
    trees = fit_trees(features[~held], right[~held].astype(float), trees=80, depth=4)
    scores = trees.score(features[held & ~right])
    return SpanModel(trees, max(0.9, float(np.quantile(scores, 1 - wrong)) + 1e-9 if len(scores) else 0.9))


def all_spans(texts: list[str], model: SpanModel | None) -> list[tuple[list[Span], list[Span]]]:
    """Base spans, and base with added spans, of every text."""
    base = [base_spans(t) for t in texts]
    if model is None:
        return [(b, b) for b in base]
    added: list[list[Span]] = [[] for _ in texts]
    offered = [(i, s) for i, t in enumerate(texts) for s in uncovered(t, proposals(t), base[i])]
    if offered:
        scores = model.trees.score(np.array([span_features(texts[i], s) for i, s in offered], float))
        covered = {i: bytearray(len(texts[i])) for i, _ in offered}
        for (i, (start, kind, end)), score in sorted(zip(offered, scores), key=lambda x: -x[1]):
            if score >= model.least and not any(covered[i][start:end]):
                covered[i][start:end] = b"\x01" * (end - start)
                added[i].append((start, kind, end))
    return [(b, sorted(b + more)) for b, more in zip(base, added)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Per document its ``doc_id``, the number of base spans of each kind, a
    digest of the base spans, and all spans as ``kind:start:end`` in code
    points, end exclusive. A null text has none."""

    columns = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in columns) + ", base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = all_spans([t or "" for t in texts], model)
        out = pd.DataFrame({c: np.array([sum(k == kind for _, k, _ in b) for b, _ in found], np.int64)
                            for kind, c in enumerate(columns)})
        out["base_sha256"] = [hashlib.sha256(written(b).encode()).hexdigest() for b, _ in found]
        out["spans"] = [written(s) for _, s in found]
        return out

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind, as in ``<EMAIL>``.
    Overlapping spans become one, named after the first. Other columns stay;
    a null text stays null."""

    def clean(t: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for start, kind, end in spans:
            if start >= at:
                parts += [t[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return "".join([*parts, t[at:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        found = all_spans([t or "" for t in texts], model)
        return pd.Series([t if t is None else clean(t, s) for t, (_, s) in zip(texts, found)], dtype=object)

    return docs.select(*[redacted(c).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns])
