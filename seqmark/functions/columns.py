"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqmark.constants import HIDDEN_XPATH_PARTS, LABEL_CODES, SPECIAL_TOKENS, TOMBSTONES


def decode_string_array(json_text: Column) -> Column:
    """JSON text of an array -> array<string>. Nested arrays and numbers come
    back as their JSON text; invalid JSON gives null."""
    return F.from_json(json_text, "array<string>")


def is_tombstone(value: Column) -> Column:
    return value.isin(*TOMBSTONES)


def is_hidden_or_blank_xpath(xpath: Column) -> Column:
    """Nodes under script/noscript elements, or with an empty xpath."""
    cond = xpath == ""
    for part in HIDDEN_XPATH_PARTS:
        cond = cond | xpath.contains(part)
    return cond


def is_valid_label(label: Column) -> Column:
    return label.isin(*LABEL_CODES)



def is_special_token(token: Column) -> Column:
    return token.isin(*SPECIAL_TOKENS)


# A stray leading period on a title: period then space, tab or no-break
# space, or the whole text is "." with at most one trailing line feed.
# (?d) makes "$" match only before a line feed, as Python's re does.
PERIOD_TITLE_PATTERN = "(?d)^(\\. |\\.\\t|\\.\\u00A0|\\.$)"


def is_period_title_text(text: Column) -> Column:
    return text.rlike(PERIOD_TITLE_PATTERN)


def newline_to_space(text: Column) -> Column:
    return F.translate(text, "\n", " ")


def corrected(row: Column, corrections: Column, place: Column) -> Column:
    """The values that the ``corrections`` map holds for ``place``, else ``row``."""
    found = F.try_element_at(corrections, place)
    return F.when(found.isNotNull(), found).otherwise(row)


def without_white_space(text: Column) -> Column:
    """The text without any Unicode white space."""
    return F.regexp_replace(text, "\\p{IsWhite_Space}+", "")


def is_inside_tag(tag: Column) -> Column:
    """Whether a BIES tag belongs to a segment."""
    return tag != "o"


def tag_code(tag: Column) -> Column:
    """The label code of a BIES tag: what follows its first underscore."""
    return F.get(F.split(tag, "_", 2), F.lit(1))


def ascii_only(text: Column) -> Column:
    return F.regexp_replace(text, "[^\\x00-\\x7F]", "")


def char_length(text: Column) -> Column:
    """Length in code points."""
    return F.length(text)



def coordinate_value(raw: Column) -> Column:
    """A coordinate given as a number or as a string with a ``px`` suffix."""
    value = F.regexp_replace(raw, "px$", "").try_cast("double")
    return F.when(~F.isnan(value), value)


def is_px_value(raw: Column) -> Column:
    return raw.endswith("px")
