"""Words and columns shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def other_columns(frame: DataFrame, *taken: str) -> list[Column]:
    """The frame's columns except those whose names an operator gives to its
    own results (names compare without case, as Spark resolves them)."""
    names = {name.lower() for name in taken}
    return [F.col(f"`{name}`") for name in frame.columns if name.lower() not in names]


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until the frame has no such column."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
