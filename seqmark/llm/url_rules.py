"""Judge URLs by allow and block rules held in Bloom filter cascades.

A rule is a host with a path prefix; it fits the host, its subdomains and all
paths that start with the prefix. Every URL has a few keys (the ends of its
host joined with the starts of its path) that could be rules. A cascade tells
exactly which of them are: the first Bloom filter holds the listed keys, the
second the keys of this corpus that the first one takes for listed by mistake,
the third the listed keys that the second one mistakes, and so on until no
mistake is left. Only the filters, a few bytes per rule, travel to the tasks;
URLs are never joined with the list. All work is built-in expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.llm.text import free_name, other_columns
from seqmark.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class BloomFilter:
    """Bits as 64-bit words, tested by built-in expressions."""

    level: int
    n_bits: int
    n_hashes: int
    words: tuple[int, ...]

    def bit_numbers(self, key: Column) -> Column:
        return F.array(*[F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.n_bits))
                         for i in range(self.n_hashes)])

    def holds(self, key: Column) -> Column:
        words = F.lit(list(self.words)).cast("array<bigint>")
        return F.forall(self.bit_numbers(key), lambda b: F.getbit(
            F.element_at(words, (F.floor(b / 64) + 1).cast("int")), (b % 64).cast("int")) == 1)


def build_filter(keys: DataFrame, n_keys: int, level: int, bits_per_key: float) -> BloomFilter:
    """A filter over the column ``key``. Only its words reach the driver,
    ``bits_per_key`` bits for each key."""
    n_bits = 64 * max(1, math.ceil(n_keys * bits_per_key / 64))
    n_hashes = max(1, min(16, round(0.693 * n_bits / max(1, n_keys))))
    empty = BloomFilter(level, n_bits, n_hashes, ())
    words = dict(keys.select(F.explode(empty.bit_numbers(F.col("key"))).alias("bit"))
                 .groupBy(F.floor(F.col("bit") / 64).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).collect())
    return BloomFilter(level, n_bits, n_hashes, tuple(words.get(i, 0) for i in range(n_bits // 64)))


@dataclass(frozen=True)
class Cascade:
    """Exact membership for the keys it was built over."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.holds(key) & ~answer
        return answer


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """Tell the keys of ``listed`` from those of ``others`` (column ``key``,
    no null, no key in both).

    The first filter is sized so that about as many other keys pass as are
    listed; every further level then halves what is left or better.
    """
    inside, outside, levels = listed, others, []
    n_inside, n_outside = listed.count(), others.count()
    while n_inside:
        bits = 1.44 * max(2.0, math.log2(max(1, n_outside) / n_inside) + 1)
        levels.append(build_filter(inside, n_inside, len(levels), bits))
        mistaken = outside.filter(levels[-1].holds(F.col("key"))).checkpoint()
        inside, outside = mistaken, inside
        n_inside, n_outside = mistaken.count(), n_inside
    return Cascade(tuple(levels))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, the ``rule`` that decides and its
    ``verdict``.

    ``rules`` has the columns host, path and verdict (allow or block). Of all
    rules that fit, the longest decides; between equally long ones, that with
    the longer host. Where none fits, ``rule`` is null and the verdict is
    ``default``. A rule listed twice with different verdicts blocks. Input
    columns named like a result column are replaced.
    """
    checkpoint_dir(spark)
    listed = (rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("path_length"),
                           F.size(F.split("host", r"\.")).alias("labels"),
                           (F.col("verdict") == "block").alias("blocks")).filter(F.col("key").isNotNull())
              .groupBy("key").agg(F.max("blocks").alias("blocks"), F.max("labels").alias("labels"),
                                  F.collect_set("path_length").alias("path_lengths")))
    shape = listed.agg(F.coalesce(F.max("labels"), F.lit(0)).alias("labels"),
                       F.array_distinct(F.flatten(F.collect_set("path_lengths"))).alias("lengths")).first()
    keys = F.expr(f"""
        array_sort(flatten(transform(
            slice(array({', '.join(map(str, range(1, shape.labels + 1)))}), 1, size(split(host, '[.]'))),
            k -> transform(filter(array({', '.join(map(str, sorted(shape.lengths)))}), n -> n <= length(path)),
                           n -> struct(-length(substring_index(host, '.', -k)) - n as rank, n as path_length,
                                       concat(substring_index(host, '.', -k), substring(path, 1, n)) as key)))))
        """) if shape.labels else F.expr("array(struct(0 as rank, 0 as path_length, '' as key))")
    own = free_name(pages, "keys")
    judged = (pages.select(*other_columns(pages, "host", "path", "rule", "verdict"),
                           url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
              .withColumn(own, keys))
    corpus_keys = judged.select(F.explode(f"{own}.key").alias("key")).distinct()
    members = build_cascade(listed.select("key"),
                            corpus_keys.join(listed.select("key"), "key", "left_anti").checkpoint())
    blocked = build_cascade(listed.filter("blocks").select("key"), listed.filter("not blocks").select("key"))
    return (judged.withColumn("rule", F.get(F.filter(f"{own}.key", members.holds), F.lit(0))
                              if members.levels else F.lit(None).cast("string"))
            .withColumn("verdict", F.when(F.col("rule").isNull(), default)
                        .when(blocked.holds(F.col("rule")), "block").otherwise("allow"))
            .drop(own))
