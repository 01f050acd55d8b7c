"""Prefix scans over long per-contract sequences without gathering a contract.

A contract's word pieces are stored by (window_idx, token_pos); one contract
may hold a large share of all pieces. Running totals over the whole
contract sequence are computed in two levels: inside each block (a window of
at most a few hundred pieces, partitioned by (contract_id, block)), and
across blocks on a per-block summary table that is hundreds of times
smaller. The block-level value is then added back by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _in_block(part: str, block: str, order: list[str]):
    return Window.partitionBy(part, block).orderBy(*order)


def running_sum(df: DataFrame, part: str, block: str, order: list[str], value: Column,
                name: str) -> DataFrame:
    """Adds ``name``: inclusive running sum of ``value`` over the sequence of
    ``part`` ordered by (block, *order)."""
    w = _in_block(part, block, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_v", value).withColumn("_in", F.sum("_v").over(w))
    totals = df.groupBy(part, block).agg(F.sum("_v").alias("_bt"))
    before = Window.partitionBy(part).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part, block, F.coalesce(F.sum("_bt").over(before), F.lit(0))
                            .alias("_off"))
    out = df.join(offsets, [part, block])
    return out.withColumn(name, F.col("_off") + F.col("_in")).drop("_v", "_in", "_off")
