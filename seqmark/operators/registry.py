"""Registry of contracts already tagged into a data split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_split(split: Column) -> Column:
    """Split name trimmed of white space (any Unicode space) and lower-cased."""
    return F.lower(F.regexp_replace(split, "(?U)^\\s+|\\s+$", ""))


def merge_registry(tagged_contracts: DataFrame) -> DataFrame:
    """One current entry per contract: the latest write wins, ties to the
    smallest normalised split; ``n_entries`` counts distinct rows."""
    rows = tagged_contracts.select("contract_id", "tagged_at", "split",
                                   normalized_split(F.col("split")).alias("norm"))
    pick = F.struct((-F.unix_micros("tagged_at")).alias("neg_time"), F.col("norm"))
    out = rows.groupBy("contract_id").agg(
        F.min(pick).alias("best"),
        F.countDistinct("split", "tagged_at").alias("n_entries"),
    )
    return out.select("contract_id", F.col("best.norm").alias("split"),
                      F.timestamp_micros(-F.col("best.neg_time")).alias("tagged_at"),
                      "n_entries")


def split_summary(registry: DataFrame) -> DataFrame:
    return registry.groupBy("split").agg(F.count(F.lit(1)).alias("n_contracts"))


def split_leakage(tagged_contracts: DataFrame) -> DataFrame:
    """Contracts recorded under two or more normalised splits."""
    norm = tagged_contracts.select("contract_id", normalized_split(F.col("split")).alias("s"))
    out = norm.groupBy("contract_id").agg(F.array_sort(F.collect_set("s")).alias("splits"))
    return out.where(F.size("splits") >= 2)


def untagged_contracts(inventory: DataFrame, tagged_contracts: DataFrame) -> DataFrame:
    """Contracts with a nodes file and a main highlights file that no
    registry row names, whatever its split."""
    ready = inventory.where(F.col("has_nodes") & F.col("has_highlights")).select("contract_id")
    return ready.join(tagged_contracts.select("contract_id"), "contract_id", "left_anti")
