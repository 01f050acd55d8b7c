"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a share of all words by its weight. A share stops at
``max_repeats`` times the source's own words; what is left over goes to the
other sources by weight. Within a source each document is expected to appear
``target / source words`` times. The expected copies are summed over the
documents in random order, one random offset is added, and a document is
emitted once per whole number that its stretch of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqmark.llm.text import other_columns
from seqmark.session import job_folder

OFFSETS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """One row per source: its words, and the words the mix should take.

    Sources are ordered by code point, null last, and weigh as ``weights``,
    repeated as often as needed. A source is cut at its limit when the common
    level (words per unit of weight) reaches ``limit / weight``; sorting by
    that ratio finds the level in one pass over the sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(max_repeats)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, everywhere = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = (F.sum("weight").over(everywhere)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = F.when(left / open_weight <= F.col("limit") / F.col("weight"), left / open_weight)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(),
                                                          F.col("limit") / F.col("weight")))
                        .over(everywhere))
            .select("source", "source_no", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _crossings(rank: Column, rate: Column, offset: Column, most: int) -> Column:
    """Whole numbers in (rank * rate + offset, (rank + 1) * rate + offset]."""
    crossed = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    return F.least(crossed, F.lit(most)).cast("long")


def mix_sources(spark: SparkSession, docs: DataFrame, size: Column, source: str = "source",
                doc_id: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1),
                max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``,
    how often the mix takes each of them (0 for documents left out).

    The order within a source is by a hash of the id, the same in every run;
    rows with equal ids and sizes are interchangeable. Ranks need no task that
    sees a whole source: rows are range-partitioned, numbered
    within their partition, and shifted by the rows of earlier partitions. Of
    64 evenly spaced shifts of the random offset, each source uses the one
    whose words come closest to the target, which matters for small sources.

    A null source is a source of its own. Documents without words have size 0
    and no influence on the targets. Input columns named like a result column
    are replaced. An empty table gives an empty result.
    """
    own = ("size", "source_size", "target", "copies")
    rows = docs.select(F.struct(*other_columns(docs, *own)).alias("row"),
                       F.col(f"`{source}`").alias("source"), F.col(f"`{doc_id}`").alias("id"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    order = ("source", F.xxhash64("id", F.lit(seed)), "id", "size")
    folder = job_folder(spark, "mixing")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id())
     .withColumn("part", F.shiftright("place", 33)).write.parquet(folder))
    placed = spark.read.parquet(folder)

    targets = source_targets(placed, weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .withColumn("ahead", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")))
    random = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    plan = (runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select("t.*", "part", "ahead", random.alias("random"),
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))
    ranked = (placed.alias("p")
              .join(plan.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))
                    & (F.col("p.part") == F.col("t.part")))
              .select("row", "size", "source_no", "source_size", "target", "rate", "random",
                      (F.col("place") + F.col("ahead")).alias("rank")))

    def copies(shift: int) -> Column:
        offset = (F.col("random") + shift / OFFSETS) % 1.0
        return _crossings(F.col("rank"), F.col("rate"), offset, max_repeats)

    sums = ranked.groupBy("source_no").agg(
        F.first("target").alias("aim"),
        *[F.sum(F.col("size") * copies(i)).alias(f"sum_{i}") for i in range(OFFSETS)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"sum_{i}") - F.col("aim")).alias("miss"), F.lit(i).alias("shift"))
        for i in range(OFFSETS)]))
    shifts = sums.select("source_no", nearest["shift"].alias("shift"))
    offset = (F.col("random") + F.col("shift") / OFFSETS) % 1.0
    return (ranked.join(shifts, "source_no")
            .select("row.*", "size", "source_size", "target",
                    _crossings(F.col("rank"), F.col("rate"), offset, max_repeats).alias("copies")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it, without the plan's columns."""
    kept = other_columns(mixed, "size", "source_size", "target", "copies")
    return (mixed.filter(F.col("copies") > 0)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*kept))
