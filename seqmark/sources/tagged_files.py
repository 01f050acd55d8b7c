"""Tagged contracts as per-contract CSV files, the form the dataset builder reads.

Each tagged contract is written as CSV with a header, one row per node in
node order (``idx``, ``xpaths``, ``text``, ``tagged_sequence``), in one
folder per data split and contract:
``<root>/split=<split>/contract_id=<id>/part-*.csv``. Texts may hold
quotes, commas, line feeds and any Unicode; fields are quoted and quotes
doubled, and the reader parses multi-line records, so a write followed by
a read gives back every value exactly. CSV cannot tell an empty field
from a missing one; node texts and xpaths are never null (decoding rejects
null elements), so the reader maps an empty field back to the empty string.

A contract's rows, bounded by its export file, are brought together first, so
its folder holds one file with all its nodes in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

FILE_SCHEMA = StructType([
    StructField("idx", IntegerType()),
    StructField("xpaths", StringType()),
    StructField("text", StringType()),
    StructField("tagged_sequence", StringType()),
])

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                "emptyValue": "", "nullValue": None, "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tagged_files(tagged: DataFrame, root: str) -> None:
    """``tagged``: (split, contract_id, node_order, xpath, text, tagged_sequence)."""
    rows = tagged.select("split", "contract_id", F.col("node_order").alias("idx"),
                         F.col("xpath").alias("xpaths"), "text", "tagged_sequence")
    writer = (rows.repartition("split", "contract_id").sortWithinPartitions("split", "contract_id", "idx").write.mode("overwrite")
              .partitionBy("split", "contract_id"))
    for key, value in _CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.option("quoteAll", "true").csv(root)


def read_tagged_files(spark: SparkSession, root: str) -> DataFrame:
    """(split, contract_id, node_order, xpath, text, tagged_sequence) of every file."""
    schema = StructType(list(FILE_SCHEMA.fields) + [StructField("split", StringType()),
                                                   StructField("contract_id", LongType())])
    reader = spark.read.schema(schema)
    for key, value in _CSV_OPTIONS.items():
        if value is not None:
            reader = reader.option(key, value)
    df = reader.csv(root)
    return df.select("split", "contract_id", F.col("idx").alias("node_order"),
                     F.coalesce("xpaths", F.lit("")).alias("xpath"),
                     F.coalesce("text", F.lit("")).alias("text"), "tagged_sequence")
