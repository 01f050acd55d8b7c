"""Highlight rows maintained from annotation export files read as a stream.

Files arrive in any order and may be delivered again. Each micro-batch:

1. keeps, per (contract, kind), the latest file of the batch, and stores it
   only when it is newer than the stored current file of that contract and
   kind (``exported_at``, ties to the larger ``export_id``) - so a
   re-delivered or superseded file changes nothing;
2. rebuilds the highlight rows of the contracts whose current main or
   edits file changed, from their stored current files, with the same
   operators as the batch job (``seqmark.operators.highlights``);
3. writes those rows, the contracts' quarantine reasons (undecodable files,
   uneven arrays, bad labels) and the touched contracts as one version of a
   keyed table; a contract's newest version replaces its earlier rows.

Only current files are stored, one per contract and kind at most per
batch, and a batch reads the stored files of the touched contracts only.
Batch numbers are the stream's own, so a replayed batch overwrites its own
version and the result stays exact after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from seqmark.operators import highlights
from seqmark.operators.chains import materialize
from seqmark.sources import exports, versioned
from seqmark.sources.tables import EXPORT_SCHEMA, empty_exports

FILES_PART = "files"
ROWS_PART = "rows"
QUARANTINE_PART = "quarantine"
_KEYS = ["contract_id"]

STORED_FILE_SCHEMA = StructType(list(EXPORT_SCHEMA.fields) + [StructField("kind", StringType())])

# Stored files are partitioned by a bucket of their contract id, so a batch
# reads the payloads of the buckets its touched contracts fall in, not all.
FILE_BUCKETS = 64
BUCKET_COL = "bucket"
_BUCKETED_FILE_SCHEMA = StructType(list(STORED_FILE_SCHEMA.fields)
                                   + [StructField(BUCKET_COL, IntegerType())])
TOUCHED_SCHEMA = StructType([StructField("contract_id", LongType())])

ROW_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("slot_idx", IntegerType()),
    StructField("member_idx", IntegerType()),
    StructField("xpath", StringType()),
    StructField("text", StringType()),
    StructField("label", StringType()),
    StructField("top", DoubleType()),
    StructField("left", DoubleType()),
    StructField("width", DoubleType()),
    StructField("height", DoubleType()),
    StructField("num_entries", IntegerType()),
])

QUARANTINE_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("reason", StringType()),
])


def store_newer_files(spark: SparkSession, root: str, batch: DataFrame, version: int,
                      from_nodes_table: bool = False) -> DataFrame:
    """Store the batch's files that become current; returns them (checkpointed).

    The batch may carry its own ``kind`` column (files of both export tables);
    otherwise all its files come from one table, named by ``from_nodes_table``.
    """
    if "kind" in batch.columns:
        files = batch.select(*STORED_FILE_SCHEMA.fieldNames())
    else:
        files = batch.select(*EXPORT_SCHEMA.fieldNames()).withColumn(
            "kind", exports.export_kind(F.col("file_path"), F.lit(from_nodes_table)))
    rank = F.struct("exported_at", "export_id")
    best = files.groupBy("contract_id", "kind").agg(
        F.max_by(F.struct(*[c for c in files.columns if c not in ("contract_id", "kind")]),
                 rank).alias("f"))
    best = best.select("contract_id", "kind", "f.*")
    stored = versioned.read_versions(spark, root, FILES_PART, _BUCKETED_FILE_SCHEMA).where(
        F.col(versioned.VERSION_COL) < version)
    held = stored.groupBy("contract_id", "kind").agg(F.max(rank).alias("held"))
    joined = best.join(held, ["contract_id", "kind"], "left")
    newer = joined.where(F.col("held").isNull() | (rank > F.col("held"))).select(
        *STORED_FILE_SCHEMA.fieldNames())
    newer = materialize(newer)
    versioned.write_version(
        newer.withColumn(BUCKET_COL, versioned.key_bucket("contract_id", FILE_BUCKETS)),
        root, FILES_PART, version, partition_by=BUCKET_COL)
    return newer


def stored_current_files(spark: SparkSession, root: str, touched: DataFrame,
                         version: int) -> DataFrame:
    """Stored files (up to ``version``) of the touched contracts.

    The touched buckets (at most ``FILE_BUCKETS`` numbers) become a partition
    filter, so only those buckets' files are listed and read.
    """
    keys = touched.select("contract_id", versioned.key_bucket("contract_id", FILE_BUCKETS)
                          .alias(BUCKET_COL))
    buckets = [r[BUCKET_COL] for r in keys.select(BUCKET_COL).distinct().collect()]
    stored = versioned.read_versions(spark, root, FILES_PART, _BUCKETED_FILE_SCHEMA).where(
        (F.col(versioned.VERSION_COL) <= version) & F.col(BUCKET_COL).isin(buckets))
    return stored.join(keys, ["contract_id", BUCKET_COL], "left_semi").drop(BUCKET_COL)


def ingest_highlight_batch(batch: DataFrame, version: int, root: str) -> None:
    """Fold one micro-batch of highlight export rows into the table at ``root``."""
    spark = batch.sparkSession
    newer = store_newer_files(spark, root, batch, version)
    touched = newer.select("contract_id").distinct()
    files = stored_current_files(spark, root, touched, version)
    current = exports.current_files(empty_exports(spark),
                                    files.select(*EXPORT_SCHEMA.fieldNames()))
    decoded = materialize(highlights.decode_highlight_files(current))
    versioned.write_version(highlights.highlight_rows(decoded), root, ROWS_PART, version)
    versioned.write_version(highlights.highlight_quarantine(decoded), root, QUARANTINE_PART,
                            version)
    versioned.write_version(touched, root, versioned.KEYS_PART, version)


def run_highlight_stream(spark: SparkSession, source_dir: str, table_root: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Ingest every annotation export file now in ``source_dir`` and stop;
    run again with the same ``checkpoint`` to take newly landed files."""
    source = (spark.readStream.schema(EXPORT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (source.writeStream
             .foreachBatch(lambda batch, batch_id: ingest_highlight_batch(batch, batch_id,
                                                                          table_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_highlight_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Current highlight rows of every ingested contract."""
    return versioned.current_rows(spark, table_root, ROWS_PART, ROW_SCHEMA, TOUCHED_SCHEMA,
                                  _KEYS)


def read_highlight_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """Current quarantine reasons of every ingested contract."""
    return versioned.current_rows(spark, table_root, QUARANTINE_PART, QUARANTINE_SCHEMA,
                                  TOUCHED_SCHEMA, _KEYS)
