"""Tagging as a stream: re-tag a contract whenever its export files change.

Node and annotation export files land in two folders and are read as one
stream. Each micro-batch stores the files that became current for their
contract and kind (``seqmark.streaming.highlights.store_newer_files``),
then re-runs the whole tagging pipeline for the touched contracts that are
not in the registry of tagged contracts, from their stored current files.
The tagged rows and quarantine reasons are written as one version of a
keyed table, so a contract's newest tagging replaces the earlier one and a
contract that now fails a rule loses its old rows. Once every file has
arrived, the table equals one run of the batch job over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from seqmark.constants import KIND_NODES
from seqmark.plans.tagging_job import TAGGED_SCHEMA, restrict_to, tagging_outputs
from seqmark.plans.workload import Workload
from seqmark.sources import exports, versioned
from seqmark.sources.tables import EXPORT_SCHEMA
from seqmark.streaming.highlights import (STORED_FILE_SCHEMA, TOUCHED_SCHEMA,
                                          store_newer_files, stored_current_files)

ROWS_PART = "tagged"
QUARANTINE_PART = "quarantine"
_KEYS = ["contract_id"]

QUARANTINE_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("reasons", ArrayType(StringType())),
])


def retag_batch(batch: DataFrame, version: int, root: str, tagged_contracts: DataFrame) -> None:
    """Fold one micro-batch of export files (with ``kind``) into the tagged table."""
    spark = batch.sparkSession
    newer = store_newer_files(spark, root, batch, version)
    touched = newer.select("contract_id").distinct()
    files = stored_current_files(spark, root, touched, version)
    cols = EXPORT_SCHEMA.fieldNames()
    node_files = files.where(F.col("kind") == KIND_NODES).select(*cols)
    hl_files = files.where(F.col("kind") != KIND_NODES).select(*cols)
    scope = Workload(spark, None, frames={"node_exports": node_files,
                                          "highlight_exports": hl_files,
                                          "tagged_contracts": tagged_contracts})
    w = Workload(spark, None, frames=restrict_to(node_files, hl_files, tagged_contracts,
                                             scope.untagged))
    out = tagging_outputs(w)
    versioned.write_version(out["tagged"], root, ROWS_PART, version)
    versioned.write_version(out["quarantine"], root, QUARANTINE_PART, version)
    versioned.write_version(touched, root, versioned.KEYS_PART, version)


def export_file_stream(spark: SparkSession, nodes_dir: str, highlights_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Both export folders as one stream of files with their ``kind``."""
    def read(folder: str, from_nodes: bool) -> DataFrame:
        src = (spark.readStream.schema(EXPORT_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
        return src.withColumn("kind", exports.export_kind(F.col("file_path"),
                                                          F.lit(from_nodes)))
    return read(nodes_dir, True).unionByName(read(highlights_dir, False))


def run_tag_stream(spark: SparkSession, nodes_dir: str, highlights_dir: str,
                   tagged_contracts: DataFrame, table_root: str, checkpoint: str,
                   files_per_batch: int = 1) -> None:
    """Tag from every export file now landed and stop; run again with the
    same ``checkpoint`` to take newly landed files."""
    stream = export_file_stream(spark, nodes_dir, highlights_dir, files_per_batch)
    query = (stream.select(*STORED_FILE_SCHEMA.fieldNames()).writeStream
             .foreachBatch(lambda batch, batch_id: retag_batch(batch, batch_id, table_root,
                                                               tagged_contracts))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_tag_stream(spark: SparkSession, table_root: str) -> DataFrame:
    """Current tagged rows of every contract the stream has seen."""
    return versioned.current_rows(spark, table_root, ROWS_PART, TAGGED_SCHEMA, TOUCHED_SCHEMA,
                                  _KEYS)


def read_tag_stream_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return versioned.current_rows(spark, table_root, QUARANTINE_PART, QUARANTINE_SCHEMA,
                                  TOUCHED_SCHEMA, _KEYS)
