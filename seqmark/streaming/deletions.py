"""Deleted annotation slots, maintained from the deletion log read as a stream.

Each event names a (contract, slot) and carries a ``deletion_id``. The same
event may be delivered more than once, and events may arrive late (older
``deleted_at`` than one already seen). The state per slot is the earliest
``deleted_at`` and the number of distinct events; both are exact whatever
the arrival order:

* repeated deliveries are removed by streaming de-duplication on
  ``deletion_id`` (state: one entry per event id, spread over the shuffle
  partitions; no watermark, because late events must still count);
* the per-slot aggregate is a streaming ``groupBy`` in update mode, whose
  partial aggregation runs on the map side.

Every micro-batch's updated slots are appended as one version of a keyed
table (``seqmark.sources.versioned``); the reader keeps the newest version
per slot. Progress and state live in the query's checkpoint folder, so a
restarted query continues where it stopped: a batch that was written but
not committed is replayed into the same version folder, never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from seqmark.sources import versioned
from seqmark.sources.tables import DELETION_SCHEMA

SLOT_KEYS = ["contract_id", "slot_idx"]

SLOT_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("slot_idx", IntegerType()),
    StructField("first_deleted_at", TimestampType()),
    StructField("n_events", LongType()),
])


def deleted_slot_updates(events: DataFrame) -> DataFrame:
    """Per (contract_id, slot_idx): earliest deletion time and number of
    distinct deletion events. Works on a batch or a streaming frame."""
    unique = events.dropDuplicates(["deletion_id"])
    return unique.groupBy(*SLOT_KEYS).agg(
        F.min("deleted_at").alias("first_deleted_at"),
        F.count(F.lit(1)).alias("n_events"))


def run_deleted_slots(spark: SparkSession, source_dir: str, table_root: str,
                      checkpoint: str, files_per_batch: int = 1) -> None:
    """Process every deletion-log file now in ``source_dir`` and stop.

    Run it again (same ``checkpoint``) when more files have landed: only
    new files are read, and the state carries over.
    """
    events = (spark.readStream.schema(DELETION_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, table_root, versioned.KEYS_PART, batch_id)

    query = (deleted_slot_updates(events).writeStream.outputMode("update")
             .foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_deleted_slots(spark: SparkSession, table_root: str) -> DataFrame:
    """The current state: one row per deleted slot."""
    latest = versioned.latest_versions(
        spark, table_root, StructType(SLOT_SCHEMA.fields), SLOT_KEYS)
    return latest.select(*SLOT_SCHEMA.fieldNames())
