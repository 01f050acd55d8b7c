"""Stages that several later stages read, kept on shared storage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from seqmark.session import checkpoint_dir, has_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Without a configured checkpoint folder (a local session) the frame is
    persisted instead; lineage is then kept, so a lost executor recomputes.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
