"""Parquet inputs of the workload, read with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# Columns of each raw input table, in the order they are read.
TABLE_COLUMNS = {
    "node_exports": ("export_id", "contract_id", "file_path", "payload", "exported_at"),
    "highlight_exports": ("export_id", "contract_id", "file_path", "payload", "exported_at"),
    "contract_pages": ("page_id", "contract_id", "url", "html"),
    "page_urls": ("url", "contract_id"),
    "tagged_contracts": ("contract_id", "split", "tagged_at"),
    "box_deletions": ("deletion_id", "contract_id", "slot_idx", "deleted_at"),
    "token_logits": ("token_row_id", "contract_id", "window_idx", "token_pos", "token",
                     "xpath", "gold_label_id", "logits"),
    "tag_labels": ("label_id", "tag", "label_code"),
    "tokenizer_settings": ("setting", "value"),
    "tagger_files": ("file_name", "content"),
    "highlight_drafts": ("draft_id", "contract_id", "slot_idx", "member_idx", "xpath", "text", "label", "saved_at"),
    "node_drafts": ("draft_id", "contract_id", "node_idx", "xpath", "text", "saved_at"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; only the declared columns are exposed, so the
    scan's read schema shrinks to what a query actually uses."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*TABLE_COLUMNS[name])


# Declared schemas of the tables that are also read as streams of arriving files.
EXPORT_SCHEMA = StructType([
    StructField("export_id", LongType()),
    StructField("contract_id", LongType()),
    StructField("file_path", StringType()),
    StructField("payload", StringType()),
    StructField("exported_at", TimestampType()),
])

DELETION_SCHEMA = StructType([
    StructField("deletion_id", LongType()),
    StructField("contract_id", LongType()),
    StructField("slot_idx", IntegerType()),
    StructField("deleted_at", TimestampType()),
])


def empty_exports(spark: SparkSession) -> DataFrame:
    """An export table with no rows, for a job given files of one kind only."""
    return spark.createDataFrame([], EXPORT_SCHEMA)
