"""The registry of tagged contracts as a table merged by contract id.

Registry entries (contract_id, split, tagged_at) are written by every
tagging run; a contract may be listed again with another split, a badly
written one, or as an exact repeat. The registry table keeps, per
contract, every distinct entry it has seen and the resolved current row
(latest ``tagged_at`` wins; ties to the smallest normalised split). A merge
stores the new distinct entries and re-resolves only the contracts they
touch, as one version of a keyed table (``seqmark.sources.versioned``), so
merging the same entries again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from seqmark.operators.chains import materialize
from seqmark.operators.registry import merge_registry

ENTRIES_PART = "entries"
ROWS_PART = "rows"
_KEYS = ["contract_id"]

ENTRY_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("split", StringType()),
    StructField("tagged_at", TimestampType()),
])

REGISTRY_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("split", StringType()),
    StructField("tagged_at", TimestampType()),
    StructField("n_entries", LongType()),
])

TOUCHED_SCHEMA = StructType([StructField("contract_id", LongType())])
