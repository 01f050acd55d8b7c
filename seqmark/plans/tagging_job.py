"""The end-to-end tagging job: exports of untagged contracts -> tagged nodes.

For every contract that has a nodes file and a main highlights file and is
not yet in the registry of tagged contracts, the job runs the whole
pipeline (decode, filter, order, clean up, split, align, tag) and writes
three tables below its output folder:

* ``tagged``     - (contract_id, node_order, xpath, tagged_sequence) of the
  contracts that pass every run-time rule;
* ``audit``      - highlight rows removed by the title and duplicate rules;
* ``quarantine`` - (contract_id, reasons) of contracts that failed an export
  rule or a run-time rule, instead of stopping the run.

``run_tag_job_in_batches`` does the same work in batches of contracts and
records each finished batch in a ledger (one marker row per batch, written
after the batch's outputs), so a stopped run can be restarted:
finished batches are skipped, and a batch whose outputs were written but
not recorded is redone into the same folders, so no contract is written
twice. The contracts to do are staged once, partitioned by batch, so each
batch reads only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from seqmark.plans.workload import Workload
from seqmark.sources.tables import EXPORT_SCHEMA

TAGGED_SCHEMA = StructType([
    StructField("contract_id", LongType()),
    StructField("node_order", IntegerType()),
    StructField("xpath", StringType()),
    StructField("tagged_sequence", StringType()),
])


def restrict_to(node_exports: DataFrame, highlight_exports: DataFrame,
            tagged_contracts: DataFrame, todo: DataFrame) -> dict[str, DataFrame]:
    return {
        "node_exports": node_exports.join(todo, "contract_id", "left_semi"),
        "highlight_exports": highlight_exports.join(todo, "contract_id", "left_semi"),
        "tagged_contracts": tagged_contracts,
    }


def contracts_to_tag(spark: SparkSession, node_exports: DataFrame,
                     highlight_exports: DataFrame, tagged_contracts: DataFrame) -> DataFrame:
    """Contracts with both exports that no registry entry names."""
    w = Workload(spark, None, frames={"node_exports": node_exports,
                                      "highlight_exports": highlight_exports,
                                      "tagged_contracts": tagged_contracts})
    return w.untagged


def tagging_outputs(w: Workload) -> dict[str, DataFrame]:
    """(tagged, audit, quarantine) of the contracts in the workload's inputs."""
    quarantine = w.tagging_quarantine
    tagged = w.tagged.join(quarantine.select("contract_id"), "contract_id", "left_anti")
    return {"tagged": tagged, "audit": w.audit_rows, "quarantine": quarantine}


def run_tag_job(spark: SparkSession, node_exports: DataFrame, highlight_exports: DataFrame,
                tagged_contracts: DataFrame, out_root: str) -> None:
    """Tag every untagged contract in one run and write the three tables, and
    ``filter_totals``: the rows that each filter saw and dropped in this run,
    counted on the way."""
    todo = contracts_to_tag(spark, node_exports, highlight_exports, tagged_contracts)
    w = Workload(spark, None, frames=restrict_to(node_exports, highlight_exports,
                                             tagged_contracts, todo), observe=True)
    for name, df in tagging_outputs(w).items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    totals = spark.createDataFrame(w.filter_totals(), "step string, n_before long, n_dropped long")
    totals.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/filter_totals")


def read_tagged(spark: SparkSession, out_root: str) -> DataFrame:
    """Tagged rows written by either form of the job."""
    try:
        df = spark.read.schema(TAGGED_SCHEMA).parquet(f"{out_root}/tagged")
    except AnalysisException:
        return spark.createDataFrame([], TAGGED_SCHEMA)
    return df.select(*TAGGED_SCHEMA.fieldNames())


# -- restartable form -----------------------------------------------------------

def _finished_batches(spark: SparkSession, out_root: str) -> set[int]:
    try:
        done = spark.read.parquet(f"{out_root}/ledger").select("batch").distinct()
    except AnalysisException:
        return set()
    return {int(r["batch"]) for r in done.collect()}


def _stage(spark: SparkSession, node_exports: DataFrame, highlight_exports: DataFrame,
           tagged_contracts: DataFrame, out_root: str, n_batches: int) -> None:
    """Write the exports of the contracts to tag once, partitioned by batch.

    The contract set is fixed by the first run; a restart reuses it, so a
    registry that changes meanwhile does not move contracts between batches.
    """
    try:
        spark.read.parquet(f"{out_root}/staged/marker")
        return
    except AnalysisException:
        pass
    todo = contracts_to_tag(spark, node_exports, highlight_exports, tagged_contracts)
    batch = F.pmod(F.xxhash64("contract_id"), F.lit(n_batches)).cast("int").alias("batch")
    for kind, df in (("nodes", node_exports), ("highlights", highlight_exports)):
        rows = df.join(todo, "contract_id", "left_semi").select(*EXPORT_SCHEMA.fieldNames(),
                                                                 batch)
        rows.write.mode("overwrite").partitionBy("batch").parquet(f"{out_root}/staged/{kind}")
    spark.createDataFrame([(n_batches,)], "n_batches int").write.mode("overwrite").parquet(
        f"{out_root}/staged/marker")


def run_tag_job_in_batches(spark: SparkSession, node_exports: DataFrame,
                           highlight_exports: DataFrame, tagged_contracts: DataFrame,
                           out_root: str, n_batches: int = 8,
                           max_batches: int | None = None) -> int:
    """Tag untagged contracts batch by batch; returns the batches run now.

    ``max_batches`` bounds the batches of this invocation (the rest is left
    for the next one, as after a stop). Calling it again with the same
    ``out_root`` resumes.
    """
    _stage(spark, node_exports, highlight_exports, tagged_contracts, out_root, n_batches)
    n_batches = spark.read.parquet(f"{out_root}/staged/marker").first()["n_batches"]
    done = _finished_batches(spark, out_root)
    ran = 0
    for b in range(n_batches):
        if b in done:
            continue
        if max_batches is not None and ran >= max_batches:
            break
        staged = {kind: spark.read.schema(StructType(list(EXPORT_SCHEMA.fields) + [
            StructField("batch", IntegerType())])).parquet(f"{out_root}/staged/{kind}")
            .where(F.col("batch") == b).drop("batch") for kind in ("nodes", "highlights")}
        w = Workload(spark, None, frames={"node_exports": staged["nodes"],
                                          "highlight_exports": staged["highlights"],
                                          "tagged_contracts": tagged_contracts})
        outputs = tagging_outputs(w)
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_root}/{name}/batch={b}")
        marker = spark.range(1).select(F.current_timestamp().alias("finished_at"))
        marker.write.mode("overwrite").parquet(f"{out_root}/ledger/batch={b}")
        ran += 1
    return ran
