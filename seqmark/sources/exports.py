"""Export files: naming, kinds, and the current file per contract.

An export file is one row of ``node_exports`` or ``highlight_exports`` whose
``payload`` holds the whole JSON object. A contract may be exported several
times and a file may be loaded twice; the current file of a kind is the one
with the latest ``exported_at`` (ties: larger ``export_id``).

Picking the current file is a ``max_by`` aggregation: it combines on the map
side, so a contract with very many copies of its files never gathers them in
one task, and only one payload per contract and kind crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.constants import EDITS_DIR, KIND_EDITS, KIND_HIGHLIGHTS, KIND_NODES

NODES_FILE_RE = r"^contract_([0-9]+)_all_nodes\.json$"
HIGHLIGHTS_FILE_RE = r"^contract_([0-9]+)_highlighted\.json$"


def path_parts(path: Column) -> Column:
    return F.split(path, "/")


def file_name(path: Column) -> Column:
    """Last element of a slash-separated path."""
    return F.element_at(path_parts(path), -1)


def has_edits_dir(path: Column) -> Column:
    """True when any directory of the path is named ``edits``."""
    parts = path_parts(path)
    dirs = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.array_contains(dirs, EDITS_DIR)


def id_from_file_name(path: Column, pattern: str) -> Column:
    digits = F.regexp_extract(file_name(path), pattern, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def export_kind(path: Column, from_nodes_table: Column) -> Column:
    """``nodes`` for node exports; ``edits`` for highlight files below an
    ``edits`` directory; else ``highlights``."""
    return (F.when(from_nodes_table, F.lit(KIND_NODES))
            .when(has_edits_dir(path), F.lit(KIND_EDITS))
            .otherwise(F.lit(KIND_HIGHLIGHTS)))


def all_exports(node_exports: DataFrame, highlight_exports: DataFrame) -> DataFrame:
    """Both export tables as one frame with a ``kind`` column."""
    cols = ["export_id", "contract_id", "file_path", "payload", "exported_at"]
    nodes = node_exports.select(*cols, F.lit(True).alias("from_nodes_table"))
    highlights = highlight_exports.select(*cols, F.lit(False).alias("from_nodes_table"))
    both = nodes.unionByName(highlights)
    return both.withColumn("kind", export_kind(F.col("file_path"), F.col("from_nodes_table")))


def _recency(df_kind: Column | None = None) -> Column:
    order = F.struct(F.col("exported_at"), F.col("export_id"))
    return order if df_kind is None else F.when(df_kind, order)


def current_exports(node_exports: DataFrame, highlight_exports: DataFrame) -> DataFrame:
    """One row per (contract_id, kind): the current file and how many distinct
    files of that kind exist."""
    exports = all_exports(node_exports, highlight_exports)
    latest = F.max(_recency())
    return (exports.groupBy("contract_id", "kind")
            .agg(latest.alias("latest"), F.countDistinct("export_id").alias("n_versions"))
            .select("contract_id", "kind",
                    F.col("latest.export_id").alias("export_id"),
                    F.col("latest.exported_at").alias("exported_at"),
                    "n_versions"))


def current_files(node_exports: DataFrame, highlight_exports: DataFrame) -> DataFrame:
    """One row per contract with the current nodes, highlights and edits file.

    Columns per kind k in (nodes, hl, ed): ``k_export_id``, ``k_exported_at``
    and ``k_payload``, all null when the contract has no file of that kind.
    """
    exports = all_exports(node_exports, highlight_exports)
    aggs = []
    for prefix, kind in (("nodes", KIND_NODES), ("hl", KIND_HIGHLIGHTS), ("ed", KIND_EDITS)):
        is_kind = F.col("kind") == kind
        file_struct = F.struct(F.col("export_id"), F.col("exported_at"), F.col("payload"))
        aggs.append(F.max_by(F.when(is_kind, file_struct), _recency(is_kind)).alias(prefix))
    grouped = exports.groupBy("contract_id").agg(*aggs)
    out = [F.col("contract_id")]
    for prefix in ("nodes", "hl", "ed"):
        out += [F.col(f"{prefix}.export_id").alias(f"{prefix}_export_id"),
                F.col(f"{prefix}.exported_at").alias(f"{prefix}_exported_at"),
                F.col(f"{prefix}.payload").alias(f"{prefix}_payload")]
    return grouped.select(*out)


def contract_inventory(node_exports: DataFrame, highlight_exports: DataFrame) -> DataFrame:
    """Every contract named by an export file name, with the kinds present.

    The id comes from the file name only, so directories in the path never
    matter; file names that fit neither pattern are ignored. ``n_files``
    counts distinct files: export ids are numbered per table, so a file is
    identified by its table and its ``export_id``.
    """
    cols = ["export_id", "file_path"]
    files = (node_exports.select(*cols, F.lit("nodes").alias("source"))
             .unionByName(highlight_exports.select(*cols, F.lit("highlights").alias("source"))))
    path = F.col("file_path")
    node_id = id_from_file_name(path, NODES_FILE_RE)
    hl_id = id_from_file_name(path, HIGHLIGHTS_FILE_RE)
    is_edits = has_edits_dir(path)
    files = files.select(
        F.coalesce(node_id, hl_id).alias("contract_id"),
        node_id.isNotNull().alias("is_nodes"),
        (hl_id.isNotNull() & ~F.coalesce(is_edits, F.lit(False))).alias("is_highlights"),
        (hl_id.isNotNull() & F.coalesce(is_edits, F.lit(False))).alias("is_edits"),
        F.struct("source", "export_id").alias("file_key"),
    ).where(F.col("contract_id").isNotNull())
    return files.groupBy("contract_id").agg(
        F.bool_or("is_nodes").alias("has_nodes"),
        F.bool_or("is_highlights").alias("has_highlights"),
        F.bool_or("is_edits").alias("has_edits"),
        F.countDistinct("file_key").alias("n_files"),
    )
