"""Reports that combine several stages of the workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmark.functions.columns import is_hidden_or_blank_xpath
from seqmark.operators.nodes import decoded_arrays
from seqmark.sources.pages import resolved_xpaths


def xpath_validity(contract_pages: DataFrame, current_node_files: DataFrame) -> DataFrame:
    """One row per saved page and xpath of its contract's nodes file, before any
    filter, with its ``status``: ``resolvable`` when the xpath leads to an
    element of the page; else ``filtered`` (under script or noscript, or blank)
    or ``problem``. A file's xpaths meet their page as one array, so nothing is
    joined xpath by xpath."""
    files = decoded_arrays(current_node_files).where("decoded").select("contract_id", F.col("xs").alias("xpaths"))
    pages = contract_pages.where("html is not null").select("page_id", "contract_id", "html").join(files, "contract_id")
    checked = resolved_xpaths(pages).select(
        "page_id", "contract_id", F.posexplode(F.arrays_zip("xpaths", "found")).alias("node_idx", "x"))
    xpath = F.col("x.xpaths")
    status = (F.when(F.col("x.found"), "resolvable")
              .when(is_hidden_or_blank_xpath(xpath) | (F.trim(xpath) == ""), "filtered").otherwise("problem"))
    return checked.select("page_id", F.col("node_idx").cast("int").alias("node_idx"), "contract_id",
                          xpath.alias("xpath"), status.alias("status"))


def xpath_status_counts(xpaths: DataFrame) -> DataFrame:
    """Xpaths per contract and status."""
    return xpaths.groupBy("contract_id", "status").agg(F.count(F.lit(1)).alias("n_xpaths"))
