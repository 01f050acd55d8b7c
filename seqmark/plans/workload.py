"""The tagging workload over one folder of input tables.

``Workload`` reads the raw tables of a folder and builds every derived
table of the pipeline on demand, each once per instance, so queries share
their upstream plans:

    exports -> current files -> nodes / annotation slots -> highlight rows
    -> line grouping -> reading order -> title and duplicate rules
    -> node split -> greedy alignment -> BIES tags -> checks and reports

and, on the model side, token_logits -> prediction records -> windows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqmark.functions.columns import newline_to_space
from seqmark.operators import (alignment, highlights, matching, nodes, ordering, registry,
                               tagging, tokens)
from seqmark.operators.chains import materialize
from seqmark.session import ship_package
from seqmark.sources import exports, pages, tables


def _without_payload(table: DataFrame) -> DataFrame:
    return table.withColumn("payload", F.lit(None).cast("string"))


class Workload:
    """Derived tables of one input folder.

    Tables that several later stages read (decoded files, line groups, kept
    highlights, split nodes, the alignment) are checkpointed to the
    session's checkpoint folder when first built: later stages then read
    them instead of re-running the upstream plan, and the lineage stays
    short, so a lost executor only recomputes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, checkpoint: bool = True,
                 frames: dict[str, DataFrame] | None = None, observe: bool = False):
        """``observe`` counts what the filters drop while their stages are
        computed; see ``filter_totals``. ``frames`` replaces input tables (by name) with given DataFrames,
        for jobs that run the pipeline on part of the contracts or on rows
        that arrived in a stream; ``data_dir`` may then be None."""
        self.spark = spark
        self.data_dir = data_dir
        self.checkpoint = checkpoint
        self.observed: dict[str, Observation] | None = {} if observe else None
        for name, df in (frames or {}).items():
            self.__dict__[name] = df
        ship_package(spark)

    def _stage(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.checkpoint else df

    def _observe(self, name: str, df: DataFrame, **totals: Column) -> DataFrame:
        if self.observed is None:
            return df
        self.observed[name] = Observation(name)
        return df.observe(self.observed[name], *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in totals.items()))

    def filter_totals(self) -> list[tuple[str, int, int]]:
        """(step, rows before, rows dropped) of every filter, over all contracts,
        as counted while the tags and the audit were computed."""
        seen = {name: found.get for name, found in self.observed.items()}
        nodes_step, rows_step = seen["node_files"], seen["highlight_files"]
        rows = rows_step["before"] - rows_step["dropped"]
        titles = seen["audit_rows"]["titles"]
        return [("node_filter", nodes_step["before"], nodes_step["dropped"]),
                ("highlight_filter", rows_step["before"], rows_step["dropped"]),
                ("period_title", rows, titles),
                ("duplicate", rows - titles, rows - titles - seen["kept_highlights"]["rows"])]

    def table(self, name: str) -> DataFrame:
        if self.data_dir is None:
            raise ValueError(f"no folder given and no frame for table {name}")
        return tables.read_table(self.spark, self.data_dir, name)

    # -- raw inputs -------------------------------------------------------
    @cached_property
    def node_exports(self) -> DataFrame:
        return self.table("node_exports")

    @cached_property
    def highlight_exports(self) -> DataFrame:
        return self.table("highlight_exports")

    @cached_property
    def token_logits(self) -> DataFrame:
        return self.table("token_logits")

    @cached_property
    def tag_labels(self) -> DataFrame:
        return self.table("tag_labels")

    @cached_property
    def tagged_contracts(self) -> DataFrame:
        return self.table("tagged_contracts")

    @cached_property
    def box_deletions(self) -> DataFrame:
        return self.table("box_deletions")

    @cached_property
    def contract_pages(self) -> DataFrame:
        return self.table("contract_pages")

    @cached_property
    def page_urls(self) -> DataFrame:
        return self.table("page_urls")

    # -- export files -----------------------------------------------------
    @cached_property
    def inventory(self) -> DataFrame:
        return exports.contract_inventory(self.node_exports, self.highlight_exports)

    @cached_property
    def current_exports(self) -> DataFrame:
        return exports.current_exports(self.node_exports, self.highlight_exports)

    # Payloads are by far the largest column, so each of these reads only those it returns.
    @cached_property
    def current_node_files(self) -> DataFrame:
        return exports.current_files(self.node_exports, self.highlight_exports.where(F.lit(False)))

    @cached_property
    def current_highlight_files(self) -> DataFrame:
        return exports.current_files(_without_payload(self.node_exports), self.highlight_exports)

    @cached_property
    def current_times(self) -> DataFrame:
        """Ids and export times of the current files, without payloads."""
        return exports.current_files(_without_payload(self.node_exports),
                                     _without_payload(self.highlight_exports))

    # -- nodes --------------------------------------------------------------
    @cached_property
    def node_files(self) -> DataFrame:
        files = nodes.decode_node_files(self.current_node_files)
        return self._stage(self._observe("node_files", files, before=F.col("n_pairs"),
                                         dropped=F.col("n_pairs") - F.size("kept")))

    @cached_property
    def contract_nodes(self) -> DataFrame:
        return nodes.contract_nodes(self.node_files)

    @cached_property
    def normalized_nodes(self) -> DataFrame:
        return nodes.normalize_newlines(self.contract_nodes)

    # -- annotation slots and rows -----------------------------------------
    @cached_property
    def highlight_files(self) -> DataFrame:
        files = highlights.decode_highlight_files(self.current_highlight_files)
        before, dropped = highlights.filtered_members(files)
        return self._stage(self._observe("highlight_files", files, before=F.when(F.col("rows_ok"), before),
                                         dropped=F.when(F.col("rows_ok"), dropped)))

    @cached_property
    def segments(self) -> DataFrame:
        return highlights.highlight_segments(self.highlight_files)

    @cached_property
    def slot_details(self) -> DataFrame:
        return highlights.slot_details(self.highlight_files)

    @cached_property
    def highlight_rows_indexed(self) -> DataFrame:
        return highlights.highlight_rows(self.highlight_files, with_ordinal=True)

    @cached_property
    def highlight_rows(self) -> DataFrame:
        return highlights.highlight_rows(self.highlight_files)

    @cached_property
    def quarantine(self) -> DataFrame:
        """(contract_id, reasons) for every contract failing an export rule."""
        seen = (self.node_exports.select("contract_id")
                .unionByName(self.highlight_exports.select("contract_id")).distinct())
        has_nodes = self.current_times.select(
            "contract_id", F.col("nodes_export_id").isNotNull().alias("has_nodes"))
        missing = (seen.join(has_nodes, "contract_id", "left")
                   .where(~F.coalesce(F.col("has_nodes"), F.lit(False)))
                   .select("contract_id", F.lit("nodes_missing").alias("reason")))
        bad_nodes = nodes.node_quarantine(self.node_files).select("contract_id", "reason")
        hl = highlights.highlight_quarantine(self.highlight_files)
        all_reasons = missing.unionByName(bad_nodes).unionByName(hl)
        return all_reasons.groupBy("contract_id").agg(
            F.array_sort(F.collect_set("reason")).alias("reasons"))

    # -- reading order and clean-up rules -----------------------------------
    @cached_property
    def lined_rows(self) -> DataFrame:
        return self._stage(ordering.line_tops(self.highlight_rows_indexed))

    @cached_property
    def ordered_highlights(self) -> DataFrame:
        return ordering.reading_order(self.lined_rows)

    @cached_property
    def period_flagged(self) -> DataFrame:
        return ordering.flag_period_titles(self.ordered_highlights)

    @cached_property
    def duplicate_marked(self) -> DataFrame:
        return ordering.drop_adjacent_duplicates(self.period_flagged)

    @cached_property
    def kept_highlights(self) -> DataFrame:
        return self._stage(self._observe("kept_highlights", ordering.renumber_kept(self.duplicate_marked), rows=F.lit(1)))

    @cached_property
    def audit_rows(self) -> DataFrame:
        removed = ordering.removed_rows(self.period_flagged, self.duplicate_marked)
        return self._observe("audit_rows", removed, titles=(F.col("rule") == "period_title").cast("int"))

    # -- split, alignment, tags ----------------------------------------------
    @cached_property
    def split_nodes(self) -> DataFrame:
        hl = self.kept_highlights.where(
            F.col("label").contains("sn") | F.col("label").contains("st")).select(
            "contract_id", "xpath", newline_to_space(F.col("text")).alias("text"), "label")
        return self._stage(nodes.split_title_nodes(self.normalized_nodes, hl))

    @cached_property
    def aligned(self) -> DataFrame:
        return self._stage(alignment.align_and_tag(self.split_nodes, self.kept_highlights))

    @cached_property
    def alignment(self) -> DataFrame:
        return self._stage(alignment.greedy_alignment(self.split_nodes, self.kept_highlights,
                                                          self.aligned))

    @cached_property
    def without_highlights(self) -> DataFrame:
        """(contract_id, reason) of contracts with nodes to which the filters and
        the title and duplicate rules leave no highlight row."""
        return (self.contract_nodes.select("contract_id").distinct()
                .join(self.kept_highlights.select("contract_id"), "contract_id", "left_anti")
                .withColumn("reason", F.lit("no_highlight_rows")))

    @cached_property
    def tagged(self) -> DataFrame:
        return alignment.bies_tags(self.alignment, self.aligned)

    @cached_property
    def tag_failures(self) -> DataFrame:
        """(contract_id, reason) of contracts with nodes but without tags."""
        return alignment.failed_tagging(self.aligned).unionByName(self.without_highlights)

    @cached_property
    def violations(self) -> DataFrame:
        return tagging.sequence_violations(self.tagged)

    @cached_property
    def labelled_tags(self) -> tuple[DataFrame, DataFrame]:
        return tagging.map_label_ids(self.tagged, self.tag_labels)

    @cached_property
    def quality_report(self) -> DataFrame:
        return self._stage(tagging.quality_report(self.contract_nodes, self.highlight_rows, self.alignment,
                                                  self.kept_highlights, self.tagged, self.violations))

    @cached_property
    def tagging_quarantine(self) -> DataFrame:
        """(contract_id, reasons) of every contract that the tagging job leaves out."""
        return self._stage(tagging.tagging_quarantine(
            self.quality_report, self.quarantine, self.without_highlights, self.contract_nodes,
            self.node_exports.select("contract_id").unionByName(self.highlight_exports.select("contract_id"))))

    # -- older joins -----------------------------------------------------------
    @cached_property
    def ordered_rows(self) -> DataFrame:
        """highlight_rows with their hl_order from the reading order."""
        return self.ordered_highlights.select(
            "contract_id", "slot_idx", "member_idx", "hl_order", "xpath", "text", "label")

    @cached_property
    def first_match(self) -> DataFrame:
        return matching.first_match_join(self.contract_nodes, self.ordered_rows)

    # -- registry -----------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return registry.merge_registry(self.tagged_contracts)

    @cached_property
    def untagged(self) -> DataFrame:
        return registry.untagged_contracts(self.inventory, self.tagged_contracts)

    # -- model output -------------------------------------------------------------
    @cached_property
    def prediction_records(self) -> DataFrame:
        return tokens.prediction_records(self.token_logits, self.tag_labels)

    @cached_property
    def sequence_pieces(self) -> DataFrame:
        return tokens.sequence_pieces(self.token_logits)

    # -- pages --------------------------------------------------------------------
    @cached_property
    def page_nodes(self) -> DataFrame:
        return pages.page_nodes(self.contract_pages)
