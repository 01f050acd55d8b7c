"""Runnable jobs: each takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.

The folder must hold the parquet tables named in ``seqmark.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmark.constants import BOX_OVERLAP_THRESHOLD
from seqmark.functions.columns import newline_to_space
from seqmark.operators import (alignment, highlights, inference, matching, nodes, registry, sections, segments,
                               selections, stage_rules, tagger, tokens)
from seqmark.operators.token_zip import piece_rules
from seqmark.plans import annotation_files, reports
from seqmark.plans import predicted_sections as sections_by_tagger
from seqmark.plans.workload import Workload
from seqmark.session import checkpoint_dir, job_folder

DEFAULT_SEARCH_LITERAL = "agreement"


def _w(spark: SparkSession, data_dir: str) -> Workload:
    return Workload(spark, data_dir)


def _out(spark: SparkSession, out_root: str | None, name: str) -> str:
    """Output folder of a job: the one given, or a new one below the
    session's checkpoint folder."""
    return out_root or job_folder(spark, name)


def _audit(spark: SparkSession, audit_root: str | None) -> str:
    """The audit table: the one given, or the session's lasting one."""
    return audit_root or f"{checkpoint_dir(spark).rstrip('/')}/audit"


def _run_id(run_id: str | None) -> str:
    import uuid

    return run_id or uuid.uuid4().hex


# -- export files ------------------------------------------------------------

def contract_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract named by an export file, with the kinds of files it has."""
    return _w(spark, data_dir).inventory


def current_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current file per contract and kind, with the number of versions."""
    return _w(spark, data_dir).current_exports


def untagged_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts with both exports that no registry entry names yet."""
    return _w(spark, data_dir).untagged


# -- nodes -------------------------------------------------------------------

NODE_COLUMNS = ["contract_id", "node_order", "xpath", "text"]


def text_newline_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node texts with line feeds replaced by spaces."""
    return _w(spark, data_dir).normalized_nodes


def ascii_strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node texts reduced to ASCII, with the number of removed characters."""
    return nodes.strip_non_ascii(_w(spark, data_dir).normalized_nodes)


def text_search(spark: SparkSession, data_dir: str,
                literal: str = DEFAULT_SEARCH_LITERAL) -> DataFrame:
    """Nodes whose text contains ``literal``."""
    return nodes.search_text(_w(spark, data_dir).contract_nodes, literal)


def contract_node_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract, its node texts (line feeds as spaces) and xpaths in order."""
    return nodes.ordered_node_lists(_w(spark, data_dir).node_files, newline_to_space)


def export_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered nodes packed back into export form."""
    return nodes.repack_nodes(_w(spark, data_dir).node_files)


def node_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of node text length."""
    return nodes.node_length_quantiles(_w(spark, data_dir).contract_nodes)


def node_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with section number and title split into pieces, renumbered."""
    return _w(spark, data_dir).split_nodes


# -- annotation slots and rows ----------------------------------------------------

SEGMENT_COLUMNS = ["contract_id", "slot_idx", "source", "is_deleted", "label", "xpaths", "texts",
                   "coords", "num_entries"]


def highlight_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live slots per label string."""
    return highlights.live_label_counts(_w(spark, data_dir).segments)


def period_element_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title slots without members that start with a period."""
    return highlights.remove_period_elements(_w(spark, data_dir).segments)


def coordinate_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotation boxes in pixels."""
    return highlights.denormalize_coordinates(_w(spark, data_dir).slot_details)


def box_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoU of consecutive boxes and whether it exceeds the overlap threshold."""
    return highlights.consecutive_box_overlap(_w(spark, data_dir).highlight_files,
                                              BOX_OVERLAP_THRESHOLD)


def ignored_box_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion entries that were not applied, with the reason."""
    w = _w(spark, data_dir)
    _, ignored = highlights.apply_deletions(w.segments, w.current_times, w.box_deletions)
    return ignored


def late_edits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits files older than their main file, and deletions logged before the export."""
    w = _w(spark, data_dir)
    cur = w.current_times
    edits = cur.where(F.col("ed_exported_at") < F.col("hl_exported_at")).select(
        "contract_id", F.lit("edits_before_main").alias("kind"), F.lit(1).cast("bigint").alias("n"))
    early = (w.box_deletions.join(cur.select("contract_id", "hl_exported_at"), "contract_id")
             .where(F.col("deleted_at") <= F.col("hl_exported_at"))
             .groupBy("contract_id").agg(F.countDistinct("deletion_id").alias("n"))
             .select("contract_id", F.lit("deletion_before_export").alias("kind"), "n"))
    return edits.unionByName(early)


def first_record_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first highlighted row of each slot."""
    return matching.first_record_per_segment(_w(spark, data_dir).highlight_rows).drop("text")


# -- reading order and clean-up ----------------------------------------------------

def line_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top of the visual line of each highlighted row."""
    return _w(spark, data_dir).lined_rows.select("contract_id", "slot_idx", "member_idx",
                                                  "top_line")


def ordered_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlighted rows in reading order, with slot sizes."""
    return _w(spark, data_dir).ordered_highlights.select(
        "contract_id", "slot_idx", "member_idx", "hl_order", "top_line", "size")


AUDIT_COLUMNS = ["contract_id", "slot_idx", "member_idx", "rule", "xpath", "text", "label",
                 "hl_order"]


def dropped_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each filter step removed, per contract."""
    w = _w(spark, data_dir)
    node_step = nodes.node_filter_counts(w.node_files).withColumn("step", F.lit("node_filter"))
    hl_step = highlights.highlight_filter_counts(w.highlight_files).withColumn(
        "step", F.lit("highlight_filter"))
    period = w.period_flagged.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n_before"), F.count_if("removed").alias("n_dropped")
    ).withColumn("step", F.lit("period_title"))
    # Counted from all ordered rows: a contract that lost every row to the
    # title rule still reaches this step, with zero rows.
    repeats = w.duplicate_marked.groupBy("contract_id").agg(
        F.count_if(F.col("empty_text") | F.col("duplicate_prefix")).alias("n_dropped"))
    dup = (w.period_flagged.groupBy("contract_id").agg(F.count_if(~F.col("removed")).alias("n_before"))
           .join(repeats, "contract_id", "left").fillna(0, "n_dropped").withColumn("step", F.lit("duplicate")))
    cols = ["contract_id", "step", F.col("n_before").cast("bigint").alias("n_before"),
            F.col("n_dropped").cast("bigint").alias("n_dropped")]
    return (node_step.select(*cols).unionByName(hl_step.select(*cols))
            .unionByName(period.select(*cols)).unionByName(dup.select(*cols)))


# -- alignment and tagging -------------------------------------------------------


TAGGED_COLUMNS = ["contract_id", "node_order", "xpath", "tagged_sequence"]


def tag_sequence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIES transition violations per tagged contract."""
    return _w(spark, data_dir).violations


QUALITY_COLUMNS = ["contract_id", "hl_increasing", "no_lost_highlight", "tag_count_ok",
                   "tags_ok", "tagging_failed"]


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: ASCII node texts, xpaths and tag ids in node order."""
    from seqmark.plans.datasets import training_records
    w = _w(spark, data_dir)
    mapped, _ = w.labelled_tags
    return training_records(w.split_nodes, mapped)


def model_datasets(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The tagger's records of every split, from the contracts that pass all
    run-time rules. Writes one dataset per split, ``datasets/dataset=<split>``,
    to ``out_root`` and returns the written records."""
    from seqmark.plans.datasets import split_records
    w = _w(spark, data_dir)
    mapped, _ = w.labelled_tags
    sound = w.quality_report.where("hl_increasing and no_lost_highlight and tag_count_ok and tags_ok")
    records = split_records(w.split_nodes, mapped.join(sound, "contract_id", "left_semi"), w.alignment,
                            w.kept_highlights, w.registry)
    path = f"{_out(spark, out_root, 'model_datasets')}/datasets"
    records.withColumn("dataset", F.col("split")).write.partitionBy("dataset").parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def contract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section tree of each annotated contract, with full texts."""
    w = _w(spark, data_dir)
    return sections.contract_sections(w.contract_nodes, w.kept_highlights)


# -- older joins -----------------------------------------------------------------

def outside_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes left-joined to highlights on xpath, uncovered nodes flagged."""
    w = _w(spark, data_dir)
    return matching.outside_flag_join(w.contract_nodes, w.ordered_rows)


def first_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's earliest highlight with equal xpath and text."""
    return _w(spark, data_dir).first_match


def containment_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's earliest highlight with equal xpath and text contained in it."""
    w = _w(spark, data_dir)
    return matching.containment_match_join(w.contract_nodes, w.ordered_rows)


def one_use_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """First highlight of each (xpath, text) attached to its first node only."""
    w = _w(spark, data_dir)
    return matching.one_use_match(w.contract_nodes, w.ordered_rows)


def merge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ways of attaching highlights to nodes do on each contract."""
    w = _w(spark, data_dir)
    return matching.compare_matches(w.contract_nodes, w.ordered_rows, w.kept_highlights, {
        "first_match_join": w.first_match,
        "containment_match_join": matching.containment_match_join(w.contract_nodes, w.ordered_rows),
        "one_use_match": matching.one_use_match(w.contract_nodes, w.ordered_rows),
        "greedy_alignment": w.alignment,
    })


def unhighlighted_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose xpath carries no highlight."""
    w = _w(spark, data_dir)
    return matching.unhighlighted_nodes(w.contract_nodes, w.highlight_rows)


def highlight_span_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character span of each highlight text in nodes with the same xpath."""
    w = _w(spark, data_dir)
    return matching.highlight_span_offsets(w.contract_nodes, w.highlight_rows)


def order_keep_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows kept while their highlight order continues by one."""
    return alignment.keep_order_chain(_w(spark, data_dir).first_match)


def order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight order lifted to be non-decreasing."""
    return alignment.repair_order(_w(spark, data_dir).first_match)


def xpath_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each xpath among nodes and highlight rows."""
    w = _w(spark, data_dir)
    return matching.xpath_counts(w.contract_nodes, w.highlight_rows)


def top_highlight_xpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most highlighted xpaths of each contract."""
    return matching.top_highlight_xpaths(_w(spark, data_dir).highlight_rows)


def contract_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per contract at each stage, to see skew."""
    w = _w(spark, data_dir)
    n = w.contract_nodes.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    h = w.highlight_rows.groupBy("contract_id").agg(F.count(F.lit(1)).alias("n_highlight_rows"))
    t = w.token_logits.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.countDistinct("window_idx").alias("n_windows"))
    out = n.join(h, "contract_id", "full").join(t, "contract_id", "full")
    return out.select("contract_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "n_nodes", "n_highlight_rows", "n_tokens", "n_windows")])


# -- registry ----------------------------------------------------------------------


def tagged_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts per data split after resolving the registry."""
    return registry.split_summary(_w(spark, data_dir).registry)


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts recorded in more than one split."""
    return registry.split_leakage(_w(spark, data_dir).tagged_contracts)


# -- model output ------------------------------------------------------------------


def special_token_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces strictly between each window's first and last special token."""
    return tokens.trim_special_tokens(_w(spark, data_dir).token_logits)


def prediction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch and section-number flags per gold-labelled piece."""
    return tokens.prediction_flags(_w(spark, data_dir).prediction_records)


def model_eval_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag precision, recall and F1."""
    w = _w(spark, data_dir)
    return tokens.eval_by_tag(w.prediction_records, w.tag_labels)


def segment_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per label code, over whole segments."""
    w = _w(spark, data_dir)
    return segments.segment_scores(w.prediction_records, w.tag_labels)


def segment_prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box, gold tag and predicted tag of each annotation slot the model scored."""
    w = _w(spark, data_dir)
    return segments.segment_prediction_records(matching.first_record_per_segment(w.highlight_rows),
                                               w.prediction_records, w.token_logits)


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold and predicted counts per tag."""
    w = _w(spark, data_dir)
    return tokens.tag_frequency(w.token_logits, w.tag_labels)


def fixed_stride_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 512-piece windows over each contract's sequence."""
    return tokens.fixed_stride_windows(_w(spark, data_dir).token_logits)


def label_boundary_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows that end just before a labelled piece."""
    return tokens.label_boundary_windows(_w(spark, data_dir).sequence_pieces)


def window_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fixed-stride window padded to 512 pieces, with attention mask."""
    return tokens.padded_windows(_w(spark, data_dir).sequence_pieces)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset of each piece in its run of equal xpaths, and a colour index."""
    w = _w(spark, data_dir)
    return tokens.token_offsets(tokens.non_special_pieces(w.token_logits))


# -- pages --------------------------------------------------------------------------

def url_contract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved page's URL resolved through the URL map."""
    w = _w(spark, data_dir)
    urls = w.page_urls.select("url", F.col("contract_id").alias("mapped_contract_id"))
    out = w.contract_pages.select("page_id", "contract_id", "url").join(urls, "url", "left")
    return out.select("page_id", "contract_id", "mapped_contract_id",
                      F.coalesce(F.col("mapped_contract_id") == F.col("contract_id"), F.lit(False))
                      .alias("agrees"))


def page_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text nodes of each saved page with their parent element's xpath."""
    return _w(spark, data_dir).page_nodes



# -- incremental tables and the tagging job ---------------------------------------


def tag_contracts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the tagging job over every untagged contract; return its tagged rows.

    The audit and quarantine tables are written next to them in ``out_root``.
    """
    from seqmark.plans.tagging_job import read_tagged, run_tag_job
    from seqmark.session import checkpoint_dir, job_folder

    w = _w(spark, data_dir)
    root = out_root or job_folder(spark, "tag_contracts")
    run_tag_job(spark, w.node_exports, w.highlight_exports, w.tagged_contracts, root)
    return read_tagged(spark, root)


def manual_edit_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIES tags after rows corrected by hand have replaced the exported ones
    and filters, alignment and tagging ran again. ``source`` is staged for
    contracts with corrections, else computed."""
    from seqmark.plans.manual_edits import with_corrections

    w = _w(spark, data_dir)
    edited, contracts = with_corrections(w, w.table("highlight_drafts"), w.table("node_drafts"))
    return edited.tagged.join(contracts.withColumn("source", F.lit("staged")), "contract_id", "left").select(
        *TAGGED_COLUMNS, F.coalesce("source", F.lit("computed")).alias("source"))


def tag_contracts_resume(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         n_batches: int = 8) -> DataFrame:
    """Run the tagging job in batches, stopping after the first one, then
    restart it on the same folder to finish; return the tagged rows.

    The restart skips every recorded batch, so no contract is tagged twice.
    """
    from seqmark.plans.tagging_job import read_tagged, run_tag_job_in_batches
    from seqmark.session import checkpoint_dir, job_folder

    w = _w(spark, data_dir)
    root = out_root or job_folder(spark, "tag_contracts_resume")
    args = (spark, w.node_exports, w.highlight_exports, w.tagged_contracts, root)
    run_tag_job_in_batches(*args, n_batches=n_batches, max_batches=1)
    run_tag_job_in_batches(*args, n_batches=n_batches)
    return read_tagged(spark, root)


def token_node_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract: do the model's pieces equal those that its tokenizer's
    rules give for the node texts, token by token and xpath by xpath?"""
    from seqmark.operators import token_zip

    w = _w(spark, data_dir)
    rules = token_zip.piece_rules(w.table("tokenizer_settings"))
    return token_zip.zip_report(token_zip.model_sequence(w.token_logits),
                                token_zip.node_sequence(w.contract_nodes, rules))


def tagged_contract_files(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          split: str = "train") -> DataFrame:
    """Write every contract that tags cleanly and passes the run-time rules
    as a per-contract CSV file of node texts and tags under ``split`` (the
    tagging job's default split), and return what the files hold when read
    back."""
    from seqmark.plans.tagging_job import tagging_outputs
    from seqmark.sources.tagged_files import read_tagged_files, write_tagged_files

    w = _w(spark, data_dir)
    tagged = tagging_outputs(w)["tagged"]
    texts = w.split_nodes.select("contract_id", "node_order", "text")
    rows = tagged.join(texts, ["contract_id", "node_order"]).withColumn("split", F.lit(split))
    root = f"{_out(spark, out_root, 'tagged_contract_files')}/tagged"
    write_tagged_files(rows, root)
    return read_tagged_files(spark, root)


def prediction_mismatch_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gold tag: pieces carrying it and how many of them the model got wrong."""
    return tokens.mismatch_tally(tokens.prediction_flags(_w(spark, data_dir).prediction_records))


def selection_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annotation's selected text divided over its page nodes, and where
    the stored pieces differ."""
    w = _w(spark, data_dir)
    return selections.selection_split(w.contract_nodes, annotation_files.full_slots(w))


def tagger_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window of word pieces scored by the trained tagger: scores and
    predicted tag per piece."""
    w = _w(spark, data_dir)
    files = tagger.tagger_files(w.table("tagger_files"))
    scored = inference.score_windows(tagger.scored_windows(w.token_logits), lambda: tagger.load_tagger(files))
    return inference.predicted_tags(scored, w.tag_labels)


def _predicted_sections(w: Workload) -> DataFrame:
    words = sections_by_tagger.predicted_words(w.node_files, piece_rules(w.table("tokenizer_settings")),
                                               tagger.tagger_files(w.table("tagger_files")), w.tag_labels)
    return sections_by_tagger.predicted_sections(words)


def predicted_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The section tree that the trained tagger finds in every contract."""
    return _predicted_sections(_w(spark, data_dir))


def section_tree_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many annotated sections of each level the trained tagger finds with
    the right number and title."""
    return sections_by_tagger.section_scores(contract_sections(spark, data_dir), _predicted_sections(_w(spark, data_dir)))


def stage_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each contract's rows keep the rules between the job's stages."""
    w = _w(spark, data_dir)
    return stage_rules.stage_rules(w.contract_nodes, w.highlight_rows, w.split_nodes, w.alignment)


def training_windows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The tagger's padded windows of word pieces for every dataset contract.
    Writes one dataset per split, ``windows/dataset=<split>``, to ``out_root``
    and returns the written windows."""
    from seqmark.plans import training_windows as plan

    rules = piece_rules(_w(spark, data_dir).table("tokenizer_settings"))
    windows = plan.training_windows(model_datasets(spark, data_dir), rules)
    path = f"{_out(spark, out_root, 'training_windows')}/windows"
    windows.withColumn("dataset", F.col("split")).write.partitionBy("dataset").parquet(path)
    return spark.read.parquet(path).drop("dataset")
