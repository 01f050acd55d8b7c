"""Annotation files rewritten from what is current, and selections checked.

``merged_files`` gives each contract one up-to-date annotation file in the
annotation tool's own format: edits appended to the main file, logged deletions
applied, pixel coordinates turned into fractions of the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.constants import TOMBSTONES
from seqmark.operators.chains import materialize
from seqmark.operators.highlights import (HIGHLIGHT_PAYLOAD_SCHEMA, apply_deletions, decode_highlight_files,
                                          highlight_segments)
from seqmark.plans.workload import Workload

DELETED = f'"{TOMBSTONES[0]}"'


def full_slots(work: Workload) -> DataFrame:
    """Decoded annotation files whose slots also hold the selected text."""
    return materialize(decode_highlight_files(work.current_highlight_files, with_selection=True))


def _json_value(value: Column) -> Column:
    """A string as JSON text; null as ``null``."""
    listed = F.to_json(F.array(value))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _fractions(slot: Column) -> Column:
    """Top, left, width and height as fractions of the slot's own page."""
    def value(i: int, size: str) -> Column:
        raw = F.get(slot["coords"], i)
        scaled = F.when(slot[size] != 0, F.try_divide(raw, slot[size]))
        return F.when(F.get(slot["coords_px"], i), scaled).otherwise(raw)

    return F.array(value(0, "page_h"), value(1, "page_w"), value(2, "page_w"), value(3, "page_h"))


def merged_files(work: Workload) -> DataFrame:
    """(file_path, content): one annotation file per contract with slots.

    Each of the file's five arrays holds one element per slot, in slot order; a
    deleted slot holds the tombstone in all of them. Everything happens inside
    the contract's row; only the numbers of newly deleted slots are joined to it.
    """
    decoded = full_slots(work)
    slots, _ = apply_deletions(highlight_segments(decoded), work.current_times, work.box_deletions)
    newly = slots.where("deleted_at is not null").groupBy("contract_id").agg(F.collect_set("slot_idx").alias("newly_deleted"))
    sizes = work.current_highlight_files.select(
        "contract_id", F.from_json("hl_payload", HIGHLIGHT_PAYLOAD_SCHEMA).alias("main")).select(
        "contract_id", F.col("main.sWidth").alias("sWidth"), F.col("main.sHeight").alias("sHeight"))
    files = (decoded.where(F.col("segments_ok") & (F.size("slots") > 0)).select("contract_id", "slots")
             .join(newly, "contract_id", "left").join(sizes, "contract_id"))

    def listed(value) -> Column:
        def element(slot: Column, i: Column) -> Column:
            gone = slot["is_deleted"] | F.coalesce(F.array_contains("newly_deleted", i), F.lit(False))
            return F.when(gone, F.lit(DELETED)).otherwise(F.coalesce(value(slot), F.lit("null")))

        return F.concat(F.lit("["), F.array_join(F.transform("slots", element), ","), F.lit("]"))

    content = F.struct(
        listed(lambda s: F.to_json(s["xpaths"])).alias("xpaths"),
        listed(lambda s: F.to_json(s["texts"])).alias("segmentedTexts"),
        listed(lambda s: _json_value(s["label"])).alias("labels"),
        listed(lambda s: _json_value(s["selected_text"])).alias("texts"),
        listed(lambda s: F.to_json(_fractions(s))).alias("c"), "sWidth", "sHeight")
    return files.select(F.format_string("/contract_%d_highlighted.json", "contract_id").alias("file_path"),
                        F.to_json(content).alias("content"))


def file_slots(work: Workload, files: DataFrame) -> DataFrame:
    """One row per slot of the annotation files ``files``, on which ``work`` runs."""
    good = full_slots(work).where("segments_ok")
    names = files.select("contract_id", F.substring_index("file_path", "/", -1).alias("file_name"))
    slot = good.select("contract_id", F.posexplode("slots").alias("slot_idx", "s"))
    return slot.join(names, "contract_id").select(
        "contract_id", F.col("slot_idx").cast("int").alias("slot_idx"), "file_name", "s.is_deleted",
        F.when(~F.col("s.is_deleted"), F.col("s.label")).alias("label"), "s.selected_text", "s.xpaths", "s.texts", "s.coords")
