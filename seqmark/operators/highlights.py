"""Annotation slots and highlight rows.

A highlights file holds five parallel arrays (xpaths, segmentedTexts,
labels, texts, c) with one slot per drawn box, each value a JSON text. A
deleted box keeps its slot and every array holds a tombstone string there,
so the arrays are heterogeneous: decoding is done in two steps, first to
array<string> (nested arrays come back as JSON text), then per slot.

All per-contract work (decoding main and edits files, numbering slots
across both, the contract-level checks) is done inside the contract's row
with array functions; rows are exploded only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmark.functions.columns import (coordinate_value, corrected, decode_string_array,
                                       is_hidden_or_blank_xpath, is_px_value, is_tombstone,
                                       is_valid_label)

HIGHLIGHT_PAYLOAD_SCHEMA = ("struct<xpaths:string, segmentedTexts:string, labels:string, "
                            "texts:string, c:string, sWidth:string, sHeight:string>")


def _array_columns(payload: str, prefix: str) -> list[Column]:
    """Decode one payload column into its five arrays and page size."""
    obj = F.col(payload)
    cols = [decode_string_array(obj[key]).alias(f"{prefix}_{name}") for key, name in (
        ("xpaths", "x"), ("segmentedTexts", "s"), ("labels", "l"), ("texts", "t"), ("c", "c"))]
    for key, name in (("sWidth", "w"), ("sHeight", "h")):
        size = obj[key].try_cast("double")
        cols.append(F.when(~F.isnan(size), size).alias(f"{prefix}_{name}"))
    return cols


def _file_struct(prefix: str, source: str, with_selection: bool) -> Column:
    """Decoded arrays of one file -> struct(ok, slots)."""
    xs, st, lb, tx, cc = (F.col(f"{prefix}_{n}") for n in ("x", "s", "l", "t", "c"))
    ok = F.lit(True)
    for arr in (xs, st, lb, tx, cc):
        ok = ok & arr.isNotNull()
    for arr in (st, lb, tx, cc):
        ok = ok & (F.size(arr) == F.size(xs))
    page_w, page_h = F.col(f"{prefix}_w"), F.col(f"{prefix}_h")
    zipped = F.arrays_zip(xs.alias("x"), st.alias("s"), lb.alias("l"), tx.alias("t"),
                          cc.alias("c"))

    def slot(z):
        deleted = F.lit(False)
        for part in ("x", "s", "l", "t", "c"):
            deleted = deleted | F.coalesce(is_tombstone(z[part]), F.lit(False))
        raw_coords = decode_string_array(z["c"])
        return F.struct(
            F.lit(source).alias("source"),
            deleted.alias("is_deleted"),
            z["l"].alias("label"),
            F.when(~deleted, decode_string_array(z["x"])).alias("xpaths"),
            F.when(~deleted, decode_string_array(z["s"])).alias("texts"),
            F.when(~deleted, F.transform(raw_coords, coordinate_value)).alias("coords"),
            F.when(~deleted, F.transform(raw_coords, is_px_value)).alias("coords_px"),
            page_w.alias("page_w"),
            page_h.alias("page_h"),
            *([F.when(~deleted, z["t"]).alias("selected_text")] if with_selection else []),
        )

    return F.struct(ok.alias("ok"), F.when(ok, F.transform(zipped, slot)).alias("slots"))


def _live(slot: Column) -> Column:
    return ~slot["is_deleted"]


def decode_highlight_files(current: DataFrame, with_selection: bool = False) -> DataFrame:
    """Per contract seen in the exports: the status of its annotation files
    and, when both decode, ``slots``: main slots then edits slots, so the
    array position is ``slot_idx``.

    Flags: ``has_main``, ``segments_ok`` (main and any edits file decode with
    even arrays), ``length_mismatch`` and ``bad_label`` (over live slots),
    ``rows_ok`` (segments_ok and neither check failed).

    ``with_selection`` adds each slot's text as the annotator selected it.

    Each payload is parsed once, in its own projection, and its arrays are
    decoded in the next one, so no JSON text is parsed twice.
    """
    keep = ["contract_id", "hl_export_id", "hl_exported_at", "ed_export_id", "ed_exported_at"]
    parsed = current.select(
        *keep,
        F.col("hl_payload").isNotNull().alias("has_main"),
        F.col("ed_payload").isNotNull().alias("has_edits"),
        F.from_json(F.col("hl_payload"), HIGHLIGHT_PAYLOAD_SCHEMA).alias("m_obj"),
        F.from_json(F.col("ed_payload"), HIGHLIGHT_PAYLOAD_SCHEMA).alias("e_obj"),
    )
    arrays = parsed.select(*keep, "has_main", "has_edits",
                           *_array_columns("m_obj", "m"), *_array_columns("e_obj", "e"))
    files = arrays.select(*keep, "has_main", "has_edits",
                          _file_struct("m", "main", with_selection).alias("main"),
                          _file_struct("e", "edits", with_selection).alias("edits"))
    main_ok = F.col("has_main") & F.col("main.ok")
    edits_ok = ~F.col("has_edits") | F.col("edits.ok")
    segments_ok = main_ok & edits_ok
    slots = F.when(segments_ok, F.when(
        F.col("has_edits"), F.concat(F.col("main.slots"), F.col("edits.slots"))
    ).otherwise(F.col("main.slots")))
    files = files.select(
        *keep, "has_main", "has_edits",
        (F.col("has_main") & ~F.col("main.ok")).alias("main_bad"),
        (F.col("has_edits") & ~F.coalesce(F.col("edits.ok"), F.lit(False))).alias("edits_bad"),
        segments_ok.alias("segments_ok"),
        slots.alias("slots"),
    )
    live_slots = F.filter("slots", _live)
    mismatch = F.exists(live_slots,
                        lambda s: ~F.size(s["xpaths"]).eqNullSafe(F.size(s["texts"])))
    bad_label = F.exists(live_slots,
                         lambda s: ~F.coalesce(is_valid_label(s["label"]), F.lit(False)))
    return files.select(
        "*",
        F.coalesce(mismatch, F.lit(False)).alias("length_mismatch"),
        F.coalesce(bad_label, F.lit(False)).alias("bad_label"),
    ).withColumn("rows_ok",
                 F.col("segments_ok") & ~F.col("length_mismatch") & ~F.col("bad_label"))


def highlight_segments(decoded: DataFrame) -> DataFrame:
    """One row per annotation slot of every contract whose files decode."""
    good = decoded.where("segments_ok")
    ex = good.select("contract_id", F.posexplode("slots").alias("slot_idx", "s"))
    return ex.select(
        "contract_id",
        F.col("slot_idx").cast("int").alias("slot_idx"),
        F.col("s.source").alias("source"),
        F.col("s.is_deleted").alias("is_deleted"),
        F.col("s.label").alias("label"),
        F.col("s.xpaths").alias("xpaths"),
        F.col("s.texts").alias("texts"),
        F.col("s.coords").alias("coords"),
        F.size(F.col("s.xpaths")).cast("int").alias("num_entries"),
    )


def slot_details(decoded: DataFrame) -> DataFrame:
    """Slot rows with page size and px flags, for coordinate and overlap checks."""
    good = decoded.where("segments_ok")
    ex = good.select("contract_id", F.posexplode("slots").alias("slot_idx", "s"))
    return ex.select(
        "contract_id",
        F.col("slot_idx").cast("int").alias("slot_idx"),
        F.col("s.source").alias("source"),
        F.col("s.is_deleted").alias("is_deleted"),
        F.col("s.label").alias("label"),
        F.col("s.xpaths").alias("xpaths"),
        F.col("s.texts").alias("texts"),
        F.col("s.coords").alias("coords"),
        F.col("s.coords_px").alias("coords_px"),
        F.col("s.page_w").alias("page_w"),
        F.col("s.page_h").alias("page_h"),
    )


def _member_rows(decoded: DataFrame) -> Column:
    """Flattened array of kept member rows, in (slot_idx, member_idx) order.
    Where ``decoded`` has a ``corrections`` map, by (slot_idx, member_idx), its
    values replace those of the main file's rows before the filter."""

    def slot_members(s, slot_idx):
        members = F.arrays_zip(s["xpaths"].alias("xpath"), s["texts"].alias("text"))
        members = F.transform(members, lambda m: F.struct(
            m["xpath"].alias("xpath"), m["text"].alias("text"), s["label"].alias("label")))
        if "corrections" in decoded.columns:
            members = F.when(s["source"] == "main", F.transform(members, lambda m, k: corrected(
                m, F.col("corrections"), F.struct(slot_idx.alias("slot_idx"), k.alias("member_idx"))))
            ).otherwise(members)
        rows = F.transform(members, lambda m, k: F.struct(
            slot_idx.cast("int").alias("slot_idx"),
            k.cast("int").alias("member_idx"),
            m["xpath"].alias("xpath"),
            m["text"].alias("text"),
            m["label"].alias("label"),
            F.get(s["coords"], 0).alias("top"),
            F.get(s["coords"], 1).alias("left"),
            F.get(s["coords"], 2).alias("width"),
            F.get(s["coords"], 3).alias("height"),
            F.size(s["xpaths"]).cast("int").alias("num_entries"),
        ))
        return F.filter(rows, lambda r: r["xpath"].isNotNull() & r["text"].isNotNull()
                        & ~is_hidden_or_blank_xpath(r["xpath"]))

    indexed = F.transform("slots", lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    usable = F.filter(indexed, lambda si: _live(si["s"]) & si["s"]["xpaths"].isNotNull()
                      & si["s"]["texts"].isNotNull())
    return F.flatten(F.transform(usable, lambda si: slot_members(si["s"], si["i"])))


def highlight_rows(decoded: DataFrame, with_ordinal: bool = False) -> DataFrame:
    """One row per kept member of every live slot of contracts passing the
    length and label checks. ``row_idx`` (optional) numbers a contract's
    rows 0.. by (slot_idx, member_idx)."""
    good = decoded.where("rows_ok")
    ex = good.select("contract_id", F.posexplode(_member_rows(decoded)).alias("row_idx", "r"))
    cols = ["contract_id"] + [F.col(f"r.{c}").alias(c) for c in (
        "slot_idx", "member_idx", "xpath", "text", "label", "top", "left", "width", "height",
        "num_entries")]
    if with_ordinal:
        cols.append(F.col("row_idx").cast("int").alias("row_idx"))
    return ex.select(*cols)


def filtered_members(decoded: DataFrame) -> tuple[Column, Column]:
    """Members of a contract's live slots before the row filter, and how many it drops."""
    n_before = F.aggregate(F.filter("slots", _live), F.lit(0).cast("bigint"),
                           lambda acc, s: acc + F.coalesce(F.size(s["xpaths"]), F.lit(0)))
    return n_before, (n_before - F.size(_member_rows(decoded))).cast("bigint")


def highlight_filter_counts(decoded: DataFrame) -> DataFrame:
    """Members of live slots before and after the row filter, per contract."""
    n_before, n_dropped = filtered_members(decoded)
    return decoded.where("rows_ok").select("contract_id", n_before.alias("n_before"), n_dropped.alias("n_dropped"))


def highlight_drop_counts(decoded: DataFrame) -> DataFrame:
    """Rows the member filter removed, per contract passing the checks and
    rule (the first that applies): ``null_value`` (xpath or text null),
    ``hidden_xpath`` (under /script or /noscript), ``empty_xpath``."""
    good = decoded.where("rows_ok")
    live = F.filter("slots", lambda s: _live(s) & s["xpaths"].isNotNull()
                    & s["texts"].isNotNull())
    members = F.flatten(F.transform(live, lambda s: F.arrays_zip(
        s["xpaths"].alias("xpath"), s["texts"].alias("text"))))
    ex = good.select("contract_id", F.explode(members).alias("m"))
    x, t = F.col("m.xpath"), F.col("m.text")
    rule = (F.when(x.isNull() | t.isNull(), F.lit("null_value"))
            .when(is_hidden_or_blank_xpath(x) & (x != ""), F.lit("hidden_xpath"))
            .when(x == "", F.lit("empty_xpath")))
    return (ex.select("contract_id", rule.alias("rule")).where(F.col("rule").isNotNull())
            .groupBy("contract_id", "rule").agg(F.count(F.lit(1)).alias("n_dropped")))


def highlight_quarantine(decoded: DataFrame) -> DataFrame:
    """(contract_id, reason) for every failed highlight rule."""
    reasons = F.array_compact(F.array(
        F.when(~F.col("has_main"), F.lit("highlights_missing")),
        F.when(F.col("main_bad") | F.col("edits_bad"), F.lit("highlights_bad")),
        F.when(F.col("segments_ok") & F.col("length_mismatch"), F.lit("length_mismatch")),
        F.when(F.col("segments_ok") & F.col("bad_label"), F.lit("bad_label")),
    ))
    return decoded.select("contract_id", F.explode(reasons).alias("reason"))


def live_label_counts(segments: DataFrame) -> DataFrame:
    """Live slots per exact label string, with whether it is a valid code."""
    live = segments.where(~F.col("is_deleted"))
    return (live.groupBy("label").agg(F.count(F.lit(1)).alias("n_slots"))
            .select("label", "n_slots", F.coalesce(is_valid_label(F.col("label")), F.lit(False))
                    .alias("valid"))
            .orderBy(F.desc("n_slots"), "label"))


def remove_period_elements(segments: DataFrame) -> DataFrame:
    """On title slots (label contains st), drop members whose text starts
    with a period, from both arrays at the same positions. The arrays may
    differ in length; each keeps only its own elements, so a position past
    the end of one array removes nothing from it."""
    live = segments.where(~F.col("is_deleted"))
    is_title = F.coalesce(F.col("label").contains("st"), F.lit(False))

    def starts_with_period(text):
        return F.coalesce(text.startswith("."), F.lit(False))

    texts = F.col("texts")
    kept_x = F.filter("xpaths", lambda x, i: ~starts_with_period(F.get(texts, i)))
    kept_t = F.filter(texts, lambda t: ~starts_with_period(t))
    return live.select(
        "contract_id", "slot_idx",
        F.when(is_title, kept_x).otherwise(F.col("xpaths")).alias("xpaths"),
        F.when(is_title, kept_t).otherwise(texts).alias("texts"),
        F.when(is_title, F.coalesce(F.size(texts) - F.size(kept_t), F.lit(0)))
        .otherwise(F.lit(0)).cast("int").alias("n_removed"),
    )


def denormalize_coordinates(slots: DataFrame) -> DataFrame:
    """Boxes in pixels: page fractions scaled by the file's page size; values
    given with a px suffix are pixels already and are copied. Every value is
    null when the file's page size is missing or not a number."""
    live = slots.where(~F.col("is_deleted"))
    sized = F.col("page_w").isNotNull() & F.col("page_h").isNotNull()

    def px(i: int, scale: str) -> Column:
        value = F.get(F.col("coords"), i)
        given_px = F.coalesce(F.get(F.col("coords_px"), i), F.lit(False))
        return F.when(sized, F.when(given_px, value).otherwise(value * F.col(scale)))

    return live.select(
        "contract_id", "slot_idx",
        px(0, "page_h").alias("top_px"),
        px(1, "page_w").alias("left_px"),
        px(2, "page_w").alias("width_px"),
        px(3, "page_h").alias("height_px"),
    )


def consecutive_box_overlap(decoded: DataFrame, threshold: float) -> DataFrame:
    """2-D IoU of each live box with coordinates and the previous such box.

    Pairs are formed inside each contract's slot array, so no shuffle is
    needed. Box = [left, left+width] x [top, top+height]; the IoU is null
    when a coordinate of either box is missing or the union area is 0.
    """
    good = decoded.where("segments_ok")
    indexed = F.transform("slots", lambda s, i: F.struct(
        i.cast("int").alias("slot_idx"), s["is_deleted"].alias("deleted"), s["coords"].alias("c")))
    boxes = F.filter(indexed, lambda b: ~b["deleted"] & b["c"].isNotNull())
    rows = good.select("contract_id", boxes.alias("boxes"))
    n = F.size("boxes")

    def pair(cur, k):
        prev = F.get(F.col("boxes"), k)
        t1, l1, w1, h1 = (F.get(prev["c"], i) for i in range(4))
        t2, l2, w2, h2 = (F.get(cur["c"], i) for i in range(4))
        iw = F.greatest(F.least(l1 + w1, l2 + w2) - F.greatest(l1, l2), F.lit(0.0))
        ih = F.greatest(F.least(t1 + h1, t2 + h2) - F.greatest(t1, t2), F.lit(0.0))
        inter = iw * ih
        union = w1 * h1 + w2 * h2 - inter
        complete = (t1 + l1 + w1 + h1 + t2 + l2 + w2 + h2).isNotNull()
        return F.struct(cur["slot_idx"].alias("slot_idx"), prev["slot_idx"].alias("prev_slot_idx"),
                        F.when(complete, F.try_divide(inter, union)).alias("iou"))

    pairs = F.transform(F.slice("boxes", 2, F.greatest(n - 1, F.lit(0))), pair)
    out = rows.select("contract_id", F.explode(pairs).alias("p"))
    return out.select("contract_id", "p.slot_idx", "p.prev_slot_idx", "p.iou",
                      F.coalesce(F.col("p.iou") > threshold, F.lit(False)).alias("overlaps"))


def apply_deletions(segments: DataFrame, current: DataFrame,
                    deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tombstone main slots named by deletion entries logged after the
    current highlights file was exported.

    Returns (one row per main slot with ``is_deleted`` and the earliest
    applying ``deleted_at``; ignored entries with reason ``out_of_range`` or
    ``stale``). Entries are reduced per slot before the join back.
    """
    main = segments.where(F.col("source") == "main").select("contract_id", "slot_idx",
                                                            "is_deleted")
    exported = current.select("contract_id", "hl_exported_at")
    entries = deletions.join(exported, "contract_id", "left")
    entries = entries.join(main.select("contract_id", "slot_idx", F.lit(True).alias("_slot")),
                           ["contract_id", "slot_idx"], "left")
    in_range = F.coalesce(F.col("_slot"), F.lit(False))
    fresh = F.col("deleted_at") > F.col("hl_exported_at")
    applying = (entries.where(in_range & fresh).groupBy("contract_id", "slot_idx")
                .agg(F.min("deleted_at").alias("deleted_at")))
    ignored = entries.where(~(in_range & fresh)).select(
        "deletion_id", "contract_id", "slot_idx", "deleted_at",
        F.when(~in_range, F.lit("out_of_range")).otherwise(F.lit("stale")).alias("reason"))
    slots = main.join(applying, ["contract_id", "slot_idx"], "left").select(
        "contract_id", "slot_idx",
        (F.col("is_deleted") | F.col("deleted_at").isNotNull()).alias("is_deleted"),
        "deleted_at")
    return slots, ignored
