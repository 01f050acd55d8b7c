"""Export rows built in tests: node files and annotation files of made-up
contracts, encoded the way the annotation tool writes them."""

from __future__ import annotations

import datetime as dt
import json

from seqmark.sources.tables import EXPORT_SCHEMA


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def nodes_payload(pairs) -> str:
    return json.dumps({"xpaths": json.dumps([x for x, _ in pairs]),
                       "segmentedTexts": json.dumps([t for _, t in pairs]),
                       "texts": '""', "labels": '""', "c": '""', "sWidth": "1000",
                       "sHeight": "1000"})


def highlights_payload(boxes) -> str:
    """``boxes``: (xpaths, texts, label, [top, left, width, height]) or "DEL"."""
    def col(i):
        return json.dumps(["DEL" if b == "DEL" else b[i] for b in boxes])
    return json.dumps({"xpaths": col(0), "segmentedTexts": col(1), "labels": col(2),
                       "texts": json.dumps(["DEL" if b == "DEL" else " ".join(b[1])
                                            for b in boxes]),
                       "c": col(3), "sWidth": "1000", "sHeight": "1000"})


def node_file(export_id: int, cid: int, day: int, pairs):
    return (export_id, cid, f"/x/contract_{cid}_all_nodes.json", nodes_payload(pairs), at(day))


def highlight_file(export_id: int, cid: int, day: int, boxes, edits: bool = False):
    folder = "/x/edits" if edits else "/x"
    return (export_id, cid, f"{folder}/contract_{cid}_highlighted.json",
            highlights_payload(boxes), at(day))


def exports_frame(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def empty_registry(spark):
    return spark.createDataFrame([], "contract_id bigint, split string, tagged_at timestamp")
