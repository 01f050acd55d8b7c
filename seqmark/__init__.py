"""seqmark: document segmentation data on Spark.

Turns annotation exports of contract pages (node lists and highlight boxes)
into ordered, BIES-tagged node sequences, and joins token-level model output
back onto them. Every operator is a DataFrame transformation keyed by
``contract_id``; see ``seqmark.queries`` for the runnable jobs.
"""

__all__ = ["constants", "session", "queries"]
