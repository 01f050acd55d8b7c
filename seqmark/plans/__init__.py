"""Composed jobs: the workload, the end-to-end tagging job and its sinks."""
