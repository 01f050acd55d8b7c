"""Preparation of text corpora for language-model training: filters,
near-duplicate search, redaction, source mixing and sequence packing."""
