"""Readers of the raw inputs: export tables, pages."""
