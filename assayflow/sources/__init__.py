"""Readers for the assay tables, with declared schemas."""
