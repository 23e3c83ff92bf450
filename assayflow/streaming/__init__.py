"""Structured Streaming jobs over assay exports."""
