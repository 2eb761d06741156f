"""Schemas, readers, and helpers for job output directories and tables."""
