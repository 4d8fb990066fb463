"""Readers for the export tables and the raw archive files."""
