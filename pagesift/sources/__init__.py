"""Readers of the input tables and small file-system helpers."""
