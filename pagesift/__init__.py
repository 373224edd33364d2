"""Spark jobs that turn captured directory pages into analysis-ready tables."""
