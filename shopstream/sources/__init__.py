"""Readers and parsers for the raw inputs: track logs, topics, files, tables."""
