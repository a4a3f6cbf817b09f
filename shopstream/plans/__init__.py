"""Batch jobs: each reads its input tables from a data folder and returns a DataFrame."""
