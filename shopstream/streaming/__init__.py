"""Structured Streaming jobs over the click, order and word topics.

Every job keeps its offsets and state in a checkpoint folder of its own and
writes each micro-batch through an idempotent sink, so a restart after a
failure neither loses nor repeats rows.
"""
