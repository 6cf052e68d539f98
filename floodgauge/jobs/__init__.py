"""Batch entry points: each takes paths, runs operators, and writes tables and reports."""

DEFAULT_SEED = 42
