"""Batch jobs that write their results.

Each job writes to fixed paths under its output folder and overwrites only those. Jobs are idempotent: a rerun,
even after an interruption, produces the same output as a single clean run.
"""
