"""Batch jobs that compose operators, write their results and are safe to rerun."""
