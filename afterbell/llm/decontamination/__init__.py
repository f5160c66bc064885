"""Benchmark decontamination: find documents with exact or approximate copies of benchmark items."""
