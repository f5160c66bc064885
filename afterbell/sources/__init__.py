"""Readers and parsers that load raw files and user configuration into DataFrames."""
