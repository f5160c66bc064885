"""Web archives in the WARC format (ISO 28500), with one gzip member per record."""
