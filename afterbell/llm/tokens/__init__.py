"""Byte-pair encoding (BPE): token IDs, token counts and training shards."""
