"""Near-duplicate document detection using MinHash LSH and odd sketches."""
