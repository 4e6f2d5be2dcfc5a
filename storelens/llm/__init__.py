"""Text-corpus operators for training-data pipelines: filtering, deduplication, scanning, tokenising and packing."""
