"""Preparing text corpora for training language models: filtering, deduplication, masking, encoding, storage."""
