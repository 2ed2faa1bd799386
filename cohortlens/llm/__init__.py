"""Preparing text corpora for language-model training: deduplication, mixing, sharding, filters, scores and search."""
