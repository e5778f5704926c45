"""Preparing text corpora for language-model training: scans, deduplication, mixing, packing."""
