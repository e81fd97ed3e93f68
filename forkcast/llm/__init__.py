"""Preparing text corpora for model training: cleaning, deduplication, mixing and encoding."""
