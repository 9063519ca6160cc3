"""Preparing text corpora for training language models: filtering, deduplication, extraction,
formatting, mixing and packing."""
