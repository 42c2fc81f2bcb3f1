"""Preparing text corpora for language models: counting, filtering, de-duplicating, mixing and packing."""
