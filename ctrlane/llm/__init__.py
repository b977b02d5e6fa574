"""Preparing text for language-model training: filters, counts, deduplication, packing, output."""
