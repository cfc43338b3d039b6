"""Preparing text for language-model training: filters, deduplication, search, packing and sharding."""
