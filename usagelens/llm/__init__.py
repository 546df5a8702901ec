"""Preparing a training corpus: filters, deduplication, scoring and packing of documents at scale."""
