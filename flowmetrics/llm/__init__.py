"""Preparation of text for language-model training: filters, deduplication, formatting, packing."""
