"""Operators for building text training data: filters, deduplication, tokens, mixing and search."""
