"""Operators for preparing language-model training data: filtering, deduplication, tokenizing, scoring and packing."""
