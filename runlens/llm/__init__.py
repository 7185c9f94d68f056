"""Operators for preparing language-model training data: scoring, filtering, deduplication,
tokenizing, packing and vector search over a corpus of documents."""
