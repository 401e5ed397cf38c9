"""Preparing language-model training data: deduplication, filtering,
formatting and packing of documents, pages, conversations and vectors."""
