"""Preparation of language-model training data: extraction, filtering,
de-duplication, pseudonyms, formatting and mixing of large text tables."""
