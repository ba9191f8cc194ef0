"""Corpus preprocessing for language-model training: scanning, filtering, deduplication, mixing and encoding.

Operators take a DataFrame with ``doc_id`` and ``text``. They select the required columns first to avoid name
collisions, and treat null text as an empty string. Nothing else in the library depends on this package.
"""
