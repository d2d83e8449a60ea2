"""Preparing text corpora for language-model training.

Operators over document and page tables: mixing, deduplication, near-duplicate joins, language
identification, secret, personal-data and license scans, quality scoring, main-text extraction
and sequence packing. Nothing outside this package depends on it.
"""
