"""Preparation of text corpora for language-model training: scoring, cleaning, deduplication, packing and storage.

Nothing else in tabfold depends on this package. ``jobs`` applies each operator to a folder of tables.
"""
