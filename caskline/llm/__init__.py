"""Preparing text corpora for language-model training.

Each module is one operator over DataFrames: archive records, quality rules,
quality and language classifiers, near-duplicate detection for texts and
embeddings, pseudonyms for personal data, source mixing, sequence packing and
compressed token files.  ``queries`` applies them to a folder of tables.
Nothing else in the library imports this package.
"""
