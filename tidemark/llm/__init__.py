"""Preparation of text corpora and embeddings for model training.

Every operator takes and returns DataFrames; the ``*_report`` functions apply
one operator to a whole landed table and describe its result in one row per
document, vector or page.
"""
