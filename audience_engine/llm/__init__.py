"""Preparing text, embeddings, pages and conversations as training data for language models.

Each module holds one operator that takes DataFrames, and a ``run_*`` job that applies
it to the tables of an input folder.  Nothing outside this subpackage imports it.
"""
