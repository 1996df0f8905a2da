"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (doc_id, text, ...) and
the job that applies it to a stored table. Nothing outside this package uses it.
"""
