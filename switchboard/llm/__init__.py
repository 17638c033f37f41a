"""Preparing text corpora for language-model training: each module is one operation on a table of documents."""
