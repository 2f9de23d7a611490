"""Operators for preparing text corpora for language-model training: quality scoring, exact and
near de-duplication, licence scans, vector search, URL filtering, tokenizing, packing and sharding.

Each operator is a module of its own that takes and returns DataFrames; :mod:`.jobs` applies them
to the tables of a folder.
"""
