"""Operators that prepare text corpora for language-model training.

Every operator is a function of DataFrames. The functions named after a table read it from a folder
and return one row per document or page, with the figures a curator looks at first.
"""
