"""Operators that prepare text and web corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the tables of a data folder.  Nothing outside this package imports it.
"""
