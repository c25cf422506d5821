"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and the query that
applies it to the standard tables.  Nothing outside this package imports it.
"""
