"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and the query
that applies it to the tables of a data folder.
"""
