"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages, vectors or
benchmark items; ``queries`` applies them to the tables of a folder. Nothing
else in the library imports this package.
"""
