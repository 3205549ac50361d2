"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``runs`` applies them
to stored tables. Nothing outside this package depends on it.
"""
