"""Operators that prepare text corpora for language-model training.

Each module is one operator over a table of documents (or web pages). They read
the columns they name and ignore all others, so extra columns never clash.
Nothing outside this package imports it.
"""
