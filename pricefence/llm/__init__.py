"""Operators that prepare text for training language models.

Each module is one operator over a table of texts.  Nothing else in the
library imports this package.
"""
