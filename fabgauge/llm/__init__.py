"""Operators that prepare a text corpus for training a language model.

See `README.md` in this directory for details. Nothing else in the library imports this package.
"""
