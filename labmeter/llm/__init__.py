"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package; README.md beside this file is its guide.
"""
