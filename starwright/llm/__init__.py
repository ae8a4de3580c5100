"""Operators for preparing language-model training data.

Nothing else in the library imports this package, so it can be left out.
"""
