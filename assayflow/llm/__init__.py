"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own interface; ``jobs`` binds them to
the tables of a data folder. Nothing else in the library imports this package.
"""
