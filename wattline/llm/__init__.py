"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the standard tables with production parameters. Nothing else in the library
imports this subpackage.
"""
