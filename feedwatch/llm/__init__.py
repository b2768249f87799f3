"""Operators for preparing language-model training data from document tables.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
tables of a folder. Nothing outside this subpackage imports it.
"""
