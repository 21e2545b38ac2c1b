"""Operators that turn raw web text into language-model training data.

Each module holds one operator as a function of DataFrames, and ``jobs`` holds
the entry points that apply them to the ``documents``, ``pages`` and
``benchmark`` tables of a folder.
"""
