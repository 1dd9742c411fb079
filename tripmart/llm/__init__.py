"""Operators that turn a raw text corpus into training data.

Each module holds one operator with a general interface: it takes DataFrames
and column names, works on whole texts, and returns a DataFrame. ``jobs`` applies
them to a folder of input tables. Nothing else in the library imports this
subpackage.
"""
