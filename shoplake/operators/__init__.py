"""Operators: DataFrame transformations and merges of DataFrames into tables.

Operators never read the system clock; the run timestamp is always passed as an argument.
"""
