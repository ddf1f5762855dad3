"""Operators that prepare a text corpus for training language models.

This package depends on the library's session and scratch helpers; nothing else in the library imports it.
Unless documented otherwise, operators treat null text as an empty string, return one row per input row
(including duplicates), and overwrite input columns that have the same name as an output column.
"""
