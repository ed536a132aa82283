"""Operators that turn a raw text corpus into training data. Nothing else in airlag imports them.

Each takes DataFrames with fixed column names, such as `doc_id` and `text`, and ignores other columns.
"""
