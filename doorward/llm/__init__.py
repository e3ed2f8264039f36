"""Operators that turn a raw text corpus into training data.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and treat null text as an empty string.
Other columns may have any name. Pass-through operators preserve them, except that an output column
overwrites an input column of the same name. Empty input produces empty output.
"""
