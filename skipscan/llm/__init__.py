"""Operators that turn dumped text into training data for language models.

Nothing else in the library imports this package. Its operators take DataFrames whose columns are named as in
``queries.py`` (``doc_id``, ``text`` and so on), and each documents how it handles edge cases.
"""
