"""Operators that prepare text, pages and vectors for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each of them to a whole table.
"""
