"""Operators that prepare text for training language models.

Every operator takes a DataFrame and names the columns it reads.  Its result
holds the whole input row as the struct ``row`` beside the operator's own
columns, so input columns may have any names without clashing.
"""
