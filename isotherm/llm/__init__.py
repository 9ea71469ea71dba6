"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` and returns one
row per input row: duplicates are preserved and empty input produces empty output. Null text is
treated as empty, and text is never truncated. Other columns pass through, except that an output
column replaces an input column of the same name.
"""
