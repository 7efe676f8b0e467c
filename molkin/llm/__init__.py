"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, document operators
return one row per input row, including duplicates and rows without an id, and treat null text as
empty. Input columns are preserved, but output columns overwrite any with the same name.
"""
