"""Operators that prepare text corpora for training language models.

Operators process texts in full, treat null text as an empty string and return no rows for empty
input. An operator that *adds* columns preserves all input rows, including duplicates, and all input
columns except those it overwrites by name. ``drop_*`` functions return the input columns unchanged.

Nothing else in the library imports this package.
"""
