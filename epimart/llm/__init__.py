"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and
a ``text`` column, and handles edge cases as follows:

* Null text is treated as an empty string. Input text is never truncated.
* Reports have one row per input row, even when IDs are null or duplicated.
* Empty input produces empty output.
* Other columns are ignored regardless of name. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
