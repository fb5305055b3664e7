"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator returns one row per input row, including duplicates. It
preserves the input columns and adds its own, overwriting any with the same name. Null text is
treated as empty, and empty input produces an empty result.
"""

from pyspark import cloudpickle

import tillhouse

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(tillhouse)
