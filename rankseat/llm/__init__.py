"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Operators take and return DataFrames and read
only the columns they specify, so inputs may have extra columns with any name. Empty input produces
an empty result. ``jobs`` applies the operators to a directory of tables.
"""

from pyspark import cloudpickle

import rankseat

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(rankseat)
