"""Prepare text corpora for training language models.

Every operator takes a DataFrame and the names of its input columns. Row-wise operators append their
output columns, replacing any with the same names. Operators that compare rows return a fixed schema
and ignore all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the vectorised code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
