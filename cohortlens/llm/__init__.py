"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames. Functions that run in tasks are
shipped to the executors by value, so only the driver needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
