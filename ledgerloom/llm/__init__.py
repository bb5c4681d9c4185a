"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package are sent to the executors whole, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
