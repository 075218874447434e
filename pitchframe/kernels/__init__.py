"""Vectorized kernels that a task applies to one batch of rows or one group of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle the code by value so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
