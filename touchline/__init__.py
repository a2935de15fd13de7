"""Football league analytics and match outcome prediction on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need
# NumPy and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
