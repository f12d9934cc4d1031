"""Feature tables, boosted trees and neural classifiers as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
