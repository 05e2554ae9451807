"""Credit scorecards on Spark: from raw loan histories to points tables and live scores."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executors can run its NumPy helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
