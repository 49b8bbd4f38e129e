"""Pergola: feature tables, training, scoring and monitoring for tabular models, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few helpers that run in Python workers are pickled by value, so executors need
# numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
