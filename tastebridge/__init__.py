"""Neighbourhood collaborative filtering and cross-domain rating transfer on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize this package's code with each task, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
