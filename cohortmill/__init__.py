"""Donor segmentation on Spark: cleaning, profiling, outlier detection and clustering."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run on executors are serialized with the task.
# Executors then need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
